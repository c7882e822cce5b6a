"""Packing tokenised documents into fixed-length training sequences.

Documents are split only if they exceed the sequence length. The reduction of Martello and Toth
("Lower bounds and reduction procedures for the bin packing problem", 1990) then fixes sequences of
up to three pieces that are guaranteed to be part of some optimal packing, and best-fit-decreasing
packs the rest.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from starloom.llm.batches import (
    slice_by_bytes,
    expand_counts,
    lengths_to_offsets,
    pack_binary_array,
    with_bounded_memory,
)
from starloom.llm.bins import BinFill, best_fit_decreasing, assign_bins, size_histogram
from starloom.llm.columns import unique_column_name
from starloom.llm.tokens import BATCH_BYTES, broadcast_encoder
from starloom.operators.skew import lookup_join
from starloom.schemas import INT, LONG, schema
from starloom.sources.scratch import Scratch, materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def split_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split the ids into pieces that fit a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian uint32);
    other columns are ignored. Only a document's first piece can be shorter than ``capacity``. A
    null or empty text yields one piece containing only ``end_id``. Each row is split
    independently, even if its ``doc_id`` is null or duplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    id_type = docs.schema["doc_id"].dataType
    output_schema = schema(
        doc_id=id_type, piece=INT, start=LONG, length=LONG, token_ids=BinaryType()
    )
    arrow_schema = to_arrow_schema(output_schema)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, offsets = encoder().ids(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
                doc_index, piece = expand_counts(full_pieces + 1)
                length = np.where(piece == 0, remainder[doc_index] + 1, capacity)
                start = remainder[doc_index] + 1 + piece * capacity - length
                doc_id = batch["doc_id"].take(row_offset + doc_index)
                token_ids = pack_binary_array(ids, lengths_to_offsets(length))
                yield pa.record_batch(
                    [doc_id, piece, start, length, token_ids], arrow_schema
                )

    return docs.select("doc_id", "text").mapInArrow(
        with_bounded_memory(tokenise_and_split), output_schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Pieces of equal length are assigned in ``doc_id`` and ``piece`` order; duplicate rows are each
    assigned a position. Existing ``sequence_id`` and ``offset`` columns are overwritten; all other
    columns are preserved. Empty input yields no sequences. The packing plan is computed from a
    length histogram with at most ``capacity`` entries.
    """
    row_id_col = unique_column_name(pieces, "piece_row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    items = pieces.select(valid_length.alias("size"), "doc_id", "piece", row_id_col)
    histogram = size_histogram(items)
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    with Scratch() as scratch:
        assignments = assign_bins(
            items, plan_sequences(histogram, capacity), items.columns[1:], scratch
        )
        assignments = materialize(
            assignments.select(row_id_col, F.col("bin").alias("sequence_id"), "offset")
        )
    return lookup_join(pieces, assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence, with token ids and piece offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        pieces["offset"].alias("offsets"),
        pieces["doc_id"].alias("doc_ids"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[BinFill]:
    """Apply the dominance reduction, then pack the remaining items with best-fit-decreasing."""
    fills, num_sequences = [], 0
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    for sizes, num_bins in fixed_bins:
        fills += [
            BinFill(size, num_sequences, num_bins, 1, sum(sizes[:i]))
            for i, size in enumerate(sizes)
        ]
        num_sequences += num_bins
    return fills + best_fit_decreasing(remaining, capacity, first_bin=num_sequences)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[list[int], int]], Counter]:
    """Return bins of an optimal packing as ``(sizes, count)`` pairs, and the remaining items.

    Removing items only removes alternatives, so a dominating set stays dominant while its sizes
    are available. No check inspects more than four items of a size, so at most four are listed.
    """
    remaining, fixed_bins = Counter(histogram), []
    sorted_sizes = [
        size for size in sorted(remaining) for _ in range(min(remaining[size], 4))
    ]
    for size in sorted(remaining, reverse=True):
        while remaining[size]:
            index = bisect_left(sorted_sizes, size)
            del sorted_sizes[index]
            companions = _dominating_companions(sorted_sizes, capacity - size)
            sorted_sizes.insert(index, size)
            if companions is None:
                break
            required = Counter([size, *companions])
            num_bins = min(
                remaining[item_size] // count for item_size, count in required.items()
            )
            fixed_bins.append(([size, *companions], num_bins))
            for item_size, count in required.items():
                remaining[item_size] -= num_bins * count
                start = bisect_left(sorted_sizes, item_size)
                end = bisect_right(sorted_sizes, item_size)
                sorted_sizes[start:end] = [item_size] * min(remaining[item_size], 4)
    return fixed_bins, +remaining


def _dominating_companions(
    sorted_sizes: list[int], free_space: int
) -> list[int] | None:
    """Return up to two items that dominate every other set fitting in ``free_space``, or None."""
    num_fitting = bisect_right(sorted_sizes, free_space)
    if not num_fitting:
        return []
    largest = sorted_sizes[num_fitting - 1]
    if (
        largest == free_space
        or num_fitting == 1
        or sorted_sizes[0] + sorted_sizes[1] > free_space
    ):
        return [largest]
    if num_fitting > 2 and sum(sorted_sizes[:3]) <= free_space:
        return None

    def count_pairs(index: int) -> int:
        return bisect_right(sorted_sizes, free_space - sorted_sizes[index], hi=index)

    if num_pairs := count_pairs(num_fitting - 1):
        larger = sorted_sizes[num_pairs:num_fitting][:2]
        return (
            [largest, sorted_sizes[num_pairs - 1]]
            if len(larger) < 2 or sum(larger) > free_space
            else None
        )
    pair_sums = (
        sorted_sizes[i] + sorted_sizes[count_pairs(i) - 1]
        for i in range(num_fitting)
        if count_pairs(i)
    )
    return [largest] if all(pair_sum <= largest for pair_sum in pair_sums) else None
