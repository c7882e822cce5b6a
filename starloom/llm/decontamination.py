"""Benchmark decontamination: find and remove training documents that contain benchmark text.

The corpus is not shuffled. Each task splits its documents into shards and builds a word-level
suffix array for each. Every benchmark suffix long enough to hold a window is binary-searched in
every shard, and overlapping occurrences are merged into maximal exact matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    as_bytes,
    balanced_ranges,
    expand_counts,
    map_text_batches,
    split_words,
)
from starloom.llm.columns import with_struct_fields
from starloom.llm.suffix_array import SuffixArray
from starloom.sources.scratch import Scratch, materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
ADDED_COLUMNS = ["n_words", "matches", "n_hit", "longest_match"]

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH = "struct<start: long, length: long, item_id: string, item_start: long>"
_OCCURRENCE_BATCH_SIZE = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans of its ``text`` that match a benchmark item's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is maximal and has at least ``window`` words, or all the words of a shorter item. Adds
    ``n_words``; ``matches``, a sorted array with each match's ``start`` and ``length`` in words,
    ``item_id`` as a string and ``item_start``; ``n_hit``, the number of words covered by any
    match; and ``longest_match``.

    Null and empty texts have no words in either input, so an empty benchmark matches nothing.
    Items with a null id still match, and duplicate items produce one match. Each document row is
    searched independently and never split; one longer than ``shard_bytes`` enlarges its shard.
    Items that match the same passage each get a match. Empty ``docs`` produces no rows. Existing
    columns are preserved, except that those named like an added column are replaced.

    At most ``block_bytes`` of the benchmark, or a single oversized item, is broadcast at a time.
    Each additional block costs another pass over the corpus.
    """
    spark = docs.sparkSession
    annotated = docs.drop(*ADDED_COLUMNS).withColumn(
        "matches", F.array().cast(f"array<{_MATCH}>")
    )
    with Scratch() as prev_scratch, Scratch() as next_scratch:
        for block_idx, items in enumerate(
            _iter_benchmark_blocks(benchmark, block_bytes)
        ):
            if block_idx:
                annotated = next_scratch.keep(annotated)
                prev_scratch.clear()
                prev_scratch, next_scratch = next_scratch, prev_scratch
            block_result = _search(
                spark.sparkContext.broadcast(_build_block_index(items, window)),
                shard_bytes,
            )
            matches = F.sort_array(F.concat("matches", block_result["matches"]))
            annotated = with_struct_fields(
                annotated, block_result.withField("matches", matches)
            )
        annotated = materialize(annotated) if block_idx else annotated
    longest_match = F.coalesce(F.array_max("matches.length"), F.lit(0))
    return annotated.withColumns(
        {"n_hit": _count_covered_words("matches"), "longest_match": longest_match}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_benchmark_matches`` finds a match, preserving all columns."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    annotated = find_benchmark_matches(wrapped, benchmark, window)
    return annotated.filter("n_hit = 0").select("document.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield the distinct benchmark items in blocks. An empty benchmark yields one empty block."""
    items = benchmark.selectExpr("cast(item_id AS string)", "cast(text AS binary)")
    block, size = [], 0
    for item_id, text in items.filter("text IS NOT NULL").distinct().toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_bytes
    yield block


def _build_block_index(items: list[tuple[str, bytes]], window: int) -> dict:
    """Dictionary-encode a block's words and record each query suffix's item, offset and window."""
    texts = as_bytes(pa.array([text for _, text in items], pa.binary()))
    words, bounds = split_words(texts, _SEPARATORS)
    words = words.dictionary_encode()
    lengths = np.diff(bounds)
    item, item_start = expand_counts(np.maximum(lengths - window + 1, lengths > 0))
    return {
        "ids": pa.array([item_id for item_id, _ in items], pa.string()),
        "vocabulary": words.dictionary,
        "words": words.indices.to_numpy(),
        "item": item,
        "item_start": item_start,
        "start": bounds[item] + item_start,
        "window": np.minimum(lengths, window)[item],
    }


def _search(broadcast_block, shard_bytes: int) -> Column:
    def search_shard(texts: pa.Array) -> list:
        block = broadcast_block.value
        words, bounds = split_words(texts, _SEPARATORS)
        words = words.dictionary_encode()
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        sentinels = len(words.dictionary) + np.arange(len(texts))
        shard = SuffixArray(
            np.insert(words.indices.to_numpy().astype(np.int64), bounds[1:], sentinels)
        )
        doc_starts = bounds + np.arange(len(bounds))
        shard_word_ids = (
            pc.index_in(block["vocabulary"], words.dictionary).fill_null(-1).to_numpy()
        )
        position, suffix, length = _find_maximal_matches(
            shard, shard_word_ids[block["words"]], block
        )
        fields = {
            "start": position
            - doc_starts[np.searchsorted(doc_starts, position, "right") - 1],
            "length": length,
            "item_id": block["ids"].take(block["item"][suffix]),
            "item_start": block["item_start"][suffix],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        match_offsets = np.searchsorted(position, doc_starts).astype(np.int32)
        return [np.diff(bounds), pa.ListArray.from_arrays(match_offsets, matches)]

    return map_text_batches(
        "text", f"n_words long, matches array<{_MATCH}>", search_shard, shard_bytes
    )


def _find_maximal_matches(
    shard: SuffixArray, pattern: np.ndarray, block: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard position, benchmark suffix and length of each match, sorted by position.

    A match starts at a window where the preceding words differ and ends at one where the following
    words differ. Both lie on the same diagonal (position - suffix), where starts and ends alternate.
    """
    start, window = block["start"], block["window"]
    is_first = block["item_start"] == 0
    prev_word = np.where(is_first, -1, pattern[start - 1])
    next_word = np.where(
        np.roll(is_first, -1), -1, np.append(pattern, -1)[start + window]
    )
    low, high = shard.find(pattern, start, window)
    match_starts = [np.empty((2, 0), np.int64)]
    match_ends = [np.empty((2, 0), np.int64)]
    for batch_start, batch_end in balanced_ranges(high - low, _OCCURRENCE_BATCH_SIZE):
        suffix, occurrence_idx = expand_counts(
            high[batch_start:batch_end] - low[batch_start:batch_end]
        )
        suffix += batch_start
        position = shard.order[low[suffix] + occurrence_idx]
        points = np.stack([suffix, position - suffix])
        match_starts.append(points[:, shard.symbols[position - 1] != prev_word[suffix]])
        match_ends.append(
            points[:, shard.symbols[position + window[suffix]] != next_word[suffix]]
        )
    (suffix, diagonal), (last_suffix, _) = (
        points[:, np.lexsort(points)]
        for points in map(np.hstack, (match_starts, match_ends))
    )
    order = np.argsort(diagonal + suffix)
    return (
        (diagonal + suffix)[order],
        suffix[order],
        (last_suffix - suffix + window[suffix])[order],
    )


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def merge_span(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        matches_col, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    )["words"]
