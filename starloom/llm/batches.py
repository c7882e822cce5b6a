"""Helpers for processing text columns on executors in size-bounded Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's 64 MB default is costly: each batch is copied several times, off-heap and in Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def with_bounded_memory(
    batch_fn: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap an Arrow batch function to use small batches and release memory on completion.

    Workers are reused and would otherwise retain their peak memory from earlier jobs. The batch
    size is a session config, which is set here unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from batch_fn(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return run


def balanced_ranges(costs: np.ndarray, target_cost: int) -> Iterator[tuple[int, int]]:
    """Return balanced, contiguous index ranges near ``target_cost``, excluding first elements."""
    total = int(costs.sum())
    cost_per_range = total // max(round(total / target_cost), 1) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // cost_per_range, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def slice_by_bytes(
    texts: pa.Array, target_bytes: int, row_bytes: int = 8
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, binary slice) pairs of about ``target_bytes``. Nulls become empty."""
    texts = as_bytes(texts)
    for start, end in balanced_ranges(
        pc.binary_length(texts).to_numpy() + row_bytes, target_bytes
    ):
        yield start, texts[start:end]


def map_text_batches(
    text: Column | str,
    schema_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence],
    target_bytes: int,
    row_bytes: int = 8,
) -> Column:
    """Map text slices to a struct column. ``batch_fn`` returns one array per schema field."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in slice_by_bytes(batch, target_bytes, row_bytes):
                yield pa.record_batch(
                    list(batch_fn(texts)), arrow_schema
                ).to_struct_array()

    return F.arrow_udf(with_bounded_memory(process_batches), return_type)(text)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def as_strings(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a large binary array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based position of each repeat."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offsets into it."""
    data, offsets = unpack_binary_array(texts)
    normalized = (
        data.tobytes()
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    data = np.frombuffer(normalized, np.uint8)
    in_word = data != ord(" ")
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = pack_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
