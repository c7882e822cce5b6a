"""Locality-sensitive text fingerprints: similar texts get similar digests.

Based on Oliver, Cheng and Chen, "TLSH - a locality sensitive hash" (2013). Triplets from a sliding
window of five bytes are counted in hash buckets. The digest holds the text's length on a
logarithmic scale, two ratios between the quartiles of the counts, and the quartile of each bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import map_text_batches
from starloom.llm.columns import with_struct_fields

BUCKETS = 256
HEADER_BYTES = 3
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4
# Distances are capped at this value, slightly above the distance between two random digests.
MAX_DISTANCE = 512

_WINDOW = 5
# A triplet is a window's last byte plus two of the four preceding bytes.
_TRIPLET_OFFSETS = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]
# Odd multipliers that hash triplets into buckets, three for each pair of offsets.
_MULTIPLIERS = np.array(
    [pow(0x9E3779B1, n, 1 << 32) for n in range(1, 19)], "u4"
).reshape(6, 3)
_BIT_PAIR_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# The cost of a bucket differing by 0, 1, 2 or 3 quartiles, and of each header step after the first.
_BUCKET_COSTS = np.array([0, 1, 2, 6], np.int16)
_HEADER_COST = 12
_BATCH_BYTES = 1 << 20


def add_fingerprint(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the hex digest of the full ``text`` as the column ``name``.

    The digest depends only on the text, so identical texts and duplicate rows have equal digests.
    Null is treated as empty text, which also has a digest. Long texts are processed in 1 MiB
    chunks. There is no shuffle, empty input produces empty output, and all columns other than
    ``name`` are preserved.
    """
    digest = map_text_batches(
        text, "digest string", _compute_digests, _BATCH_BYTES, row_bytes=BUCKETS
    )
    return with_struct_fields(docs, F.struct(digest["digest"].alias(name)))


def fingerprint_distance(first: Column | str, second: Column | str) -> Column:
    """Return the distance between fingerprints, 0 to ``MAX_DISTANCE``, or null if either is null."""
    return F.arrow_udf(_compute_distances, "int")(first, second)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Convert ``fingerprint_distance`` to a score from 0 to 1, where 1 means equal fingerprints."""
    return 1 - fingerprint_distance(first, second) / MAX_DISTANCE


def bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per bucket, left-padding the text with zeros so each byte has a full window."""
    padded = np.frombuffer(bytes(_WINDOW - 1) + text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _BATCH_BYTES):
        chunk = padded[start : start + _BATCH_BYTES + _WINDOW - 1].astype(np.uint32)
        *preceding, last = (
            chunk[offset : len(chunk) - _WINDOW + 1 + offset]
            for offset in range(_WINDOW)
        )
        for (i, j), (a, b, c) in zip(_TRIPLET_OFFSETS, _MULTIPLIERS):
            buckets = (preceding[i] * a + preceding[j] * b + last * c) >> 24
            counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


def _compute_digests(texts: pa.Array) -> list[list[str]]:
    counts = np.stack(
        [bucket_counts(text) for text in texts.to_numpy(zero_copy_only=False)]
    )
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    body = (codes.reshape(len(texts), -1, 4) << _BIT_PAIR_SHIFTS).sum(axis=2)
    log_length = np.floor(2 * np.log2(pc.binary_length(texts).to_numpy() + 1))
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack([log_length, ratios, body]).astype(np.uint8)
    return [[digest.tobytes().hex() for digest in digests]]


def _decode_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw_bytes = bytes.fromhex(
        "".join(digests.fill_null("00" * DIGEST_BYTES).to_pylist())
    )
    data = np.frombuffer(raw_bytes, np.uint8).reshape(len(digests), DIGEST_BYTES)
    codes = (data[:, HEADER_BYTES:, None] >> _BIT_PAIR_SHIFTS) & 3
    return data[:, :HEADER_BYTES].astype(np.int32), codes.astype(np.int8)


def _compute_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    (header, codes), (other_header, other_codes) = _decode_digests(
        first
    ), _decode_digests(second)
    header_diff = np.abs(header - other_header)
    distance = np.maximum(header_diff, (header_diff - 1) * _HEADER_COST).sum(axis=1)
    distance += _BUCKET_COSTS[np.abs(codes - other_codes)].sum(axis=(1, 2))
    null_mask = pc.or_(first.is_null(), second.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(np.minimum(distance, MAX_DISTANCE).astype(np.int32), mask=null_mask)
