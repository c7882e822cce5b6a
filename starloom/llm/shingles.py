"""Per-document word shingle sets, sorted in a global order with the rarest shingles first.

Document frequencies are computed over the whole corpus without exploding to one row per shingle.
Documents are hash-partitioned into blocks. A block sends each distinct shingle once, with its
count, to the bucket that owns its hash range, and receives a one-byte log-scale frequency. The
number of blocks and buckets scales with the input, and pre-aggregation limits skew: even a shingle
found in a third of all documents is sent only once per block.

Shingles are compared by 58-bit hashes. The collision probability between two sets of a million
shingles each is four in a million.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from starloom.llm.batches import (
    as_bytes,
    expand_counts,
    lengths_to_offsets,
    pack_binary_array,
    split_words,
    unpack_binary_array,
)
from starloom.operators.skew import lookup_join
from starloom.schemas import LONG, schema
from starloom.sources.scratch import Scratch

BLOCK_BYTES = 2 << 20
SIGNATURE_WORDS = 16

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BLOCKS_PER_BUCKET = 4
_ROW_BYTES = 64
_HASH_BITS = 58
_MAX_LEVEL = 31
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_ranked_sets(
    docs: DataFrame, words: int, percent: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return one row per document, with its ``doc_id``, ``text_hash`` and ``n_shingles``.

    ``ranks`` holds the ascending global ranks of the shingles shared with other documents.
    ``set_id`` is a digest of the whole set, and ``signature`` is a bitmap in which each shingle
    flips one bit. All three are null if fewer than ``percent`` percent of the shingles are shared,
    because no other document can then reach the similarity threshold.

    Rows with the same id and text hash to the same block. If such duplicates could overflow it,
    at most two copies are ranked, which is enough to mark their shingles as shared, and the result
    is joined back to all copies.
    """
    texts = docs.select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    by_id = texts.groupBy("doc_id").agg(
        F.sum(size).alias("size"), F.max(size).alias("largest")
    )
    total_bytes, max_duplicate_bytes = by_id.selectExpr(
        "sum(size)", "max(size - largest)"
    ).first()
    blocks = block_count(total_bytes or 1, block_bytes)
    if (max_duplicate_bytes or 0) <= block_bytes:
        return _rank_in_blocks(texts, words, percent, blocks)
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2))))
    capped_texts = texts.groupBy(texts.columns).count().withColumn("count", copy_number)
    ranked = _rank_in_blocks(
        scratch.keep(capped_texts.drop("count")), words, percent, blocks
    )
    ranked = ranked.withColumn("row", F.struct("doc_id", "text_hash")).dropDuplicates(
        ["row"]
    )
    join_keys = texts.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    )
    return lookup_join(*scratch.keep_all(join_keys, ranked), "row").drop("row")


def block_count(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of blocks for a corpus, sized at ``block_bytes`` unless it is very large.

    The bucket of a very frequent shingle receives a row from every block. To limit this skew, from
    about a terabyte on, block size and block count both grow with the square root of the corpus
    size. At 100 TB a block is 20 MB, and that bucket receives five million short rows.
    """
    return math.ceil(total_bytes / max(block_bytes, 2 * math.isqrt(total_bytes)))


def _rank_in_blocks(
    texts: DataFrame, words: int, percent: int, blocks: int
) -> DataFrame:
    n_buckets = math.ceil(blocks / _BLOCKS_PER_BUCKET)
    output_schema = schema(
        doc_id=texts.schema["doc_id"].dataType,
        text_hash=LONG,
        n_shingles=LONG,
        set_id=BinaryType(),
        ranks=ArrayType(LONG),
        signature=ArrayType(LONG),
    )
    arrow_schema = to_arrow_schema(output_schema)

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            shingle_sets(block["text"], words)[0], return_counts=True
        )
        buckets, starts = np.unique(
            hashes // -(-(1 << _HASH_BITS) // n_buckets), return_index=True
        )
        bounds = np.append(starts, len(hashes))
        # 32-bit keys are enough within a bucket: a hash collision only overestimates a count.
        return pa.table(
            {
                "bucket": buckets,
                "asker": pa.repeat(block["block"][0], len(buckets)),
                "keys": pack_binary_array(hashes.astype(np.uint32), bounds).cast(
                    pa.binary()
                ),
                "counts": pack_binary_array(
                    counts.clip(0, 0xFFFF).astype(np.uint16), bounds
                ).cast(pa.binary()),
            }
        )

    def rank_shingles(block: pa.Table, freq_levels: pa.Table) -> pa.Table:
        hashes, bounds = shingle_sets(block["text"], words)
        levels, _ = unpack_binary_array(
            as_bytes(freq_levels.sort_by("bucket")["levels"])
        )
        levels = levels[np.unique(hashes, return_inverse=True)[1]].astype(np.int64)
        sizes = np.diff(bounds)
        n_shared = np.diff(lengths_to_offsets(levels > 0)[bounds])
        n_shared[100 * n_shared < percent * sizes] = 0
        set_ids, ranks, signatures = ([None] * len(sizes) for _ in range(3))
        for i in np.flatnonzero(n_shared):
            doc_slice = slice(bounds[i], bounds[i + 1])
            set_ids[i] = xxhash.xxh3_128_digest(hashes[doc_slice])
            ranks[i] = np.sort(levels[doc_slice] << _HASH_BITS | hashes[doc_slice])[
                -n_shared[i] :
            ]
            signatures[i] = _compute_signature(hashes[doc_slice])
        columns = [
            block["doc_id"],
            block["text_hash"],
            sizes,
            set_ids,
            ranks,
            signatures,
        ]
        return pa.table(columns, schema=arrow_schema)

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks))
    by_block = hashed.withColumn("block", block_id).groupBy("block")
    freq_levels = (
        by_block.applyInArrow(
            count_shingles, "bucket long, asker long, keys binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, "bucket long, asker long, levels binary"
        )
    )
    return by_block.cogroup(freq_levels.groupBy("asker")).applyInArrow(
        rank_shingles, output_schema
    )


def _compute_signature(hashes: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(hashes % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's level: ceil(log2(document frequency)), so 0 if unique."""
    keys, bounds = unpack_binary_array(as_bytes(questions["keys"]))
    counts, _ = unpack_binary_array(as_bytes(questions["counts"]))
    _, shingle_idx = np.unique(keys.view(np.uint32), return_inverse=True)
    doc_frequency = np.bincount(shingle_idx, counts.view(np.uint16))
    levels = np.ceil(np.log2(doc_frequency)).clip(0, _MAX_LEVEL).astype(np.uint8)
    packed_levels = pack_binary_array(levels[shingle_idx], bounds // 4).cast(
        pa.binary()
    )
    return questions.select(["bucket", "asker"]).append_column("levels", packed_levels)


def shingle_sets(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as a flat array, with per-text offsets.

    A text of fewer than ``words`` words has one shingle, and a text without words has none.
    """
    all_words, bounds = split_words(as_bytes(texts), _WHITE_SPACE)
    encoded = all_words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that a short one still yields a full shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], bounds[1:].repeat(words), 0
    )
    window_hashes = np.zeros(len(padded) - words, np.uint64)
    for i in range(words):
        window_hashes += padded[i : i + len(window_hashes)]
        window_hashes ^= window_hashes >> 29
        window_hashes *= _HASH_MULTIPLIER
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - words + 1, lengths > 0)
    doc, position = expand_counts(counts)
    hashes = (
        window_hashes[bounds[doc] + doc * words + position] >> 64 - _HASH_BITS
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    distinct_mask = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
