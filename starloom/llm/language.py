"""Language identification with hyperdimensional vectors.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter
maps to a random bipolar vector. A trigram vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text vector is the sum (bundling) of its trigram
vectors, and a language prototype bundles the trigrams of all its texts. The predicted language is
the one whose prototype has the highest cosine similarity to the text.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    as_strings,
    slice_by_bytes,
    lengths_to_offsets,
    map_text_batches,
    with_bounded_memory,
)
from starloom.llm.columns import with_struct_fields

UNDETERMINED = "und"
DIMENSIONS = 2048
# Limits the size of the broadcast prototype matrix.
MAX_LANGUAGES = 1024

_CODE_BITS = 21
_SLICE = 1 << 19
# Per-row overhead in the batch size budget, to keep the text-by-trigram count matrix small.
_ROW_BYTES = 2048
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Prototypes:
    """The learned languages in sorted order, with one unit-length vector each."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Learn one prototype per ``lang`` from the full ``text``, skipping rows where either is null.

    Each trigram is weighted by the square root of its count in the language, so that very frequent
    trigrams do not dominate. Sums are integer-valued and do not depend on the partitioning.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("The number of dimensions must be a positive multiple of 8")

    def sum_trigram_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _split_by_language(batch):
                weights = rows["weight"].to_numpy()[None, :]
                partial_sum = bundle_trigrams(
                    weights, rows["trigram"].to_numpy(), dimensions
                )
                yield pa.record_batch({"lang": [lang], "sums": list(partial_sum)})

    language_sums = (
        labelled.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            with_bounded_memory(_count_trigrams),
            "lang string, trigram long, times long",
        )
        .groupBy("lang", "trigram")
        .agg(F.round(F.sqrt(F.sum("times"))).alias("weight"))
        .mapInArrow(sum_trigram_vectors, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "value")))["value"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sums) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([vector for _, vector in language_sums]).reshape(
        len(language_sums), dimensions
    )
    return Prototypes([lang for lang, _ in language_sums], _l2_normalise(vectors))


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity of the full ``text`` to that language.

    Negative similarities are clipped to 0, and ties go to the language that sorts first. A text
    that is null or has no letters is ``und`` with score 0, as is every text if no language was
    learned. Rows are classified independently, including duplicates, with no length limit and no
    shuffle. Empty input returns an empty DataFrame. Existing ``lang_pred`` and ``score`` columns
    are overwritten; all other columns are preserved.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        vectors = broadcast_vectors.value
        if not len(vectors):
            return [labels.repeat(len(texts)), np.zeros(len(texts))]
        text_vectors = compute_text_vectors(as_strings(texts), vectors.shape[1])
        similarities = (_l2_normalise(text_vectors) @ vectors.T).round(9)
        best_indices = np.where(
            text_vectors.any(axis=1), similarities.argmax(axis=1), -1
        )
        return [labels[best_indices], similarities.max(axis=1).clip(0, 1)]

    fields = "lang_pred string, score double"
    return with_struct_fields(
        docs, map_text_batches("text", fields, predict_batch, _SLICE, _ROW_BYTES)
    )


def compute_text_vectors(texts: list[str], dimensions: int) -> np.ndarray:
    """Return the sum of the trigram vectors of each text."""
    vectors = np.zeros((len(texts), dimensions))
    for trigrams, counts_per_text in _iter_trigrams(texts):
        encoded = pa.array(trigrams).dictionary_encode()
        width = len(encoded.dictionary)
        flat_indices = (
            np.repeat(np.arange(len(texts)) * width, counts_per_text)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * width).reshape(
            len(texts), width
        )
        vectors += bundle_trigrams(
            counts.astype(np.float32), encoded.dictionary.to_numpy(), dimensions
        )
    return vectors


def bundle_trigrams(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the vectors of ``trigrams`` for each row of ``weights``.

    Signs are stored as bits (a set bit means -1), so binding is an XOR.
    """
    codes = (trigrams[:, None] >> _CODE_BITS * np.arange(3)) & ((1 << _CODE_BITS) - 1)
    alphabet, letter_ids = np.unique(codes, return_inverse=True)
    packed_bits = b"".join(letter_bits(code, dimensions) for code in alphabet.tolist())
    vectors = np.frombuffer(packed_bits, np.uint8).reshape(
        len(alphabet), dimensions // 8
    )
    last, middle, first = (np.roll(vectors, shift, axis=1) for shift in range(3))
    negative_sums = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _VECTOR_BATCH_SIZE):
        chunk = slice(start, start + _VECTOR_BATCH_SIZE)
        trigram_bits = (
            last[letter_ids[chunk, 0]]
            ^ middle[letter_ids[chunk, 1]]
            ^ first[letter_ids[chunk, 2]]
        )
        negative_sums += weights[:, chunk] @ np.unpackbits(trigram_bits, axis=1).astype(
            weights.dtype
        )
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def letter_bits(code_point: int, dimensions: int) -> bytes:
    """Hash a code point to a pseudo-random bit vector, so executors need no lookup table."""
    return hashlib.shake_128(code_point.to_bytes(4, "little")).digest(dimensions // 8)


def _iter_trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of letter-centred trigrams, with each text's trigram count in the chunk.

    Letters are lowercased, and non-letter neighbours are encoded as 0.
    """
    texts = [text.lower() for text in texts]
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    joined = f" {' '.join(texts)} "
    for start in range(0, len(joined) - 2, _SLICE):
        codes = np.frombuffer(
            joined[start : start + _SLICE + 2].encode("utf-32-le"), "<u4"
        )
        letter_lookup = np.bincount(codes)
        for code in np.flatnonzero(letter_lookup).tolist():
            letter_lookup[code] = code if chr(code).isalpha() else 0
        codes = letter_lookup[codes]
        centres = np.flatnonzero(codes[1:-1] > 0)
        trigrams = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
        yield trigrams[centres], np.diff(np.searchsorted(centres, offsets - start))


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _split_by_language(batch):
            for _, texts in slice_by_bytes(rows["text"], _SLICE):
                for trigrams, _ in _iter_trigrams(as_strings(texts)):
                    values, counts = pc.value_counts(trigrams).flatten()
                    columns = [pa.repeat(lang, len(values)), values, counts]
                    yield pa.record_batch(columns, ["lang", "trigram", "times"])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
