"""Token ids and token counts that exactly match the underlying tokenizer library.

Texts are processed in batches of equal byte size and split into spans at boundaries that no token
crosses. The library then batch-encodes the distinct spans that are not already in the worker's
cache. This keeps encoder inputs short, and most words are encoded only once.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.batches import (
    as_bytes,
    as_strings,
    lengths_to_offsets,
    map_text_batches,
    pack_binary_array,
    unpack_binary_array,
)
from starloom.llm.columns import with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20
# Above this cache size a worker evicts the newer, and therefore rarer, half of its cached spans.
REMEMBERED_BYTES = 48 << 20
# A batch with a whitespace-delimited span longer than this is also split at punctuation.
LONG_SPAN_BYTES = 64 << 10

# Non-ASCII whitespace, U+180E (whitespace in older Unicode) and SentencePiece's word marker U+2581.
_UNICODE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\u180e",
    "\u2581",
]
_UNICODE_SPACE_BYTES = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
# Punctuation after an ASCII letter or digit, or after a common Chinese character.
_WORD_END = re.compile(
    rb'(?<=[0-9A-Za-z])[,.;/"]|(?<=[\xe5-\xe8][\x80-\xbf]{2})(?:'
    + "。|，".encode()
    + b")"
)
# Synthetic test text. If splitting changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = (
    " It's  one of the 1,000 ways .\n\n In New York  café ΟΔΟΣ 你好 -\n\tx \n y  "
)


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts with the content of a ``.json`` or a ``.model`` vocabulary file."""

    def __init__(self, suffix: str, content: bytes):
        self._marks_word_starts = suffix == ".model"
        if self._marks_word_starts:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
        self._splits_words = not self._marks_word_starts and _splits_on_punctuation(
            self._library
        )
        self._spans = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = as_bytes(pa.array([_PROBE_TEXT]))
        self._splits = False
        unsplit_ids, _ = self.ids(probe)
        self._splits = True
        self._splits = np.array_equal(self.ids(probe)[0], unsplit_ids)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_idx, bounds = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(pc.list_value_length(self._ids).to_numpy()[cache_idx])[
                bounds
            ]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        cache_idx, bounds = self._look_up(texts)
        ids = self._ids.take(cache_idx)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's cache index and the per-text span offsets, encoding cache misses."""
        if self._spans.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._spans) // 2
            self._spans, self._ids = self._spans[:half], self._ids[:half]
        spans, bounds = self._split(texts)
        spans = spans.cast(pa.binary()).dictionary_encode()
        dict_idx = pc.index_in(self._spans, spans.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(spans.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._spans) + np.arange(len(misses))
        uncached = spans.dictionary.take(misses)
        encoded = [
            self._encode(as_strings(uncached[i : i + 4096]))
            for i in range(0, len(uncached), 4096)
        ]
        self._spans = pa.concat_arrays([self._spans, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return cache_idx[spans.indices.to_numpy()], bounds

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before whitespace that follows non-whitespace, and at word ends if necessary."""
        data, bounds = unpack_binary_array(texts)
        if self._marks_word_starts:
            # SentencePiece prepends a word marker to each span, which represents its leading space.
            data, bounds = np.insert(data, bounds[:-1], ord(" ")), bounds + np.arange(
                len(bounds)
            )
            split_points = np.flatnonzero(
                (data[:-1] == ord(" ")) & (data[1:] > ord(" "))
            )
        else:
            split_points = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        split_points = (
            split_points[split_points >= 2] if self._splits else split_points[:0]
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[split_points[~_follows_space(data, split_points)]] = is_start[
            bounds
        ] = True
        offsets = np.flatnonzero(is_start)
        if (
            self._splits
            and self._splits_words
            and (np.diff(offsets) > LONG_SPAN_BYTES).any()
        ):
            is_start[
                np.fromiter((m.start() for m in _WORD_END.finditer(data)), np.int64)
            ] = True
            offsets = np.flatnonzero(is_start)
        return pack_binary_array(data, offsets), np.searchsorted(offsets, bounds)

    def _encode(self, spans: list[str]) -> pa.Array:
        if self._marks_word_starts:
            ids = self._library.encode([span[1:] for span in spans], num_threads=1)
        else:
            encodings = self._library.encode_batch_fast(spans, add_special_tokens=False)
            ids = [encoding.ids for encoding in encodings]
        return pa.array(ids, self._ids.type)


def _follows_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether the UTF-8 character before each offset is whitespace or a control character."""
    prev_byte = data[offsets - 1]
    is_space = prev_byte <= ord(" ")
    multibyte = np.flatnonzero(prev_byte >= 0x80)
    tails = data[offsets[multibyte, None] - [1, 2, 3]] @ [1, 1 << 8, 1 << 16]
    is_space[multibyte] = np.isin(tails, _UNICODE_SPACE_BYTES) | np.isin(
        tails & 0xFFFF, _UNICODE_SPACE_BYTES
    )
    return is_space


def _splits_on_punctuation(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether the pre-tokenizer always separates a word from trailing punctuation."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(_WORD_END.search(token.content.encode()) for token in added_tokens)
    )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get the encoder."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"A vocabulary must be a .json or a .model file, not {path}")
    suffix = file.suffix
    broadcast = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so an encoder cached here is reused too.
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(suffix, cache["content"])
        return cache["encoder"]

    return get_encoder


def count_tokens(
    docs: DataFrame, vocabulary: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without added special tokens.

    Only counts are returned from Python, and there is no shuffle. A null or empty text has no
    tokens. Rows are counted independently, including duplicates, with no length limit. Empty input
    gives empty output. Other columns are preserved, and an existing ``n_tokens`` is replaced.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [get_encoder().lengths(texts)]

    return with_struct_fields(
        docs, map_text_batches("text", "n_tokens long", count_batch, batch_bytes)
    )
