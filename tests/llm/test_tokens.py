import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from starloom.llm import queries, tokens
from starloom.llm.batches import as_bytes
from starloom.llm.tokens import Encoder, count_tokens, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_parquet_rows,
)
from tests.support import to_multiset

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def encode_with_reference(texts, name=tokens.DEFAULT_VOCABULARY):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        ).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.ids(as_bytes(pa.array(texts)))
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, sample_tables):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(sample_tables)}
    assert to_multiset(queries.token_counts(spark, sample_tables)) == to_multiset(
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        for (doc_id, text), token_ids in zip(
            texts.items(), encode_with_reference(texts.values())
        )
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_and_cache_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 60_000)
    rng = random.Random(0)
    # Build random strings from fragments that tokenizers treat specially.
    fragments = [*"   \n\n\t\rab1.'é你▁ \u0085 　́\x1c", "'s", "<|endoftext|>", "the"]
    with open(vocabulary_path(name), "rb") as file:
        encoder = Encoder(name[name.index(".") :], file.read())
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1000)
        ]
        assert encode_texts(encoder, texts) == encode_with_reference(texts, name)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_punctuation_and_after_multibyte_characters_preserves_token_ids(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "LONG_SPAN_BYTES", 0)
    rng = random.Random(1)
    # Build random strings from word endings, whitespace and characters with whitespace-like bytes.
    fragments = [
        *"  \nat7,.;/\"'。，好语は”…à",
        "'ll",
        "<|endoftext|>",
    ] * 4 + tokens._UNICODE_SPACES
    with open(vocabulary_path(name), "rb") as file:
        encoder = Encoder(name[name.index(".") :], file.read())
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(8000)]
    assert encode_texts(encoder, texts) == encode_with_reference(texts, name)


@pytest.mark.parametrize("unit", ["你好。\n", "语言，", '"key":1,'])
def test_long_text_without_spaces_is_tokenized_in_short_spans(unit, monkeypatch):
    with open(vocabulary_path(), "rb") as file:
        encoder = Encoder(".json", file.read())
    original_encode, seen_spans = encoder._encode, []
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda spans: seen_spans.extend(spans) or original_encode(spans),
    )
    assert encode_texts(encoder, [unit * 20_000]) == encode_with_reference(
        [unit * 20_000]
    )
    assert max(map(len, seen_spans)) < 10


def test_skips_splitting_when_it_would_change_token_ids():
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path())
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "first line\nsecond line"
    assert encode_texts(Encoder(".json", tokenizer.to_str().encode()), [text]) == [
        tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, name):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "n_tokens", F.lit("old")
    )
    rows = collect_sorted(count_tokens(docs_df, vocabulary_path(name), batch_bytes=100))
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in encode_with_reference(EDGE_CASE_TEXTS, name)
    ] * 2
    assert count_tokens(docs_df.limit(0), vocabulary_path(name)).count() == 0
