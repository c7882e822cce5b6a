import zlib
from statistics import mean

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import language, queries
from starloom.llm.language import (
    identify_language,
    learn_prototypes,
    letter_bits,
    compute_text_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_parquet_rows,
)
from tests.support import create_dataframe

LABELLED_SCHEMA = "lang string, text string"


def test_identifies_language_of_held_out_documents(spark, corpus_tables):
    labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_tables)}
    rows = queries.language_id(spark, corpus_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.96
    )


def test_text_vector_is_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "_SLICE", 5)

    def encode_letter(letter, shift_bytes):
        bits = np.unpackbits(np.frombuffer(letter_bits(ord(letter), 64), np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 8 * shift_bytes)

    texts = ["The cat, é!", "", "12", "a"]
    for text, vector in zip(texts, compute_text_vectors(texts, 64), strict=True):
        letters = [c if c.isalpha() else "\0" for c in f" {text.lower()} "]
        trigrams = [
            trigram
            for trigram in zip(letters, letters[1:], letters[2:])
            if trigram[1] != "\0"
        ]
        trigram_vectors = [
            encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
            for a, b, c in trigrams
        ]
        assert (vector == sum(trigram_vectors)).all()


def test_handles_edge_case_rows_and_ties(spark):
    labelled = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "other"),
        ("c", None),
        ("d", "1"),
    ]
    prototypes = learn_prototypes(create_dataframe(spark, LABELLED_SCHEMA, labelled))
    assert prototypes.languages == ["a", "b"]
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", F.lit("old"))
    for row in collect_sorted(identify_language(docs, prototypes)):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("a" if has_letter else "und")
        assert 0 <= row.score <= has_letter
    assert identify_language(docs.limit(0), prototypes).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    prototypes = learn_prototypes(create_dataframe(spark, LABELLED_SCHEMA, []))
    assert identify_language(make_documents(spark, ["words"]), prototypes).first()[
        2:
    ] == ("und", 0)
