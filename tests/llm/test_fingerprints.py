import random
from statistics import mean

from pyspark.sql import functions as F

from starloom.llm import fingerprints
from starloom.llm.fingerprints import (
    DIGEST_BYTES,
    add_fingerprint,
    bucket_counts,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_parquet_rows,
)
from tests.support import create_dataframe


def similarity_scores(spark, pairs):
    df = create_dataframe(
        spark, "doc_id long, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    df = add_fingerprint(add_fingerprint(df, "a", "a"), "b", "b")
    scored = collect_sorted(
        df.select(
            "doc_id", fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
        )
    )
    assert all(0 <= score_ab == score_ba <= 1 for _, score_ab, score_ba in scored)
    return [row[1] for row in scored]


def test_similarity_decreases_with_edit_size(spark, sample_tables):
    texts = [
        row["text"]
        for row in read_parquet_rows(sample_tables)
        if len(row["text"]) > 500
    ]

    def score_edits(edit_fraction):
        edit_sizes = [round(len(text) * edit_fraction) for text in texts]
        others = texts[1:] + texts[:1]
        return similarity_scores(
            spark,
            [(t, t[size:] + o[:size]) for t, o, size in zip(texts, others, edit_sizes)],
        )

    unchanged, small_edit, large_edit, replaced = map(score_edits, (0, 0.02, 0.25, 1))
    assert (
        set(unchanged) == {1}
        and mean(small_edit) > mean(large_edit) > mean(replaced) + 0.2
    )
    assert (
        mean(
            edited_score > replaced_score
            for edited_score, replaced_score in zip(large_edit, replaced)
        )
        > 0.97
    )


def test_counts_each_byte_six_times_regardless_of_batch_size(monkeypatch):
    text = random.Random(0).randbytes(1000)
    unbatched_counts = bucket_counts(text)
    monkeypatch.setattr(fingerprints, "_BATCH_BYTES", 7)
    assert (
        unbatched_counts.sum() == 6000
        and (bucket_counts(text) == unbatched_counts).all()
    )


def test_fingerprints_edge_case_and_duplicate_texts(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "fingerprint", F.lit(0)
    )
    digests = [row.fingerprint for row in collect_sorted(add_fingerprint(docs))]
    assert (
        digests[: len(EDGE_CASE_TEXTS)] == digests[len(EDGE_CASE_TEXTS) :]
        and digests[0] == digests[1]
    )
    assert len(set(digests)) == len(EDGE_CASE_TEXTS) - 1
    assert {len(digest) for digest in digests} == {2 * DIGEST_BYTES}
    assert add_fingerprint(docs.limit(0)).count() == 0
    assert (
        docs.select(
            fingerprint_similarity(F.lit(digests[0]), F.lit(None).cast("string"))
        ).first()[0]
        is None
    )
