import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, read_parquet_rows
from tests.llm.test_packing import expected_pieces, sequence_lengths
from tests.support import to_multiset, create_dataframe, list_scratch_dirs

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, site int"


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)

    def generate_text(word_count):
        """Generate text from random four-letter words."""
        return " ".join(
            "".join(rng.choices("abcdefgh", k=4)) for _ in range(word_count)
        )

    benchmark_text = generate_text(15)
    benchmark_df = create_dataframe(
        spark, "item_id long, text string", [(1, benchmark_text)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean_texts = {n: generate_text(100) for n in range(10)} | {
        10: generate_text(20_000)
    }
    texts = {n: f"{text}\nabcd footer" for n, text in clean_texts.items()}
    texts |= {20: None, 21: "12 34", 22: "ωψχ φυτ", 30: "abcd footer"}
    texts |= {
        40: clean_texts[0],
        41: f"{clean_texts[1]} more",
        50: f"{generate_text(50)} {benchmark_text} {generate_text(50)}",
    }
    rows = [
        (n, text, "xx" if n < 5 else None, None, 0, 1, 2) for n, text in texts.items()
    ]
    docs_df = create_dataframe(spark, DOCUMENT_SCHEMA, [*rows, rows[2]])
    remaining_ids = set(texts)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [{20, 21, 22}, {30}, {40, 41}, {50}], strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        remaining_ids -= removed_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert to_multiset(docs_df.drop("lang", "source")) == to_multiset(
        (n, t, len(t), 1, 2) for n, t in clean_texts.items()
    )
    pieces = pack(spark, docs_df, str(tmp_path)).collect()
    assert to_multiset(
        (*row[:4], bytes(row.token_ids)) for row in pieces
    ) == to_multiset(expected_pieces(clean_texts, clean_texts.values(), 1024))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_tables, name, stage
):
    rows = [
        (n or None, text, None, None, None, 1, 2)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_dataframe(spark, DOCUMENT_SCHEMA, rows * 2)
    longest_doc_id = len(EDGE_CASE_TEXTS) - 1
    assert longest_doc_id in {
        row.doc_id for row in stage(spark, docs_df, sample_tables).collect()
    }
    assert stage(spark, docs_df.limit(0), sample_tables).count() == 0


def test_pipeline_packs_most_sample_documents(spark, sample_tables):
    rows = corpus_pipeline.run(spark, sample_tables).collect()
    assert max(sequence_lengths(rows)) <= 1024
    assert (
        0.75
        < len({row.doc_id for row in rows}) / len(read_parquet_rows(sample_tables))
        < 1
    )


def test_job_writes_packed_sequences_and_rejects_existing_output(
    spark, sample_tables, tmp_path
):
    initial_scratch_dirs = list_scratch_dirs(spark)
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([sample_tables, output_path])
    assert list_scratch_dirs(spark) == initial_scratch_dirs
    with pytest.raises(SystemExit):
        corpus_pipeline.main([sample_tables, output_path])
    lengths = [
        len(row.token_ids) // 4 for row in spark.read.parquet(output_path).collect()
    ]
    assert max(lengths) <= 1024 and sum(lengths) > 0.95 * 1024 * len(lengths)
