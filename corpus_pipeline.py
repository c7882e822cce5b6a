"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory.
All but the last preserve the input columns, including extra ones. Empty input produces empty
output at every stage, and texts are never truncated.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boilerplate import drop_boilerplate_lines
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.known_languages import (
    is_known_language,
    learn_thresholds,
    with_distinct_words,
)
from starloom.llm.language import identify_language, learn_prototypes
from starloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from starloom.llm.queries import read_corpus_table
from starloom.llm.tokens import vocabulary_path
from starloom.session import build_session
from starloom.sources.files import Location
from starloom.sources.scratch import Scratch, unit_of_work


def _with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, safe from name collisions."""
    return docs.select(*columns, F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language prototypes from labelled documents and drop documents that match none.

    A text must reach half the typical score of held-out texts of the same language and length.
    Null texts and texts without letters are dropped. ``lang`` may be null or wrong, and duplicate
    rows are kept or dropped together. If nothing is labelled, every text with a letter is kept.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_language(
        with_distinct_words(_with_document_struct(docs, "text")), prototypes
    )
    return scored.filter(is_known_language(learn_thresholds(docs))).select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from ``text`` and recompute ``n_chars``.

    Boilerplate-only documents are dropped. Content shared by exact or near duplicates is preserved,
    so the next stage can keep one intact copy. Null is treated as its own source, null and empty
    texts are unchanged, and identical texts within a source count as one page.
    """
    cleaned = drop_boilerplate_lines(
        _with_document_struct(docs, "source", "text"), spare_copies=True
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", n_chars)
    filtered = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return filtered.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping the lowest ``doc_id``.

    Duplicate rows collapse to one. Null ids sort last, and texts without words are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids, token checksums and packed positions.

    A null or empty text yields a single end token. Every row is packed, regardless of ``doc_id``.
    """
    packed = pack_pieces(split_into_pieces(docs, vocabulary_path()))
    return packed.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing intermediates to shared scratch storage as Parquet.

    Each intermediate table is deleted as soon as the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Scratch() as input_scratch, Scratch() as output_scratch:
        for _, stage in filter_stages:
            docs = output_scratch.keep(stage(spark, docs, sf_dir))
            input_scratch.clear()
            input_scratch, output_scratch = output_scratch, input_scratch
        return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences to a new Parquet directory and clean up scratch tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session()
    if Location(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    with unit_of_work():
        assemble_sequences(run(spark, options.data_dir)).write.parquet(options.output)


if __name__ == "__main__":
    main()
