"""Queries that apply the corpus operators to the ``documents``, ``benchmark`` and ``pages`` tables.

Queries that can be expressed in SQL are accompanied by an equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate_lines
from starloom.llm.decontamination import find_benchmark_matches
from starloom.llm.jaccard import similarity_classes
from starloom.llm.language import identify_language, learn_prototypes
from starloom.llm.licenses import fit_license_model, scan_licenses
from starloom.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from starloom.llm.packing import SEQUENCE_TOKENS, split_into_pieces, pack_pieces
from starloom.llm.sharding import assign_shards, record_size
from starloom.llm.tokens import count_tokens, vocabulary_path
from starloom.sources.sizes import may_leave_cores_idle
from starloom.sources.tables import table_path

SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single file if needed: one row group runs as one task."""
    df = spark.read.parquet(table_path(data_dir, name))
    if may_leave_cores_idle(df) and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


LINES_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT l.source, bare
    FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE bare <> ''
    GROUP BY l.source, bare, pages
    HAVING count(DISTINCT doc_id) >= {MIN_PAGES} AND count(DISTINCT doc_id) / pages > {MAX_RATIO}
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM lines l
    LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, c.text,
    coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped, 0)::INT AS n_dropped
FROM documents LEFT JOIN cleaned c USING (doc_id)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines repeated on over 1% of its source's pages."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SIMILARITY_CLASSES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i : i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates: 90% alike in their shingles of three words."""
    return similarity_classes(read_corpus_table(spark, data_dir), words=3, percent=90)


_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS w FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item_id, n,
        unnest([array_to_string(w[i : i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark WHERE text <> '')
    WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
        unnest([array_to_string(w[i : i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(w), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return find_benchmark_matches(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = split_into_pieces(read_corpus_table(spark, data_dir), vocabulary_path())
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size; identical texts share a shard."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("text_digest"),
    )
    return assign_shards(records, "text_digest", "size", shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family each document declares and the location of the declaration."""
    return scan_licenses(read_corpus_table(spark, data_dir), fit_license_model())


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and holding out the rest for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    prototypes = learn_prototypes(docs.filter(~_is_held_out()))
    predictions = identify_language(docs.select("doc_id", "text"), prototypes)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those longer than one training sequence."""
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )
