"""Uploads: batches whose files are stored as text in ``sales_csv`` and ``changes_csv``.

Each row of an uploads table holds both files in full. Files read from directories are instead split
into chunks that each repeat the file's header, so every row can be parsed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.csv_text import (
    data_records,
    header_line,
    last_field_index,
    split_fields,
)
from starloom.functions.digests import file_pair_digest
from starloom.operators.windows import with_window_measures, running_min
from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from starloom.sources.scratch import materialize_unless_small
from starloom.sources.sizes import may_leave_cores_idle

# Uploads are processed in this order.
ARRIVAL_ORDER = ["received_at", "upload_id"]

# Suffixes of a run's input files, and file name substrings that identify trial loads.
INPUT_SUFFIXES = (".csv", ".sql", ".py")
EXCLUDED_NAME_WORDS = ("probe", "rollback")


def _header_fields(csv_col: str) -> Column:
    return F.coalesce(split_fields(header_line(F.col(csv_col))), F.array())


def has_sales_header(csv_col: str = "sales_csv") -> Column:
    """Check whether the CSV header has exactly the sales fields, in order."""
    # Fast path: match the common header formats without splitting fields.
    fast_checks = [
        F.startswith(csv_col, F.lit(",".join(SALES_FIELDS) + eol))
        for eol in ("\n", "\r\n")
    ]
    return (
        fast_checks[0]
        | fast_checks[1]
        | (_header_fields(csv_col) == F.lit(SALES_FIELDS))
    )


def _split_records(uploads: DataFrame, csv_col: str, *keep: str) -> DataFrame:
    if may_leave_cores_idle(uploads):
        # Parsing costs far more than shuffling the text, and one row group can hold many files.
        uploads = uploads.repartition(
            uploads.sparkSession.sparkContext.defaultParallelism
        )
    records = uploads.select(
        "*", F.posexplode(data_records(F.col(csv_col))).alias("nth", "record")
    )
    if "line_no" in keep:
        records = records.withColumn("line_no", F.expr("records_before + nth + 2"))
    return records.select(*keep, split_fields(F.col("record")).alias("fields"))


def sales_records(uploads: DataFrame, *keep: str) -> DataFrame:
    """Parse sales files with a valid header into string columns. Empty values become null."""
    records = _split_records(uploads.filter(has_sales_header()), "sales_csv", *keep)
    return records.selectExpr(
        *keep,
        *[
            f"nullif(get(fields, {i}), '') AS {name}"
            for i, name in enumerate(SALES_FIELDS)
        ],
    )


def change_records(uploads: DataFrame, *keep: str) -> DataFrame:
    """Parse change files into string columns, resolving fields by name from each file's header."""
    field_indexes = F.struct(
        *[last_field_index(F.col("header"), n).alias(n) for n in CHANGE_FIELDS]
    )
    files = (
        uploads.filter("changes_csv != ''")
        .withColumn("header", _header_fields("changes_csv"))
        .withColumn("place", field_indexes)
    )
    return _split_records(files, "changes_csv", *keep, "place").selectExpr(
        *keep,
        *[f"nullif(get(fields, place.{name}), '') AS {name}" for name in CHANGE_FIELDS],
    )


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Return each sales header's validation result and the position of its first mismatch."""
    expected = ", ".join(f"'{name}'" for name in SALES_FIELDS)
    field_matches = (
        f"zip_with(header, array({expected}), (found, wanted) -> found <=> wanted)"
    )
    return uploads.withColumn("header", _header_fields("sales_csv")).selectExpr(
        "upload_id",
        f"""CASE WHEN size(header) = 0 THEN 'no_header'
                 WHEN header = array({expected}) THEN 'ok'
                 WHEN size(array_except(array({expected}), header)) > 0 THEN 'missing_names'
                 WHEN size(header) > {len(SALES_FIELDS)} THEN 'extra_fields'
                 ELSE 'wrong_order' END AS verdict""",
        "size(header) AS field_count",
        f"int(nullifzero(array_position({field_matches}, false))) AS first_mismatch",
    )


def with_batch_hash(uploads: DataFrame) -> DataFrame:
    """Add ``batch_hash``, a hash of each upload's file contents that ignores file names."""
    return uploads.withColumn(
        "batch_hash", file_pair_digest("sales_csv", "changes_csv")
    )


def uploads_to_chunks(uploads: DataFrame) -> DataFrame:
    """Convert each upload to a single chunk with its ``batch_hash`` and ``path``."""
    chunk_exprs = ["source_name AS path", "0L AS piece", "0L AS records_before"]
    return with_batch_hash(uploads).selectExpr("*", *chunk_exprs)


def first_chunks(chunks: DataFrame) -> DataFrame:
    """Return the first chunk of each sales file."""
    return chunks.filter("piece = 0 AND sales_csv IS NOT NULL")


def with_first_upload(hashed: DataFrame) -> DataFrame:
    """Add ``first_upload_id``, the earliest upload with this ``batch_hash``, and ``is_replay``."""
    measures = {"earliest": running_min(F.struct(*ARRIVAL_ORDER))}
    return with_window_measures(
        hashed, "batch_hash", ARRIVAL_ORDER, measures
    ).selectExpr(
        *hashed.columns,
        "earliest.upload_id AS first_upload_id",
        "earliest.upload_id != upload_id AS is_replay",
    )


def flag_replays(uploads: DataFrame) -> DataFrame:
    """Hash each upload and flag those that are byte-identical to an earlier upload."""
    hashed = materialize_unless_small(
        with_batch_hash(uploads).select(*ARRIVAL_ORDER, "batch_hash"), uploads
    )
    return with_first_upload(hashed).drop("received_at")


def upload_files(
    uploads: DataFrame, *keep: str, folder: str = "concat(string(upload_id), '/', kind)"
) -> DataFrame:
    """Return the ``path``, ``name``, ``size_bytes`` and ``sha256`` of each file in ``uploads``.

    ``folder`` is a SQL expression for the file's directory. It can reference ``kind``, which is
    ``sales`` or ``changes``.
    """
    return (
        uploads.selectExpr(
            "*", "stack(2, 'sales', sales_csv, 'changes', changes_csv) (kind, text)"
        )
        .filter("text IS NOT NULL")
        .selectExpr(
            *keep,
            f"concat({folder}, '/', source_name) AS path",
            "source_name AS name",
            "bigint(octet_length(text)) AS size_bytes",
            "sha2(text, 256) AS sha256",
        )
    )


def build_manifest(
    files: DataFrame,
    suffixes: Sequence[str] = INPUT_SUFFIXES,
    excluded_words: Sequence[str] = EXCLUDED_NAME_WORDS,
) -> DataFrame:
    """List the size and SHA-256 of files whose name has an allowed suffix and no excluded word."""
    name = F.col("name")
    is_included = F.lit(False)
    for suffix in suffixes:
        is_included |= name.endswith(suffix)
    for word in excluded_words:
        is_included &= ~name.contains(word)
    return files.filter(is_included).select("path", "size_bytes", "sha256")
