"""Parsed, validated and fingerprinted batches for the loader, built from feeds or CSV files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.digests import rows_digest
from starloom.operators.merge import union_by_name
from starloom.plans.refusals import find_feed_errors, find_record_errors
from starloom.plans.screening import (
    SALES_HEADER,
    compute_delivery_fingerprints,
    validate_batches,
)
from starloom.plans.uploads import (
    change_records,
    first_chunks,
    has_sales_header,
    sales_records,
)
from starloom.plans.validation import parse_sales_with_reason, parse_changes
from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from starloom.session import run_concurrently
from starloom.sources.csv_files import read_chunks
from starloom.sources.folders import list_files, sha256_of, with_sha256
from starloom.sources.literals import empty_frame
from starloom.sources.scratch import Scratch, default_result_scratch

_ERROR_MESSAGES = {
    "bad_header": f"the sales header must be {SALES_HEADER}",
    "invalid_sales": "{invalid_sales} of {sales_rows} sales rows are invalid: {reasons}",
    "batch_conflict": "{batch_conflict} order versions are sent with differing values",
    "invalid_changes": "{invalid_changes} of {change_rows} customer changes are invalid",
}
_MAX_PREVIEW_CHARS = 500
# Filters that select example records for each error type.
_ERROR_EXAMPLE_FILTERS = {
    "bad_header": "reason = 'bad_header'",
    "invalid_sales": "file_kind = 'sales' AND reason != 'batch_conflict'",
    "batch_conflict": "reason = 'batch_conflict'",
    "invalid_changes": "file_kind = 'changes'",
}


@dataclass(frozen=True)
class Batch:
    """Typed sales rows and customer changes that are loaded atomically.

    ``fault`` is the error found by validating the batch in isolation, if any, and ``fault_place``
    locates an example record. For CSV batches, ``files`` has each file's ``path`` and ``sha256``.
    """

    source_name: str
    batch_hash: str
    sales: DataFrame
    changes: DataFrame
    sales_rows: int
    change_rows: int
    fault: str | None = None
    fault_detail: str = ""
    fault_place: str = ""
    delivery_id: int | None = None
    files: DataFrame | None = None


def _collect_validation_results(
    headers: DataFrame, sales: DataFrame, changes: DataFrame, batch_col: str
) -> list[Row]:
    """Collect validation results in batch order, including invalid row counts per rule."""
    reasons = (
        sales.filter("NOT is_valid")
        .groupBy(batch_col, "reason")
        .agg(F.expr("concat(reason, ' in ', string(count(*))) AS text"))
        .groupBy(batch_col)
        .agg(F.expr("array_join(sort_array(collect_list(text)), ', ') AS reasons"))
    )
    validated = validate_batches(headers, sales, changes, batch_col)
    return sorted(validated.join(reasons, batch_col, "left").collect())


def _build_validated_batch(
    validation: Row, sales: DataFrame, changes: DataFrame, **metadata
) -> Batch:
    return Batch(
        sales=sales.selectExpr(*SALES_FIELDS),
        changes=changes.selectExpr(*CHANGE_FIELDS),
        sales_rows=validation.sales_rows,
        change_rows=validation.change_rows,
        fault=validation.fault,
        fault_detail=_ERROR_MESSAGES.get(validation.fault, "").format(
            **validation.asDict()
        ),
        **metadata,
    )


def delivery_batches(
    deliveries: DataFrame,
    order_feed: DataFrame,
    region_feed: DataFrame,
    scratch: Scratch = default_result_scratch,
) -> list[Batch]:
    """Return one batch per delivery in arrival order, readable until ``scratch`` is cleaned up.

    The feeds are parsed once and partitioned by delivery, so each load reads only its own rows
    regardless of the number of deliveries. One validation row per delivery is collected to the
    driver, since each delivery is committed separately.
    """
    header_ok = f"header_line <=> '{SALES_HEADER}' AS header_ok"
    metadata = compute_delivery_fingerprints(
        deliveries, order_feed, region_feed
    ).selectExpr("delivery_id", "source_name", "fingerprint", header_ok)
    spark = deliveries.sparkSession
    (sales, read_sales), (changes, read_changes), headers = run_concurrently(
        spark,
        lambda: scratch.keep_split(parse_sales_with_reason(order_feed), "delivery_id"),
        lambda: scratch.keep_split(parse_changes(region_feed), "delivery_id"),
        lambda: scratch.keep(metadata),
    )
    empty_sales = empty_frame(spark, schemas.SALES)
    empty_changes = empty_frame(spark, schemas.HISTORY)
    batches = [
        _build_validated_batch(
            validation,
            (
                read_sales(validation.delivery_id)
                if validation.sales_rows
                else empty_sales
            ),
            (
                read_changes(validation.delivery_id)
                if validation.change_rows
                else empty_changes
            ),
            source_name=validation.source_name,
            batch_hash=validation.fingerprint,
            delivery_id=validation.delivery_id,
        )
        for validation in _collect_validation_results(
            headers, sales, changes, "delivery_id"
        )
    ]
    return _with_error_locations(batches, sales, changes)


def _with_error_locations(
    batches: list[Batch], sales: DataFrame, changes: DataFrame
) -> list[Batch]:
    """Add error locations to deliveries with row errors, in one job that reads only their rows."""
    invalid_ids = [
        batch.delivery_id
        for batch in batches
        if batch.fault not in (None, "bad_header")
    ]
    feeds = (
        df.filter(F.col("delivery_id").isin(invalid_ids)) for df in (sales, changes)
    )
    errors = find_feed_errors(*feeds).collect() if invalid_ids else []
    examples = {(row.delivery_id, row.fault): row for row in errors}

    def add_error_location(batch: Batch) -> Batch:
        if not (row := examples.get((batch.delivery_id, batch.fault))):
            return batch
        feed_name = "changes" if batch.fault == "invalid_changes" else "sales"
        source = f"the {feed_name} in {batch.source_name}"
        return replace(
            batch,
            fault_place=_format_error_location(
                row.line_no, source, row.reason, row.subject
            ),
        )

    return list(map(add_error_location, batches))


def _format_error_location(
    line_no: int, source: str, reason: str, text: str | None
) -> str:
    return f"line {line_no} of {source} ({reason})" + (
        f": {text[:_MAX_PREVIEW_CHARS]}" if text else ""
    )


def csv_batch(
    spark: SparkSession,
    sales_path: str,
    changes_path: str | None = None,
    scratch: Scratch = default_result_scratch,
) -> Batch:
    """Build a batch from a sales CSV file or folder and an optional changes file or folder.

    Its rows, error and fingerprint depend on file contents, not on file names or sizes.
    """
    sales_files = list_files(spark, sales_path, scratch)
    empty_listing = empty_frame(spark, sales_files.schema)
    change_files = (
        list_files(spark, changes_path, scratch) if changes_path else empty_listing
    )
    input_files = union_by_name(
        sales_files.selectExpr("*", "true AS is_sales"),
        change_files.selectExpr("*", "false AS is_sales"),
    )
    sales_chunks = read_chunks(sales_files, "sales_csv")
    change_chunks = read_chunks(change_files, "changes_csv")
    sales, changes, files = scratch.keep_all(
        parse_sales_with_reason(sales_records(sales_chunks)),
        parse_changes(change_records(change_chunks)),
        with_sha256(input_files),
    )
    header = first_chunks(sales_chunks).agg(
        (F.count_if(~has_sales_header()) == 0).alias("header_ok")
    )
    inputs = [df.withColumn("batch", F.lit(0)) for df in (header, sales, changes)]
    (validation,), batch_hash = run_concurrently(
        spark,
        lambda: _collect_validation_results(*inputs, "batch"),
        lambda: _fingerprint(files, sales_path),
    )
    batch = _build_validated_batch(
        validation,
        sales,
        changes,
        source_name=str(sales_path).rstrip("/").rpartition("/")[2],
        batch_hash=batch_hash,
        files=files.selectExpr(
            "location AS path", "sha256", f"'{batch_hash}' AS batch_hash"
        ),
    )
    if not batch.fault:
        return batch
    chunks = union_by_name(sales_chunks, change_chunks).withColumn(
        "upload_id", F.lit(0)
    )
    errors = find_record_errors(chunks, scratch).filter(
        _ERROR_EXAMPLE_FILTERS[batch.fault]
    )
    error = errors.orderBy("source_name", "line_no").first()
    location = _format_error_location(
        error.line_no, error.source_name, error.reason, error.record_text
    )
    return replace(batch, fault_place=location)


def _fingerprint(files: DataFrame, sales_path: str) -> str:
    """Return the SHA-256 of a sales/changes pair, as for uploads, or else a hash of file hashes."""
    summary_df = files.filter("is_sales OR size_bytes > 0").agg(
        F.expr("count_if(is_sales) AS sales_files"),
        F.expr("count(*) AS files"),
        F.expr("max(if(is_sales, location, NULL)) AS sales"),
        F.expr("max(if(is_sales, NULL, location)) AS changes"),
        F.sha2(rows_digest(["is_sales", "sha256"]), 256).alias("of_digests"),
    )
    summary = summary_df.first()
    if not summary.sales_files:
        raise FileNotFoundError(f"There is no sales file at {sales_path}")
    if summary.sales_files > 1 or summary.files > 2:
        return summary.of_digests
    return summary_df.select(sha256_of("sales", "changes")).first()[0]
