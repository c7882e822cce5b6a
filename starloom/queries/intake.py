"""Ingestion jobs that read, fingerprint and validate source data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.plans import refusals, screening, uploads, validation
from starloom.queries.common import resolve_output_root, publish_report
from starloom.schemas import FEED_POSITION, LONG, TEXT, schema
from starloom.sources.csv_files import read_uploads
from starloom.sources.folders import list_files, with_sha256
from starloom.sources.published import Table, TableSet
from starloom.sources.scratch import unit_of_work
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse.intake import UploadLandingZone

log = logging.getLogger(__name__)

VALIDATION_TABLES = {
    "invalid_rows": Table(schema(FEED_POSITION, order_id=TEXT, reason=TEXT)),
    "counts": Table(schema(delivery_id=LONG, reason=TEXT, count=LONG)),
}
PARSED_FEED_TABLES = {
    "raw.sales": Table(schema(FEED_POSITION, schemas.SALES)),
    "raw.customer_changes": Table(schema(FEED_POSITION, schemas.HISTORY)),
}


def _read_upload_chunks(
    spark: SparkSession, data_dir: str, **folders: str | None
) -> DataFrame:
    """Read file chunks from ``folders``, or from the uploads table if no folder is given."""
    if any(folders.values()):
        return read_uploads(spark, **folders)
    return uploads.uploads_to_chunks(read_table(spark, data_dir, "store_uploads"))


def sales_csv_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read raw records from sales files with a valid header, in the uploads table or ``folder``."""
    records = uploads.sales_records(
        _read_upload_chunks(spark, data_dir, sales_dir=folder), "upload_id"
    )
    return validation.validate_sales(records).select(*records.columns, "is_valid")


def change_csv_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read raw customer changes from the uploads table or ``folder``, in any column order."""
    records = uploads.change_records(
        _read_upload_chunks(spark, data_dir, changes_dir=folder), "upload_id"
    )
    return validation.validate_changes(records).select(*records.columns, "is_valid")


def header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales upload's header against the contract and report any differences."""
    return uploads.validate_headers(read_table(spark, data_dir, "store_uploads"))


def replay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each upload and flag byte-identical replays of earlier uploads."""
    return uploads.flag_replays(read_table(spark, data_dir, "store_uploads"))


def input_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the size and SHA-256 of each input file in the uploads table or under ``folder``."""
    if folder:
        return uploads.build_manifest(with_sha256(list_files(spark, folder)))
    return uploads.build_manifest(
        uploads.upload_files(read_table(spark, data_dir, "store_uploads"))
    )


def csv_upload_intake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sales_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Stage all new, valid uploads with their ledger entries and return each upload's outcome."""
    chunks = _read_upload_chunks(
        spark, data_dir, sales_dir=sales_dir, changes_dir=changes_dir
    )
    return UploadLandingZone(spark, resolve_output_root(spark, root)).take_in(chunks)


def upload_refusal_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sales_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Write and return all invalid upload headers and records, with their file and line number."""
    with unit_of_work() as scratch:
        chunks = _read_upload_chunks(
            spark, data_dir, sales_dir=sales_dir, changes_dir=changes_dir
        )
        return publish_report(refusals.find_record_errors(chunks, scratch), root)


def delivery_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint large deliveries, distinguishing exact duplicates from reordered ones."""
    tables = read_tables(spark, data_dir, "deliveries", "order_feed", "region_feed")
    return screening.find_duplicate_deliveries(
        screening.compute_delivery_fingerprints(*tables)
    )


def sales_row_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return invalid sales rows and their first failed rule; write them and per-delivery counts."""
    output_tables = TableSet(spark, resolve_output_root(spark, root), VALIDATION_TABLES)
    feed = read_table(spark, data_dir, "order_feed")
    with output_tables.draft() as draft:
        invalid_df = draft.replace("invalid_rows", validation.invalid_sales(feed))
        draft.replace("counts", invalid_df.groupBy("delivery_id", "reason").count())
    log.info("The counts per delivery and reason are in %s", output_tables.root)
    return invalid_df


def change_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer changes with typed columns and their validation result."""
    return validation.parse_changes(read_table(spark, data_dir, "region_feed")).drop(
        "is_valid"
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality issues in the order feed per delivery and field."""
    return validation.profile_columns(
        read_table(spark, data_dir, "order_feed"), "delivery_id"
    )


def raw_sales_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append valid, typed feed rows with lineage columns to a raw table and read them back."""
    valid_df = validation.valid_sales(read_table(spark, data_dir, "order_feed"))
    with TableSet(
        spark, resolve_output_root(spark, root), PARSED_FEED_TABLES
    ).draft() as draft:
        return draft.append("raw.sales", valid_df)


def history_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append valid, typed customer changes with lineage columns to a raw table; read them back."""
    valid_df = validation.valid_changes(read_table(spark, data_dir, "region_feed"))
    with TableSet(
        spark, resolve_output_root(spark, root), PARSED_FEED_TABLES
    ).draft() as draft:
        return draft.append("raw.customer_changes", valid_df)
