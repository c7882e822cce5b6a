"""Bulk ingestion of CSV batches in a single commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.skew import lookup_join
from starloom.plans.screening import validate_batches
from starloom.plans.uploads import (
    ARRIVAL_ORDER,
    change_records,
    first_chunks,
    has_sales_header,
    sales_records,
    with_first_upload,
)
from starloom.plans.validation import parse_changes, parse_sales
from starloom.schemas import TEXT, schema
from starloom.session import run_concurrently
from starloom.sources.published import Table, TableSet
from starloom.sources.scratch import Scratch, materialize, materialize_unless_small

SALES = "sales"
CHANGES = "changes"
LEDGER = "ledger"


class UploadLandingZone(TableSet):
    """A landing zone for valid uploads, with a ledger of their fingerprints.

    Uploads are validated in isolation, not against the warehouse's orders or dimensions.
    """

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            SALES: Table(schemas.RAW_SALES),
            CHANGES: Table(schema(schemas.HISTORY, batch_hash=TEXT)),
            LEDGER: Table(schemas.LEDGER),
        }
        super().__init__(spark, root, tables)

    def take_in(self, uploads: DataFrame) -> DataFrame:
        """Stage valid uploads, deduplicated by content, and return the outcome of every upload.

        ``uploads`` comes from ``csv_files.read_uploads`` or ``uploads.uploads_to_chunks``.
        """
        with Scratch() as scratch, self.draft() as draft:
            files, sales, changes = scratch.keep_all(
                first_chunks(uploads).select(
                    *ARRIVAL_ORDER,
                    "source_name",
                    "batch_hash",
                    has_sales_header().alias("header_ok")
                ),
                parse_sales(sales_records(uploads, "upload_id")),
                parse_changes(change_records(uploads, "upload_id")),
            )
            validated = materialize_unless_small(
                validate_batches(files, sales, changes, "upload_id"), uploads
            )
            outcomes = materialize(_upload_outcomes(validated, draft.read(LEDGER)))
            staged = outcomes.filter("outcome = 'staged'")
            hashes = staged.select("upload_id", "batch_hash")
            run_concurrently(
                self.spark,
                lambda: draft.append(SALES, lookup_join(sales, hashes, "upload_id")),
                lambda: draft.append(
                    CHANGES, lookup_join(changes, hashes, "upload_id")
                ),
                lambda: draft.append(
                    LEDGER, staged.withColumnRenamed("sales_rows", "row_count")
                ),
            )
        return outcomes


def _upload_outcomes(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    # Identical uploads have the same validation result, so only the first valid copy is staged.
    known_hashes = ledger.selectExpr("batch_hash", "true AS in_ledger")
    outcome = "coalesce(fault, if(is_replay OR in_ledger, 'replayed', 'staged'))"
    return (
        lookup_join(
            with_first_upload(validated),
            known_hashes,
            "batch_hash",
            "left",
            like=validated,
        )
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(
            "upload_id",
            "source_name",
            "batch_hash",
            "outcome",
            "if(outcome = 'staged', sales_rows, 0) AS sales_rows",
            "if(outcome = 'staged', change_rows, 0) AS change_rows",
        )
    )
