"""Validate and fingerprint any number of batches in one pass, independent of warehouse state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.digests import combined_digest, rows_digest
from starloom.schemas import CHANGE_FIELDS, PAYLOAD_FIELDS, SALES_FIELDS, VERSION_KEY

SALES_HEADER = ",".join(SALES_FIELDS)


def validate_batches(
    batches: DataFrame, sales: DataFrame, changes: DataFrame, batch_col: str
) -> DataFrame:
    """Add each batch's ``sales_rows``, ``change_rows`` and ``fault`` (its first error, or null).

    ``sales`` and ``changes`` come from ``validation.parse_sales`` and ``parse_changes``.
    ``batches`` has one row per ``batch_col`` value, with a ``header_ok`` flag. The error types are
    ``bad_header``, ``invalid_sales``, ``batch_conflict`` and ``invalid_changes``; the last three
    are also returned as count columns.
    """
    # Compare payload hashes to keep shuffled rows small and avoid a sort-based aggregation.
    payload_hash = f"xxhash64({', '.join(PAYLOAD_FIELDS)})"
    sales = (
        sales.groupBy(batch_col, *VERSION_KEY)
        .agg(
            F.expr("count(*) AS sales_rows"),
            F.expr("count_if(NOT is_valid) AS invalid_sales"),
            F.expr(
                f"bigint(min({payload_hash}) != max({payload_hash})) AS batch_conflict"
            ),
        )
        .drop(*VERSION_KEY)
    )
    changes = changes.selectExpr(
        batch_col, "1L AS change_rows", "bigint(NOT is_valid) AS invalid_changes"
    )
    metrics = [
        "sales_rows",
        "change_rows",
        "invalid_sales",
        "batch_conflict",
        "invalid_changes",
    ]
    totals = (
        sales.unionByName(changes, allowMissingColumns=True)
        .groupBy(batch_col)
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in metrics])
    )
    error_sql = """
        CASE WHEN NOT header_ok THEN 'bad_header'
             WHEN invalid_sales > 0 THEN 'invalid_sales'
             WHEN batch_conflict > 0 THEN 'batch_conflict'
             WHEN invalid_changes > 0 THEN 'invalid_changes' END"""
    return (
        batches.join(totals, batch_col, "left")
        .fillna(0, metrics)
        .withColumn("fault", F.expr(error_sql))
    )


def compute_delivery_fingerprints(
    deliveries: DataFrame, order_feed: DataFrame, region_feed: DataFrame
) -> DataFrame:
    """Add row counts, a content ``fingerprint`` and a ``rows_fingerprint`` without line numbers."""
    for name, feed, fields in (
        ("order", order_feed, SALES_FIELDS),
        ("change", region_feed, CHANGE_FIELDS),
    ):
        digests = feed.groupBy("delivery_id").agg(
            F.count("*").alias(f"{name}_rows"),
            rows_digest(["line_no", *fields]).alias(f"_{name}_lines"),
            rows_digest(fields).alias(f"_{name}_values"),
        )
        deliveries = deliveries.join(digests, "delivery_id", "left")
    line_digests = ["_order_lines", "_change_lines"]
    value_digests = ["_order_values", "_change_values"]
    return (
        deliveries.fillna(0, ["order_rows", "change_rows"])
        .withColumn("fingerprint", combined_digest("header_line", *line_digests))
        .withColumn("rows_fingerprint", combined_digest("header_line", *value_digests))
        .drop(*line_digests, *value_digests)
    )


def find_duplicate_deliveries(fingerprints: DataFrame) -> DataFrame:
    """Map each delivery to the first with identical content and the first ignoring row order."""
    first_id = F.min("delivery_id")
    return fingerprints.select(
        "delivery_id",
        "fingerprint",
        "order_rows",
        "change_rows",
        first_id.over(Window.partitionBy("fingerprint")).alias("same_as"),
        first_id.over(Window.partitionBy("rows_fingerprint")).alias("same_rows_as"),
    )
