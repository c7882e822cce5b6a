"""Conflict detection, data quality checks and audits."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import changes, conflicts, order_history, quality, repairs, star
from starloom.queries.common import CUTOFF, read_model_inputs, read_raw, publish_report
from starloom.schemas import BOOLEAN, LONG, TEXT, schema
from starloom.sources.literals import literal_frame
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse.comparison import compare_since

# Default control totals for the warehouse acceptance checks.
EXPECTED_TOTALS = {
    "fact_rows": 1220,
    "revenue_cents": 7_821_134,
    "customer_versions": 66,
    "raw_sales_rows": 1255,
    "committed_batches": 2,
}


def in_batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions with conflicting payloads within a single delivery."""
    return conflicts.in_batch_conflicts(read_table(spark, data_dir, "order_feed"))


def cross_batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that conflict with a stored version, and list the differing columns."""
    feed, versions = read_tables(spark, data_dir, "order_feed", "order_versions")
    return conflicts.cross_batch_conflicts(feed, versions)


def stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of the orders in the feed, including superseded versions."""
    return conflicts.stored_versions(
        *read_tables(spark, data_dir, "order_versions", "order_feed")
    )


def duplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that would create duplicate records for a customer and effective date."""
    feed, history = read_tables(spark, data_dir, "region_feed", "customer_history")
    return conflicts.duplicate_history(feed, history)


def upload_conflict_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backlog upload would load in sequence, or which upload blocks it."""
    return conflicts.admit_uploads(read_table(spark, data_dir, "store_uploads"))


def quality_report(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Run the six quality checks after upserting current facts into the facts as of ``cutoff``."""
    inputs = read_model_inputs(spark, data_dir)
    return quality.quality_report(changes.entries_after_upsert(*inputs, cutoff))


def expectation_report(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] = EXPECTED_TOTALS
) -> DataFrame:
    """Report whether each total matches ``expected`` and each of the six checks returns zero."""
    versions, history, products, stores = read_model_inputs(spark, data_dir)
    entries = quality.reconcile_with_rebuild(
        quality.build_staged_entries(versions, history, products, stores)
    )
    counts = quality.table_counts(
        versions, history, read_table(spark, data_dir, "batch_ledger")
    )
    return quality.expectation_report(entries, counts, expected)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for raw rows, customer versions, batches, facts and revenue."""
    versions, history = read_raw(spark, data_dir)
    ledger = read_table(spark, data_dir, "batch_ledger")
    return quality.table_counts(
        versions, history, ledger, star.sales_facts(versions, history)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks each delivery would fail and their values, without publishing anything.

    To reject a delivery on these checks, pass its rows to ``quality.enforce_quality_gate``.
    """
    table_names = [
        "deliveries",
        "order_feed",
        "region_feed",
        "customer_history",
        "products",
        "stores",
    ]
    return quality.check_delivery_quality(*read_tables(spark, data_dir, *table_names))


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders with no matching customer, product or store, and the revenue affected."""
    staged_df = quality.build_staged_entries(*read_model_inputs(spark, data_dir))
    return quality.unresolved_references(staged_df)


def daily_reconciliation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Reconcile staging with the facts as of ``cutoff`` by day to expose offsetting errors."""
    return changes.daily_reconciliation(*read_raw(spark, data_dir), cutoff)


def state_diff(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, root: str | None = None
) -> DataFrame:
    """Return the facts that differ between the state as of ``cutoff`` and the current state.

    Also writes the table counts of both states and an equality flag under ``root``.
    """
    diff = compare_since(*read_raw(spark, data_dir), cutoff)
    states_equal = diff.equal()
    counts = [(name, *pair, states_equal) for name, pair in diff.counts.items()]
    report_schema = schema(
        table_count=TEXT, before=LONG, after=LONG, states_equal=BOOLEAN
    )
    publish_report(literal_frame(spark, counts, report_schema), root)
    return diff.facts


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with multiple raw rows and the overcount if they were not deduplicated."""
    return order_history.duplicated_orders(
        read_table(spark, data_dir, "order_versions")
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that are unregistered, missing, or differ from the ledger's row count."""
    return quality.find_ledger_mismatches(
        *read_tables(spark, data_dir, "batch_ledger", "order_versions")
    )


def key_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely known ID for each unknown customer, product or store ID."""
    return repairs.suggest_key_corrections(*read_model_inputs(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find current orders priced at least ``factor`` times above or below the product median."""
    return repairs.find_price_outliers(
        read_table(spark, data_dir, "order_versions"), factor
    )
