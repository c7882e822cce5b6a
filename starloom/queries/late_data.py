"""Corrections, stale versions, late-arriving orders and backdated customer records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.measures import loaded_before
from starloom.plans import changes, conflicts, order_history
from starloom.queries.common import (
    CUTOFF,
    cast_dates_to_string,
    resolve_output_root,
    read_raw,
)
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse import marts


def apply_corrections(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Report how corrections since ``cutoff`` changed the orders stored before it."""
    return changes.find_corrections(
        read_table(spark, data_dir, "order_versions"), cutoff
    )


def ignore_stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale, out-of-order versions alongside the newer version they must not overwrite."""
    return order_history.stale_updates(read_table(spark, data_dir, "order_versions"))


def late_arriving_facts(
    spark: SparkSession, data_dir: str, grace_days: int = 30
) -> DataFrame:
    """Return late-arriving orders with the region as of both the order date and arrival date."""
    return changes.find_late_arrivals(*read_raw(spark, data_dir), grace_days)


def history_restatement(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Find facts as of ``cutoff`` that were later re-keyed by backdated customer records."""
    return changes.find_restatements(*read_raw(spark, data_dir), cutoff)


def idempotent_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with redelivered versions, which add raw rows but leave revenue unchanged."""
    feed, versions = read_tables(spark, data_dir, "order_feed", "order_versions")
    return conflicts.redelivery_effect(feed, versions)


def affected_key_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the facts as of ``cutoff``, then refresh and return orders affected by later rows."""
    versions, history = read_raw(spark, data_dir)
    before_cutoff = loaded_before(cutoff)
    fact_table = marts.FactTable(spark, resolve_output_root(spark, root))
    fact_table.rebuild(versions.filter(before_cutoff), history.filter(before_cutoff))
    affected_df = fact_table.refresh(
        versions.filter(before_cutoff),
        history,
        versions.filter(~before_cutoff),
        history.filter(~before_cutoff),
    )
    return affected_df.select(
        "order_id", "cause", "date_key", "customer_key", "revenue_cents", "updated_at"
    )


def scd2_incremental_merge(
    spark: SparkSession, data_dir: str, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the customer dimension as of ``cutoff``, merge later records and return the changes."""
    history = read_table(spark, data_dir, "customer_history")
    dimension = marts.CustomerDimension(spark, resolve_output_root(spark, root))
    dimension.rebuild(history.filter(loaded_before(cutoff)))
    merged_df = dimension.merge(history.filter(~loaded_before(cutoff)))
    return cast_dates_to_string(merged_df, "valid_to", "old_valid_to")


def order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order version with its validity interval, changed fields and revenue impact."""
    return order_history.audit_trail(read_table(spark, data_dir, "order_versions"))


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise new orders, corrections, stale versions, redeliveries and duplicates per batch."""
    return order_history.batch_summary(read_table(spark, data_dir, "order_versions"))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon each month's orders arrive and stop changing, to plan month-end close."""
    versions = read_table(spark, data_dir, "order_versions")
    return order_history.arrival_completeness(versions, horizons=(1, 7, 30, 90))


def customer_rebuild_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by corrected orders so each group can be rebuilt independently."""
    return order_history.compute_rebuild_groups(
        read_table(spark, data_dir, "order_versions")
    )
