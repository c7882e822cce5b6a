"""Jobs that build the star schema layers from the raw tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.functions.measures import loaded_before
from starloom.operators.versions import version_summary
from starloom.plans import reports, star
from starloom.queries.common import (
    CUTOFF,
    cast_dates_to_string,
    resolve_output_root,
    read_model_inputs,
    read_raw,
)
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse import export, marts
from starloom.warehouse.layers import FACTS
from starloom.warehouse.net_sales import NetSales

log = logging.getLogger(__name__)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging layer by deduplicating orders to their latest version."""
    return star.current_orders(read_table(spark, data_dir, "order_versions"))


def scd2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension with validity intervals and surrogate keys."""
    history = read_table(spark, data_dir, "customer_history")
    return cast_dates_to_string(star.customer_dimension(history), "valid_to")


def region_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's consecutive records in the same region into a single interval."""
    history = read_table(spark, data_dir, "customer_history")
    return cast_dates_to_string(star.merge_region_intervals(history), "valid_to")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension (year, month and day) from the dates of current orders."""
    return star.date_dimension(latest_version(spark, data_dir))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current orders with category, store name and customer version as of the order date."""
    versions, history, products, stores = read_model_inputs(spark, data_dir)
    return star.denormalize_sales(
        star.attributed_orders(versions, history, "left"), products, stores
    )


def star_schema_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and publish the facts, the four dimensions and the six checks; return the facts."""
    mart = marts.StarSchema(spark, resolve_output_root(spark, root))
    mart.rebuild(*read_model_inputs(spark, data_dir))
    log.info(
        "Rebuilt %s; checks: %s", mart.root, dict(mart.read(marts.CHECKS).collect())
    )
    return mart.read(FACTS)


def fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the facts as of ``cutoff``, upsert current facts and return each row's merge action."""
    raw_tables = read_raw(spark, data_dir)
    fact_table = marts.FactTable(spark, resolve_output_root(spark, root))
    fact_table.rebuild(*(df.filter(loaded_before(cutoff)) for df in raw_tables))
    return fact_table.merge(star.sales_facts(*raw_tables))


def fact_snapshot_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export facts sorted by ``order_id`` to a new directory and return them with row numbers."""
    output_dir = resolve_output_root(spark, root)
    export.write_snapshot(
        star.sales_facts(*read_raw(spark, data_dir)), output_dir, "order_id"
    )
    return export.read_snapshot(spark, output_dir, schemas.FACTS).orderBy("row_no")


def order_lookup(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Look up quantity and historical region for one order, or all orders with a reversal event."""
    requested_orders = (
        read_table(spark, data_dir, "order_reversals") if order_id is None else order_id
    )
    return reports.look_up_orders(*read_raw(spark, data_dir), requested_orders)


def apply_order_reversals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write current orders to the net sales table, then apply the delete and return events."""
    versions, events = read_tables(spark, data_dir, "order_versions", "order_reversals")
    net_sales = NetSales(spark, resolve_output_root(spark, root))
    net_sales.rebuild(versions)
    net_sales.apply_events(versions, events)
    return net_sales.orders()


def multi_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the version and conflict rules to multi-line orders, keyed by order and line number."""
    line_items = read_table(spark, data_dir, "lineitem").dropna(
        subset=["l_linenumber", "l_shipdate"]
    )
    return version_summary(
        line_items,
        key=["l_orderkey", "l_linenumber"],
        stamp="l_shipdate",
        payload=["l_partkey", "l_suppkey", "l_quantity"],
    )
