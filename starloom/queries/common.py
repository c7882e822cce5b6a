"""Shared defaults, I/O and output formatting helpers for the queries."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star import attributed_orders
from starloom.sources.published import Table, TableSet
from starloom.sources.scratch import scratch_folder
from starloom.sources.tables import read_tables

log = logging.getLogger(__name__)

# Rows loaded before this date form the stored state; the rest form the incremental load.
CUTOFF = date(2025, 10, 1)


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    return root or scratch_folder(spark).path


def publish_report(df: DataFrame, root: str | None) -> DataFrame:
    """Publish ``df`` as the ``report`` table under ``root`` and return it read from storage."""
    spark = df.sparkSession
    tables = TableSet(
        spark, resolve_output_root(spark, root), {"report": Table(df.schema)}
    )
    with tables.draft() as draft:
        stored_df = draft.replace("report", df)
    log.info("The report is in %s", tables.root)
    return stored_df


def read_raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the order versions and customer history tables."""
    return read_tables(spark, data_dir, "order_versions", "customer_history")


def read_model_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the order versions, customer history, products and stores tables."""
    return read_tables(
        spark, data_dir, "order_versions", "customer_history", "products", "stores"
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact, with the customer's region as of the order date."""
    return attributed_orders(*read_raw(spark, data_dir))


def cast_dates_to_string(df: DataFrame, *column_names: str) -> DataFrame:
    """Cast interval end dates to strings, since many clients cannot represent the year 9999."""
    return df.withColumns({name: F.col(name).cast("string") for name in column_names})
