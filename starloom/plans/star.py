"""The star schema: current orders, the dimensions and the sales facts.

The model has two time axes. ``updated_at`` determines the current version of an order, regardless
of arrival time. That version's ``order_date`` determines the customer version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.digests import surrogate_key
from starloom.functions.measures import OPEN_END, revenue_cents
from starloom.operators.intervals import (
    as_of_join,
    interval_join,
    collapse_runs,
    with_interval_end,
)
from starloom.operators.merge import with_prefix
from starloom.operators.skew import lookup_join
from starloom.operators.versions import latest_rows
from starloom.schemas import CHANGE_FIELDS, FACT_FIELDS, SALES_FIELDS, VERSION_ORDER


def current_orders(versions: DataFrame) -> DataFrame:
    """Build the staging layer: the latest version of each order by timestamp, then batch hash."""
    return latest_rows(versions, "order_id", VERSION_ORDER).select(*SALES_FIELDS)


def customer_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with ``[valid_from, valid_to)`` intervals.

    Consecutive records with the same region are not merged, so a surrogate key never disappears.
    """
    return with_interval_end(history, "customer_id", "valid_from", "next_from").select(
        surrogate_key("customer_id", "valid_from").alias("customer_key"),
        *CHANGE_FIELDS,
        F.expr(f"coalesce(next_from, DATE '{OPEN_END}') AS valid_to"),
    )


def merge_region_intervals(history: DataFrame) -> DataFrame:
    """Merge each customer's consecutive records with the same region into one interval."""
    return collapse_runs(history, "customer_id", "valid_from", "region").selectExpr(
        "customer_id",
        "valid_from",
        f"coalesce(run_end, DATE '{OPEN_END}') AS valid_to",
        "region",
        "previous_value AS previous_region",
        "run_length AS records",
    )


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct dates of current orders."""
    return (
        orders.selectExpr("order_date AS date_key")
        .distinct()
        .selectExpr(
            "date_key",
            "year(date_key) AS calendar_year",
            "month(date_key) AS calendar_month",
            "day(date_key) AS day_of_month",
        )
    )


def join_customer_version(
    orders: DataFrame,
    history: DataFrame,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    prefix: str = "",
) -> DataFrame:
    """Join each order to the customer version in effect on its order date.

    Adds ``revenue_cents``, ``customer_key``, ``region`` and ``valid_from``. An ``inner`` join drops
    orders with no customer version, and a ``left`` join keeps them. Unless ``orders`` is a stored
    table, pass its source versions as ``like``. ``prefix`` is prepended to input and output column
    names, for rows that hold several states of an order.
    """
    join_key, date_col, start_col = (
        prefix + name for name in ("customer_id", "order_date", "valid_from")
    )
    customer_key = surrogate_key("customer_id", "valid_from").alias("customer_key")
    return as_of_join(
        orders.withColumn(f"{prefix}revenue_cents", revenue_cents(prefix)),
        with_prefix(history.select(customer_key, *CHANGE_FIELDS), prefix),
        join_key,
        date_col,
        start_col,
        how,
        like=None if like is None else with_prefix(like, prefix),
        condition=f"{date_col} < DATE '{OPEN_END}'",
    )


def attributed_orders(
    versions: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return current orders with their revenue and the customer version as of the order date."""
    return join_customer_version(current_orders(versions), history, how, like=versions)


def select_fact_columns(attributed: DataFrame, *extra_cols: str) -> DataFrame:
    """Project attributed orders to the fact table schema, followed by ``extra_cols``."""
    return attributed.withColumnRenamed("order_date", "date_key").select(
        *FACT_FIELDS, *extra_cols
    )


def sales_facts(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Rebuild the fact table from the raw layer."""
    return select_fact_columns(attributed_orders(versions, history))


def build_facts_from_staging(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the fact table from stored current orders and the stored customer dimension."""
    bounds = ("valid_from", "valid_to")
    attributed = interval_join(orders, customers, "customer_id", "order_date", bounds)
    return select_fact_columns(attributed.withColumn("revenue_cents", revenue_cents()))


def facts_with_region(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Join stored facts to their customer version, matching the schema of attributed orders."""
    customers = customer_dimension(history).drop("valid_to")
    return lookup_join(facts, customers, "customer_key").withColumnRenamed(
        "date_key", "order_date"
    )


def denormalize_sales(
    attributed: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich orders with dimension attributes, which are null for unmatched keys."""
    enriched = lookup_join(attributed, products, "product_id", "left")
    return lookup_join(enriched, stores, "store_id", "left").select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_key",
        "region",
        "valid_from",
        "category",
        "store_name",
        "revenue_cents",
    )
