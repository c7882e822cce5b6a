"""Analyze order history in the raw layer: when versions arrived and what they changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import (
    matching_condition_names,
    descending_timestamp_key,
    revenue_cents,
    wide_sum,
)
from starloom.operators.components import connected_components
from starloom.operators.skew import lookup_join, aggregate_per_key
from starloom.operators.windows import (
    lead,
    with_window_measures,
    partition_aggregate,
    row_number,
    lag,
    running_max,
    running_min,
    with_key_totals,
)
from starloom.schemas import PAYLOAD_FIELDS, VERSION_KEY, VERSION_ORDER
from starloom.sources.scratch import materialize, materialize_unless_small


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to one row per order and update timestamp, with its ``first_loaded_at``.

    ``now`` holds the payload of the row with the highest ``batch_hash``.
    """
    return versions.groupBy(*VERSION_KEY).agg(
        F.max_by(F.struct(*PAYLOAD_FIELDS), "batch_hash").alias("now"),
        F.expr("min(loaded_at) AS first_loaded_at"),
    )


def audit_trail(versions: DataFrame) -> DataFrame:
    """Return one row per version with its number, when it was superseded, and what it changed."""
    measures = {
        "version_no": row_number(),
        "superseded_at": lead("updated_at"),
        "was": lag("now"),
    }
    trail = with_window_measures(
        versions, "order_id", ["updated_at"], measures, collapse=distinct_versions
    )
    changed_columns = matching_condition_names(
        {name: f"now.{name} != was.{name}" for name in PAYLOAD_FIELDS}
    )
    return trail.select(
        *VERSION_KEY,
        "version_no",
        "superseded_at",
        "first_loaded_at",
        F.when(F.isnotnull("was"), changed_columns).alias("changed_columns"),
        (revenue_cents("now.") - F.zeroifnull(revenue_cents("was."))).alias(
            "revenue_delta_cents"
        ),
    )


def stale_updates(versions: DataFrame) -> DataFrame:
    """Return rows loaded strictly after a newer version, along with the order's current version."""
    updates = versions.select("order_id", "loaded_at", *VERSION_ORDER, "quantity")
    # Break load time ties by oldest version first, so rows loaded together never make each other stale.
    arrival_order = ["loaded_at", *VERSION_ORDER]
    measures = {
        "newest_so_far": running_max("updated_at"),
        "current": partition_aggregate(F.max, F.struct(*VERSION_ORDER, "quantity")),
    }
    return (
        with_window_measures(
            updates,
            "order_id",
            arrival_order,
            measures,
            collapse=lambda df: df.distinct(),
        )
        .filter("newest_so_far > updated_at")
        .selectExpr(
            "order_id",
            *VERSION_ORDER,
            "quantity AS stale_quantity",
            "current.updated_at AS current_updated_at",
            "current.quantity AS current_quantity",
        )
    )


def batch_summary(versions: DataFrame) -> DataFrame:
    """Count each batch's rows by category, relative to the rows loaded strictly earlier."""
    # Ordering versions newest first lets all three window measures share one sort.
    order_by = ["age", "loaded_at", "batch_hash"]
    windowed = with_window_measures(
        versions.withColumn("age", descending_timestamp_key("updated_at")),
        "order_id",
        order_by,
        {
            "first_of_order": partition_aggregate(F.min, "loaded_at"),
            "first_of_version": running_min(F.struct("updated_at", "loaded_at")),
            "first_as_new_or_newer": running_min("loaded_at"),
        },
        collapse=lambda df: df.groupBy("order_id", *order_by, "updated_at").count(),
    )
    kind_sql = """
        CASE WHEN first_of_order = loaded_at THEN 'first_seen'
             WHEN first_of_version.loaded_at < loaded_at THEN 'redelivered'
             WHEN first_as_new_or_newer < loaded_at THEN 'stale'
             ELSE 'corrections' END"""
    return (
        windowed.withColumn("kind", F.expr(kind_sql))
        .groupBy("batch_hash")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count - 1) AS repeats"),
            *[
                F.expr(f"count_if(kind = '{name}') AS {name}")
                for name in ("first_seen", "redelivered", "stale", "corrections")
            ],
        )
    )


def duplicated_orders(versions: DataFrame) -> DataFrame:
    """Return orders with multiple rows and the revenue they overstate if not deduplicated."""
    distinct_cols = {"versions": "updated_at", "batches": "batch_hash"}
    totals = [
        F.expr("count(*) AS row_count"),
        F.max_by("cents", F.struct(*VERSION_ORDER)).alias("current_cents"),
        wide_sum(F.col("cents")).alias("all_cents"),
    ]

    def aggregate_with_dense_rank(df: DataFrame) -> DataFrame:
        # The maximum dense rank gives the distinct count without an extra shuffle.
        window = Window.partitionBy("order_id")
        return (
            df.withColumn("copies", F.count("*").over(window))
            .filter("copies > 1")
            .withColumns(
                {
                    name: F.dense_rank().over(window.orderBy(column))
                    for name, column in distinct_cols.items()
                }
            )
            .groupBy("order_id")
            .agg(
                *totals,
                *[F.max(name).cast("long").alias(name) for name in distinct_cols],
            )
        )

    def aggregate_with_count_distinct(df: DataFrame, _hot_keys) -> DataFrame:
        counts = [
            F.count_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ]
        return df.groupBy("order_id").agg(*totals, *counts).filter("row_count > 1")

    df = versions.withColumn("cents", revenue_cents())
    return aggregate_per_key(
        df,
        "order_id",
        aggregate_with_dense_rank,
        hot_plan=aggregate_with_count_distinct,
    ).selectExpr(
        "order_id",
        "row_count",
        "versions",
        "batches",
        "bigint(all_cents - current_cents) AS overstated_cents",
    )


def arrival_completeness(versions: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Count arrived and settled orders per month and horizon, in days since the order date.

    An order is settled once its latest version has been loaded.
    """
    newest_first_key = F.struct(descending_timestamp_key("updated_at"), "loaded_at")
    delays = (
        versions.groupBy("order_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "order_date"))["order_date"].alias(
                "order_date"
            ),
            F.min("loaded_at").alias("arrived_at"),
            F.min(newest_first_key)["loaded_at"].alias("settled_at"),
        )
        .selectExpr(
            "trunc(order_date, 'month') AS month_start",
            "datediff(date(arrived_at), order_date) AS to_arrive",
            "datediff(date(settled_at), order_date) AS to_settle",
        )
    )
    return (
        delays.withColumn("within_days", F.explode(F.lit(list(horizons))))
        .groupBy("month_start", "within_days")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(to_arrive <= within_days) AS arrived"),
            F.expr("count_if(to_settle <= within_days) AS settled"),
        )
    )


def compute_rebuild_groups(versions: DataFrame) -> DataFrame:
    """Group customers into connected components so all versions of an order fall in one group."""
    # Link each of an order's customers to its minimum customer ID (the hub), where it is counted.
    order_customers = with_key_totals(
        versions,
        "order_id",
        {"hub": F.min("customer_id")},
        collapse=lambda df: df.select("order_id", "customer_id").distinct(),
    )
    order_count = F.expr("count_if(customer_id = hub) AS orders")
    edges = materialize(order_customers.groupBy("customer_id", "hub").agg(order_count))
    components = connected_components(edges.select("customer_id", "hub"))
    customers = materialize_unless_small(
        edges.groupBy("customer_id")
        .agg(F.expr("sum(orders) AS orders"))
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id")),
        edges,
    )
    groups = customers.groupBy("component").agg(
        F.expr("min(customer_id) AS group_id"),
        F.expr("count(*) AS group_customers"),
        F.expr("sum(orders) AS group_orders"),
    )
    return lookup_join(customers, groups, "component").drop("component", "orders")
