"""Detect likely data entry errors in values that pass validation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join
from starloom.operators.windows import (
    with_window_measures,
    partition_aggregate,
    running_sum,
)
from starloom.plans.star import current_orders
from starloom.sources.scratch import materialize_unless_small


def _normalize_id(id_col: str) -> Column:
    """Strip everything but ASCII letters and digits from an ID, and convert it to uppercase."""
    alphanumeric = F.regexp_replace(id_col, "[^A-Za-z0-9]+", "")
    return F.translate(alphanumeric, ascii_lowercase, ascii_uppercase)


def suggest_key_corrections(
    versions: DataFrame, history: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """List unknown IDs, suggesting a known ID if just one matches ignoring case and punctuation."""
    dimensions = {"customer_id": history, "product_id": products, "store_id": stores}
    dimension_ids = [
        df.unpivot([], name, "column_name", "id") for name, df in dimensions.items()
    ]
    known_ids = union_by_name(*dimension_ids).distinct()
    unknown_ids = materialize_unless_small(
        versions.unpivot([], list(dimensions), "column_name", "id")
        .groupBy("column_name", "id")
        .count()
        .join(known_ids, ["column_name", "id"], "left_anti")
        .withColumn("plain", _normalize_id("id")),
        versions,
    )
    candidates = known_ids.groupBy(
        "column_name", _normalize_id("id").alias("plain")
    ).agg(
        F.expr("count(*) AS candidates"),
        F.expr("if(count(*) = 1, min(id), NULL) AS suggested_id"),
    )
    return lookup_join(
        unknown_ids, candidates, ["column_name", "plain"], "left"
    ).selectExpr(
        "column_name",
        "id AS bad_id",
        "count AS row_count",
        "coalesce(candidates, 0) AS candidates",
        "suggested_id",
    )


def find_price_outliers(
    versions: DataFrame, factor: int = 10, min_orders: int = 5
) -> DataFrame:
    """Return current orders priced at least ``factor`` times above or below the product median.

    The exact lower median is computed from cumulative counts over each product's distinct prices,
    which avoids shuffling all of a product's orders into one partition. Free orders are excluded.
    """
    orders = current_orders(versions).filter("unit_price_cents > 0")
    orders = materialize_unless_small(
        orders.select("order_id", "product_id", "unit_price_cents"), versions
    )
    price_counts = materialize_unless_small(
        orders.groupBy("product_id", "unit_price_cents").count(), orders
    )
    measures = {
        "so_far": running_sum("count"),
        "total": partition_aggregate(F.sum, "count"),
    }
    medians = (
        with_window_measures(price_counts, "product_id", ["unit_price_cents"], measures)
        .filter(
            f"total >= {min_orders} AND (total + 1) div 2 BETWEEN so_far - count + 1 AND so_far"
        )
        .selectExpr("product_id", "unit_price_cents AS median_price_cents")
    )
    return (
        lookup_join(
            orders, materialize_unless_small(medians, price_counts), "product_id"
        )
        .selectExpr(
            "order_id",
            "product_id",
            "unit_price_cents",
            "median_price_cents",
            f"""CASE WHEN unit_price_cents >= median_price_cents * {factor}L THEN 'high'
                     WHEN unit_price_cents * {factor}L <= median_price_cents THEN 'low'
                END AS direction""",
        )
        .filter("direction IS NOT NULL")
    )
