"""Approximate aggregates using mergeable sketches, so shuffle size does not grow with row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets: a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# KLL sketch size: rank error is within about 0.04%.
_KLL_SIZE = 8192
# Frequent-item counters: count error is within about 0.1% of the total row count.
_TRACKED_ITEMS = 3000
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def active_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers by region and month. Region totals have a null ``month_start``."""
    monthly_sketches = sales.groupBy(
        "region", F.expr("trunc(order_date, 'month') AS month")
    ).agg(
        F.expr("count(*) AS orders"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BUCKET_BITS).alias("buyers"),
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.expr("explode(array(month, NULL))")
        )
        .groupBy("region", "month_start")
        .agg(
            F.expr("sum(orders) AS orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customers"),
        )
    )


def order_value_quantiles(sales: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate order value percentiles per region. Each result is an actual order value."""
    quantiles_sql = ", ".join(
        f"struct({p} AS percentile, kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS cents)"
        for p in percentiles
    )
    return (
        sales.groupBy("region")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(f"kll_sketch_agg_bigint(revenue_cents, {_KLL_SIZE}) AS sketch"),
        )
        .selectExpr("region", "orders", f"inline(array({quantiles_sql}))")
        .selectExpr("region", "percentile", "orders", "cents AS revenue_cents")
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values that occur in at least 1% of rows in any of the string ``columns``.

    Values with a frequency below 0.5% are never reported. The table is scanned once.
    """
    sketch_size = _TRACKED_ITEMS
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr("count(*) AS total_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {sketch_size}) AS {name}")
            for name in columns
        ],
    )
    top_k_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({n}, {sketch_size}), 200) AS {n}"
        for n in columns
    ]
    # Group by a constant so empty input yields no rows instead of failing to combine zero sketches.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.expr("sum(total_rows) AS total_rows"), *map(F.expr, top_k_exprs))
        .unpivot("total_rows", list(columns), "column_name", "top")
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter("estimated_rows >= 0.0075 * total_rows")
    )
