"""Revenue reports. Each order is attributed to the customer's region as of the order date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import changes, reports, star
from starloom.queries.common import CUTOFF, read_raw, read_sales
from starloom.sources.tables import read_table, read_tables


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue."""
    return reports.regional_ranking(read_sales(spark, data_dir))


def monthly_regional_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions within each month, with revenue share and month-over-month change."""
    return reports.monthly_ranking(read_sales(spark, data_dir))


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by year, region, category and store, with subtotals."""
    products = read_table(spark, data_dir, "products")
    return reports.revenue_cube(read_sales(spark, data_dir), products)


def top_products_per_region(
    spark: SparkSession, data_dir: str, ranks: int = 10
) -> DataFrame:
    """Return the top products by revenue in each region."""
    products = read_table(spark, data_dir, "products")
    return reports.top_products(read_sales(spark, data_dir), products, ranks)


def region_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revenue would shift if attributed to each customer's latest region instead."""
    versions, history = read_raw(spark, data_dir)
    return reports.attribution_shift(star.attributed_orders(versions, history), history)


def revenue_as_reported(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 1),
    last: date = date(2026, 1, 1),
) -> DataFrame:
    """Rank regions as of each past month end, using only the data that had arrived by then."""
    return reports.point_in_time_rankings(*read_raw(spark, data_dir), first, last)


def revenue_bridge(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Split regional revenue change since ``cutoff`` by new, dropped, corrected or moved orders."""
    fact_pairs = changes.compare_fact_snapshots(
        *read_raw(spark, data_dir), cutoff, changes.REVENUE_FIELDS
    )
    return changes.revenue_bridge(fact_pairs)


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store, with trailing 7-day and 28-day sums."""
    versions, stores = read_tables(spark, data_dir, "order_versions", "stores")
    return reports.store_trend(star.current_orders(versions), stores)


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with a running revenue total."""
    return reports.customer_statements(read_table(spark, data_dir, "order_versions"))
