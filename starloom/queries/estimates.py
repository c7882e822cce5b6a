"""Approximate queries and ML models. Models write their evaluation metrics under ``root``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.models import anomalies, correction_risk, demand, segments
from starloom.plans import estimates
from starloom.plans.star import current_orders
from starloom.plans.validation import valid_sales
from starloom.queries.common import (
    CUTOFF,
    resolve_output_root,
    read_sales,
    publish_report,
)
from starloom.sources.scratch import Scratch, materialize
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse.known_orders import OrderIdBloomFilter


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per region, by month and overall."""
    return estimates.active_customers(read_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per region."""
    return estimates.order_value_quantiles(read_sales(spark, data_dir), (50, 90, 99))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: order, customer, product and store IDs in at least 1% of raw rows."""
    versions = read_table(spark, data_dir, "order_versions")
    return estimates.find_heavy_hitters(
        versions, ["order_id", "customer_id", "product_id", "store_id"]
    )


def approx_known_order_screen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a Bloom filter of known order IDs and check incoming IDs for possible matches."""
    bloom_filter = OrderIdBloomFilter(spark, resolve_output_root(spark, root))
    bloom_filter.rebuild(read_table(spark, data_dir, "order_versions"))
    return bloom_filter.screen(read_table(spark, data_dir, "order_feed"))


def correction_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 1),
    root: str | None = None,
) -> DataFrame:
    """Predict correction probability for orders from ``cutoff`` on, training on earlier orders."""
    train_cutoff = cutoff - timedelta(correction_risk.CORRECTION_WINDOW_DAYS)
    versions = read_table(spark, data_dir, "order_versions")
    orders = materialize(correction_risk.first_versions(versions))
    model = correction_risk.Scorecard.fit(
        orders.filter(f"date(updated_at) < DATE '{train_cutoff}'")
    )
    scored_df = model.score(orders.filter(f"date(updated_at) >= DATE '{cutoff}'"))
    publish_report(correction_risk.evaluate(scored_df), root)
    return scored_df.select("order_id", "corrected", "risk")


def regional_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    days: int = 28,
    root: str | None = None,
) -> DataFrame:
    """Forecast daily orders per region from ``cutoff`` on, alongside the actuals."""
    forecast = demand.forecast_regions(read_sales(spark, data_dir), cutoff, days)
    publish_report(demand.forecast_errors(forecast), root)
    return forecast.drop("baseline_orders")


def late_order_nowcast(
    spark: SparkSession, data_dir: str, month: date = date(2025, 9, 1)
) -> DataFrame:
    """Estimate each store's final order count for ``month`` from the data known at month end."""
    return demand.nowcast_stores(read_table(spark, data_dir, "order_versions"), month)


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    orders = current_orders(read_table(spark, data_dir, "order_versions"))
    segmented_df = segments.segment(segments.compute_rfm_features(orders))
    publish_report(segments.summarise_segments(segmented_df), root)
    return segmented_df


def order_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feed rows against past orders; anomalous prices or quantities score high."""
    versions, products = read_tables(spark, data_dir, "order_versions", "products")
    feed = read_table(spark, data_dir, "order_feed")
    with Scratch() as scratch:
        orders = scratch.keep(
            current_orders(versions).drop("order_id", "order_date", "updated_at")
        )
        profiles = anomalies.OrderProfiles.fit(orders, products)
    return profiles.score(valid_sales(feed).drop("order_date", "updated_at"))
