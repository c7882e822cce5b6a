"""Streaming jobs that process all available input and then stop.

When rerun with the same ``root``, a job processes only the files added since its previous run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.queries.common import cast_dates_to_string, resolve_output_root
from starloom.queries.loads import SEED_TABLES
from starloom.sources.tables import read_table, read_tables, stream_table
from starloom.streaming import monitoring, orders
from starloom.streaming.deliveries import start_delivery_stream
from starloom.warehouse import Loader, Warehouse
from starloom.warehouse.layers import REGION_DAYS


def stream_delivery_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load deliveries as they arrive, running all checks, and return daily revenue per region."""
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    warehouse.seed(*read_tables(spark, data_dir, *SEED_TABLES))
    read_feeds = partial(read_tables, spark, data_dir, "order_feed", "region_feed")
    delivery_stream = stream_table(spark, data_dir, "deliveries")
    start_delivery_stream(
        Loader(warehouse), delivery_stream, read_feeds
    ).awaitTermination()
    return warehouse.read(REGION_DAYS)


def stream_latest_version(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each order's latest version from a stream with duplicate and out-of-order versions."""
    job = orders.LiveStaging(spark, resolve_output_root(spark, root))
    job.follow(stream_table(spark, data_dir, "order_versions")).awaitTermination()
    return job.orders()


def stream_customer_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from a stream of possibly backdated records."""
    job = orders.LiveCustomerDimension(spark, resolve_output_root(spark, root))
    job.follow(stream_table(spark, data_dir, "customer_history")).awaitTermination()
    return cast_dates_to_string(job.dimension(), "valid_to")


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert facts from the order and customer streams, regardless of which arrives first."""
    job = orders.LiveFacts(spark, resolve_output_root(spark, root))
    versions = stream_table(spark, data_dir, "order_versions")
    job.follow(
        versions, stream_table(spark, data_dir, "customer_history")
    ).awaitTermination()
    return job.facts()


def stream_daily_store_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain daily revenue per store, retracting amounts superseded by corrections."""
    job = orders.LiveStoreRevenue(spark, resolve_output_root(spark, root))
    job.follow(stream_table(spark, data_dir, "order_versions")).awaitTermination()
    return job.totals()


def stream_conflict_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return alerts for streamed sales rows that conflict with each other or a stored version."""
    job = monitoring.ConflictAlerts(spark, resolve_output_root(spark, root))
    stored_versions = read_table(spark, data_dir, "order_versions")
    job.follow(
        stream_table(spark, data_dir, "order_feed"), stored_versions
    ).awaitTermination()
    return job.alerts()


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track the volume, duplicates and lateness of incoming sales per store and arrival date."""
    job = monitoring.IngestMonitor(spark, resolve_output_root(spark, root))
    job.follow(stream_table(spark, data_dir, "order_versions")).awaitTermination()
    return job.figures()
