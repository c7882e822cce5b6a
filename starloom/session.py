"""Session configuration, library tuning options, and concurrent execution of Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These do not affect results. Each applies only if the cluster has not already set it.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Successive loads reuse a few hundred small plans; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds every order, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Each can be overridden in the session as ``spark.starloom.<name>``. They select between
# exact algorithms, so they affect performance but never results.
TUNING_DEFAULTS = {
    # Inputs below this size skip hot key detection and are read twice rather than materialized.
    "smallInputBytes": 8 << 20,
    # Minimum rows per slice when splitting a hot key.
    "minSliceRows": 50_000,
    # Maximum size of a broadcast lookup table.
    "broadcastBytes": 8 << 20,
    # A key with more dated records than this is indexed by time bucket in as-of joins.
    "longHistoryRecords": 256,
    # Approximate chunk size for parsing CSV files.
    "csvPieceBytes": 8 << 20,
    # A full table write uses one bucket per shuffle partition, up to this limit.
    "maxBuckets": 16_384,
    # Maximum rows that a single task processes sequentially in a graph algorithm.
    "taskGraphRows": 250_000,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` and the recommended defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    requested_conf = (
        SparkConf().setAppName("starloom").setAll(list((settings or {}).items()))
    )
    sc = SparkContext.getOrCreate(requested_conf)
    effective_conf = sc.getConf()
    defaults = {
        k: value
        for k, value in RECOMMENDED_SETTINGS.items()
        if not effective_conf.contains(k)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def get_tuning_option(spark: SparkSession, name: str) -> int:
    """Return a tuning option from the session config, falling back to ``TUNING_DEFAULTS``."""
    return int(spark.conf.get(f"spark.starloom.{name}", str(TUNING_DEFAULTS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Waits for all of them, then returns their results or raises the first error, in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
