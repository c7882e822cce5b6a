"""Size checks based on plan statistics. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

from starloom.session import shuffle_partitions, get_tuning_option

_BROADCAST_SIZE_RATIO = 32
_ROW_GROUP_BYTES = 128 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that a single task is faster than an extra job."""
    return estimated_bytes(rows) < get_tuning_option(
        rows.sparkSession, "smallInputBytes"
    )


def fits_broadcast(lookup_df: DataFrame, rows: DataFrame) -> bool:
    """Return whether to broadcast ``lookup_df`` to avoid shuffling ``rows``.

    Estimates are in compressed bytes, and the data can expand tenfold or more in memory. A lookup
    table near the limit is therefore broadcast only if ``rows`` is much larger.
    """
    lookup_bytes = estimated_bytes(lookup_df)
    limit = get_tuning_option(lookup_df.sparkSession, "broadcastBytes")
    if lookup_bytes < limit / 8:
        return True
    return (
        lookup_bytes < limit
        and lookup_bytes * _BROADCAST_SIZE_RATIO < estimated_bytes(rows)
    )


def fits_hash_join(lookup_df: DataFrame) -> bool:
    """Return whether each ``lookup_df`` partition fits in a hash table, avoiding a sort-merge join."""
    spark = lookup_df.sparkSession
    return (
        estimated_bytes(lookup_df) / shuffle_partitions(spark)
        < get_tuning_option(spark, "broadcastBytes") / 2
    )


def may_leave_cores_idle(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too large for one task but may have fewer row groups than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_bytes = get_tuning_option(rows.sparkSession, "smallInputBytes") / 4
    return min_bytes <= estimated_bytes(rows) < cores * _ROW_GROUP_BYTES / 2
