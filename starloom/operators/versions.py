"""Deduplication and conflict detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import Key, as_list, aggregate_per_key


def latest_rows(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    window = Window.partitionBy(*as_list(key)).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*as_list(key)).count().filter("count > 1")


def version_summary(
    df: DataFrame, key: Key, stamp: str, payload: Sequence[str]
) -> DataFrame:
    """Return each key's ``row_count``, ``versions``, ``conflicted`` flag and latest payload.

    A key is conflicted if it has different payloads for the same ``stamp``; its payload is then
    null. Payloads are compared with GROUP BY semantics, so null equals null and NaN equals NaN.
    """
    key = as_list(key)

    def summarise(subset: DataFrame) -> DataFrame:
        versions = subset.groupBy(*key, stamp).agg(
            F.expr("count(*) AS row_count"),
            F.min(F.struct(*payload)).alias("least"),
            F.max(F.struct(*payload)).alias("greatest"),
        )
        return versions.groupBy(*key).agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr("bool_or(least != greatest) AS conflicted"),
            F.max_by("greatest", stamp).alias("newest"),
        )

    latest_payload = [
        f"if(conflicted, NULL, newest.{name}) AS {name}" for name in payload
    ]
    return aggregate_per_key(df, key, summarise).selectExpr(
        *key, "row_count", "versions", "conflicted", *latest_payload
    )
