"""Register Parquet folders in Spark's session catalog, as required for bucketing and SQL access.

All tables are external, so dropping one removes its catalog entry but never its files. Spark's
built-in catalog is sufficient; no metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.files import exact_path


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``key`` into ``count`` buckets."""

    count: int
    key: Sequence[str]


def sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    paths: list[str],
    bucket_spec: BucketSpec | None,
) -> None:
    """Register an external Parquet table over ``paths``: either a single path or sibling folders."""
    location = exact_path(paths[0])
    if len(paths) > 1:
        folder_names = ",".join(path.rpartition("/")[2] for path in paths)
        location = f"{location.rpartition('/')[0]}/{{{folder_names}}}"
    bucket_ddl = (
        bucket_spec
        and f"CLUSTERED BY ({', '.join(bucket_spec.key)}) INTO {bucket_spec.count} BUCKETS"
    )
    column_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE {name} ({column_ddl}) USING parquet {bucket_ddl or ''} LOCATION {sql_string_literal(location)}"
    )


def write_buckets(df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write ``df`` to a new folder with one file per non-empty bucket."""
    repartitioned_df = df.repartition(bucket_spec.count, *bucket_spec.key)
    with _temp_table_name(df.sparkSession) as name:
        repartitioned_df.write.bucketBy(
            bucket_spec.count, *bucket_spec.key
        ).saveAsTable(name, "parquet", path=path)


def read_buckets(
    spark: SparkSession, schema: StructType, paths: list[str], bucket_spec: BucketSpec
) -> DataFrame:
    """Read ``write_buckets`` output so that joins and aggregations on the key avoid a shuffle."""
    with _temp_table_name(spark) as name:
        register_external_table(spark, name, schema, paths, bucket_spec)
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.starloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
