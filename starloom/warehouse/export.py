"""Sorted table snapshots for export or later comparison."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import shuffle_partitions
from starloom.sources.files import exact_path

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_FILES = 100_000


def write_snapshot(df: DataFrame, path: str, order_by: str) -> None:
    """Write ``df`` to a new Parquet folder, globally sorted when read in file name order."""
    if shuffle_partitions(df.sparkSession) > _MAX_FILES:
        sorted_df = df.repartitionByRange(_MAX_FILES, order_by).sortWithinPartitions(
            order_by
        )
    else:
        sorted_df = df.orderBy(order_by)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot and add ``row_no``, a 1-based global row number.

    Row numbers come from each row's index within its file plus the row count of preceding files.
    Only the per-file counts move to a single partition, so the rows themselves are not shuffled.
    """
    stored = spark.read.schema(schema).parquet(exact_path(path))
    df = stored.select("*", "_metadata.file_name", "_metadata.row_index")
    running_total = F.sum("count").over(Window.orderBy("file_name"))
    offsets = (
        df.groupBy("file_name")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    return df.join(F.broadcast(offsets), "file_name").selectExpr(
        "before + row_index + 1 AS row_no", *schema.names
    )
