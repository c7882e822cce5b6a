"""Read input tables, each stored as a ``<name>.parquet`` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import INPUT_TABLES

# A backlog is processed in micro-batches of this size, each committed separately.
MICRO_BATCH_BYTES = 1 << 40


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
