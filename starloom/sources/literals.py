"""Build DataFrames from small driver-side collections, such as a job's batch statuses."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    null_columns = ", ".join(
        f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed ``rows`` in the query plan, so the result has a known size and needs no Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
