"""Global row numbering without moving all rows to a single partition or the driver."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import unique_column_name
from starloom.schemas import LONG, schema
from starloom.sources.literals import literal_frame
from starloom.sources.scratch import Scratch

# Number of low bits ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def with_global_index(
    df: DataFrame, order_by: list[Column | str], index_col: str, scratch: Scratch
) -> DataFrame:
    """Add a zero-based row index in ``order_by`` order. ``df`` is read twice, so materialize it.

    Range partitions are numbered in parallel and written to ``scratch``, which keeps the index
    stable if an executor is lost later. Only one count per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = scratch.keep(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    part_col = unique_column_name(indexed, "part")
    offset_col = unique_column_name(indexed, "shift")
    indexed = indexed.withColumn(part_col, F.shiftright(index_col, _ROW_BITS))
    partition_counts = dict(sorted(indexed.groupBy(part_col).count().collect()))
    partition_starts = zip(
        partition_counts, accumulate(partition_counts.values(), initial=0)
    )
    offsets = literal_frame(
        df.sparkSession,
        [
            (partition, start - (partition << _ROW_BITS))
            for partition, start in partition_starts
        ],
        schema(**{part_col: LONG, offset_col: LONG}),
    )
    joined = indexed.join(F.broadcast(offsets), part_col)
    return joined.withColumn(index_col, F.col(index_col) + F.col(offset_col)).drop(
        part_col, offset_col
    )
