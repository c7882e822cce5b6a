"""Shard assignment for indivisible groups of rows, using best-fit-decreasing bin packing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bins import best_fit_decreasing, assign_bins, size_histogram
from starloom.llm.columns import null_safe_key, unique_column_name
from starloom.llm.positions import with_global_index
from starloom.operators.skew import lookup_join
from starloom.sources.scratch import Scratch, default_result_scratch, materialize

# Group sizes are rounded up to this many significant bits. This is exact up to 16,384, within
# 0.013% above that, and leaves fewer than half a million distinct sizes for any input.
SIZE_BITS = 14
# Per-record overhead for the length prefix.
RECORD_BYTES = 8


def record_size(text_col: Column | str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES


def assign_shards(
    df: DataFrame,
    group_col: Column | str,
    size_col: Column | str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    order: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, keeping each group in one shard.

    With ``capacity``, groups are packed into as few shards of that size as best fit allows. With
    ``shards``, the capacity is an even share of the total, and a group that fits nowhere goes to
    the least loaded shard. In both modes, a group larger than the capacity gets its own shard.

    Nulls in ``group_col`` form one group, and a null or negative ``size_col`` counts as 0. Groups
    of equal size are ordered by digest, and slots by the ``order`` column, nulls first. Duplicate
    rows each get a slot. With fewer groups than shards, or none, the last shards are empty. Other
    columns are preserved, and an existing ``shard`` or ``slot`` is replaced.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    names = ("group_key", "weight", "row_id", "first_slot")
    key_col, weight_col, row_id_col, start_col = (
        unique_column_name(df, name) for name in names
    )
    digest = F.unhex(F.md5(null_safe_key(group_col)))
    keyed = df.withColumns(
        {key_col: digest, weight_col: F.greatest(size_col, F.lit(0)).cast("long")}
    )
    with Scratch() as scratch:
        # The row id is a tiebreaker, so range partitioning can split a run of identical rows.
        keyed = keyed.drop("shard", "slot").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
        keyed = scratch.keep(keyed)
        groups = scratch.keep(
            keyed.groupBy(key_col).agg(_round_up_size(F.sum(weight_col)).alias("size"))
        )
        histogram = size_histogram(groups)
        capacity = capacity or even_share(histogram, shards)
        packing_plan = best_fit_decreasing(histogram, capacity, max_bins=shards)
        assigned = assign_bins(groups, packing_plan, [key_col], scratch)
        assigned = scratch.keep(
            assigned.select(key_col, F.col("bin").cast("int").alias("shard"))
        )
        sharded = lookup_join(keyed, assigned, key_col).drop(weight_col)
        indexed = with_global_index(
            sharded,
            ["shard", order, key_col, row_id_col],
            "slot",
            default_result_scratch,
        )
    shard_starts = materialize(
        indexed.groupBy("shard").agg(F.min("slot").alias(start_col))
    )
    joined = lookup_join(indexed, shard_starts, "shard")
    return joined.withColumn("slot", F.col("slot") - F.col(start_col)).drop(
        key_col, row_id_col, start_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def even_share(histogram: Mapping[int, int], shards: int) -> int:
    """Return the mean shard size, excluding shards occupied by a single oversized group."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return total // shards


def _round_up_size(size: Column) -> Column:
    dropped_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    step = F.call_function("shiftleft", F.lit(1).cast("long"), dropped_bits)
    return size + F.pmod(-size, step)
