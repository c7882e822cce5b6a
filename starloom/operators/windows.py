"""Skew-aware window functions for keys that are too large for one task.

A standard window sends all rows of a key to one task. Here each hot key is range-partitioned into
slices of consecutive rows. The window is evaluated per slice, then combined with a carry value
computed from one summary row per slice. All other keys use a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.operators import skew
from starloom.operators.skew import HotKeys, Key, Plan, as_list
from starloom.sources.scratch import default_result_scratch

Aggregate = Callable[[Column | str], Column]

_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    # Aggregates one slice. Receives the ordering columns as a single struct.
    summary: Callable[[Column], Column]
    # Computes the value carried in from other slices, given the summaries and a window over them.
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_measure(
    agg_func: Aggregate, value: Column | str, combine, own_row: bool = True
) -> WindowMeasure:
    def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return WindowMeasure(
        within_slice=lambda window: agg_func(value).over(
            cumulative_frame(window, 0 if own_row else -1)
        ),
        summary=lambda sort_key: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            cumulative_frame(window, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row."""
    return _running_measure(
        F.sum, value, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each key as a 64-bit integer."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    return _running_measure(F.max, value, F.greatest)


def running_min(value: Column | str, own_row: bool = True) -> WindowMeasure:
    return _running_measure(F.min, value, F.least, own_row)


def lag(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, or null for the first row. ``value`` must never be null."""
    return WindowMeasure(
        within_slice=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead(value: Column | str) -> WindowMeasure:
    """Get the next row's value, or null for the last row. ``value`` must never be null."""
    return WindowMeasure(
        within_slice=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def partition_aggregate(agg_func: Aggregate, value: Column | str) -> WindowMeasure:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over all rows of each key."""

    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return WindowMeasure(
        within_slice=lambda window: agg_func(value).over(unbounded_frame(window)),
        summary=lambda sort_key: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(unbounded_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def with_window_measures(
    df: DataFrame,
    key: Key,
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    collapse: Plan = lambda df: df,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``measures`` over a window partitioned by ``key`` and sorted ascending by ``order_by``.

    Rows that tie on ``order_by`` stay in one slice, so pre-aggregate large groups of duplicates.
    Pass that aggregation as ``collapse`` so it shares the window's shuffle. The key must never be
    null. See ``skew.lookup_join`` for ``like``.
    """
    key = as_list(key)
    window = Window.partitionBy(*key).orderBy(*order_by)
    window_cols = {
        name: measure.within_slice(window) for name, measure in measures.items()
    }
    return skew.aggregate_per_key(
        df,
        key,
        lambda cold_df: collapse(cold_df).withColumns(window_cols),
        like=like,
        hot_plan=lambda hot_df, hot_keys: _with_sliced_measures(
            collapse(hot_df), key, order_by, measures, hot_keys
        ),
    )


def with_key_totals(
    df: DataFrame,
    key: Key,
    totals: Mapping[str, Column],
    *,
    collapse: Plan = lambda df: df,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over all rows of each ``key``. Like ``with_window_measures``, but unordered."""
    key = as_list(key)
    window_cols = {
        name: total.over(Window.partitionBy(*key)) for name, total in totals.items()
    }

    def join_totals(hot_df: DataFrame, _hot_keys: HotKeys) -> DataFrame:
        # Hot keys are few by definition, so their totals can be broadcast.
        hot_df = collapse(hot_df)
        totals_df = hot_df.groupBy(*key).agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        return hot_df.join(F.broadcast(totals_df), key)

    return skew.aggregate_per_key(
        df,
        key,
        lambda cold_df: collapse(cold_df).withColumns(window_cols),
        like=like,
        hot_plan=join_totals,
    )


def _with_sliced_measures(
    df: DataFrame,
    key: list[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    hot_keys: HotKeys,
) -> DataFrame:
    # Materialize the input, which is read three times: for boundaries, summaries and the result.
    df, row_count = default_result_scratch.keep_counted(df)
    sliced = _with_slice(df, row_count, key, order_by, sum(hot_keys.values()))
    sort_key = F.struct(*order_by)
    carry_window = Window.partitionBy(*key).orderBy("_slice")
    carries = (
        sliced.groupBy(*key, "_slice")
        .agg(*[m.summary(sort_key).alias(name) for name, m in measures.items()])
        .select(
            *key,
            "_slice",
            *[
                m.carry(F.col(name), carry_window).alias(f"_carry_{name}")
                for name, m in measures.items()
            ],
        )
    )
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    # Safe to broadcast: there is one carry row per slice, and the slice count is capped.
    return (
        sliced.withColumns(
            {name: m.within_slice(slice_window) for name, m in measures.items()}
        )
        .join(F.broadcast(carries), [*key, "_slice"], "left")
        .select(
            *df.columns,
            *[
                m.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
                for name, m in measures.items()
            ],
        )
    )


def _with_slice(
    df: DataFrame,
    row_count: int,
    key: list[str],
    order_by: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Add a ``_slice`` ID that splits the rows evenly and is non-decreasing in each key's order.

    The ID is found by binary search over range boundaries. These are sampled once and embedded in
    the plan as a literal, so retried tasks see the same boundaries.
    """
    range_key = F.struct(F.xxhash64(*key).alias("_key_hash"), *order_by)
    range_keys = df.select(range_key.alias("point"))
    sample_size = num_slices * skew.SAMPLED_ROWS_PER_SLICE
    sample = range_keys.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    lower_bounds = (
        sample.withColumn("part", F.ntile(num_slices).over(Window.orderBy("point")))
        .groupBy("part")
        .agg(F.to_json(F.min("point"), _EXACT_JSON))
    )
    json_bounds = [bound for _, bound in sorted(lower_bounds.collect())]
    bounds_type = ArrayType(range_keys.schema["point"].dataType)
    bounds = F.from_json(F.lit(f"[{','.join(json_bounds)}]"), bounds_type, _EXACT_JSON)
    sliced = df.withColumns({"_point": range_key, "_slice": F.lit(0)})
    slice_id = F.col("_slice")
    for bit in reversed(range(len(json_bounds).bit_length())):
        candidate_id = slice_id + (1 << bit)
        meets_bound = F.get(bounds, candidate_id - 1) <= F.col("_point")
        sliced = sliced.withColumn(
            "_slice", F.when(meets_bound, candidate_id).otherwise(slice_id)
        )
    return sliced.drop("_point")
