"""Effective-dated records: validity intervals, consecutive runs and as-of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import Key, as_list, lookup_join
from starloom.operators.windows import (
    lead,
    with_window_measures,
    partition_aggregate,
    row_number,
    lag,
)
from starloom.session import get_tuning_option
from starloom.sources.scratch import materialize

_RECORDS_PER_CELL = 8
# Expected sample size for a key at the long-history threshold; keys with more count as long.
_SAMPLED_RECORDS = 32


def with_interval_end(records: DataFrame, key: Key, start: str, end: str) -> DataFrame:
    """Add an exclusive ``end`` column: the key's next ``start``, or null for its last record."""
    return with_window_measures(records, key, [start], {end: lead(start)})


def collapse_runs(records: DataFrame, key: Key, start: str, value: str) -> DataFrame:
    """Return the first record of each run of equal ``value``, which must never be null.

    Adds ``previous_value``, ``run_length`` and ``run_end``, which is null for a key's last run.
    """
    measures = {
        "previous_value": lag(value),
        "_place": row_number(),
        "_records": partition_aggregate(F.sum, F.lit(1)),
    }
    run_starts = with_window_measures(records, key, [start], measures).filter(
        f"NOT ({value} <=> previous_value)"
    )
    next_run_measures = {"run_end": lead(start), "_next_place": lead("_place")}
    return (
        with_window_measures(run_starts, key, [start], next_run_measures, like=records)
        .withColumn(
            "run_length", F.expr("coalesce(_next_place, _records + 1) - _place")
        )
        .drop("_place", "_next_place", "_records")
    )


def as_of_join(
    events: DataFrame,
    records: DataFrame,
    key: Key,
    at: str,
    start: str,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Join each event to its key's record with the latest ``start`` on or before date ``at``."""
    intervals = with_interval_end(records, key, start, "_end")
    bounds = (start, "_end")
    return interval_join(
        events,
        intervals,
        key,
        at,
        bounds,
        how,
        like=like,
        condition=condition,
        starts=records,
    ).drop("_end")


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: Key,
    at: str,
    bounds: tuple[str, str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    condition: str = "true",
    starts: DataFrame | None = None,
) -> DataFrame:
    """Join events to their key's half-open intervals containing ``at``; a null end is unbounded.

    Two kinds of skew are handled. A key with many intervals is bucketed into a grid of calendar
    cells that become part of the join key, so an event is compared only with the intervals in its
    cell instead of the key's whole history. A key or cell with many events is then salted, as in
    ``lookup_join``. If the intervals are expensive to compute, pass a table of their keys and
    start dates as ``starts``.
    """
    key = as_list(key)
    start, end = bounds
    join_condition = (
        f"{at} >= {start} AND ({end} IS NULL OR {at} < {end}) AND ({condition})"
    )
    grids = _calendar_grids(intervals if starts is None else starts, key, start)
    if grids is None:
        return lookup_join(
            events, intervals, key, how, like=like, condition=join_condition
        )

    def cell_index(day: str) -> str:
        clamped_day = f"greatest(least({day}, _last_day), _first_day)"
        return f"coalesce(datediff({clamped_day}, _first_day) div _cell_days, 0)"

    def with_cells(
        df: DataFrame, cell_expr: str, like: DataFrame | None = None
    ) -> DataFrame:
        joined = lookup_join(df, grids, key, "left", like=like)
        return joined.selectExpr(*df.columns, f"{cell_expr} AS _cell")

    covered_cells = (
        f"explode(sequence({cell_index(start)}, {cell_index(f'date_sub({end}, 1)')}))"
    )
    return lookup_join(
        with_cells(events, cell_index(at), like),
        with_cells(intervals, covered_cells, starts),
        [*key, "_cell"],
        how,
        like=with_cells(events if like is None else like, cell_index(at)),
        condition=join_condition,
    ).drop("_cell")


def _calendar_grids(records: DataFrame, key: list[str], start: str) -> DataFrame | None:
    """Return the date range and cell width of each long-history key, or None if there are none.

    The grid does not affect the join result, so it is safe to estimate it from a sample.
    """
    spark = records.sparkSession
    threshold = get_tuning_option(spark, "longHistoryRecords")
    fraction = min(1.0, _SAMPLED_RECORDS / threshold)
    cell_days = f"(datediff(_last_day, _first_day) + 1) / sampled * {fraction * _RECORDS_PER_CELL}D"
    grids = (
        records.sample(fraction, seed=0)
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS sampled"),
            F.expr(f"min({start}) AS _first_day"),
            F.expr(f"max({start}) AS _last_day"),
        )
        .filter(f"sampled > {threshold * fraction}")
        .selectExpr(*key, "_first_day", "_last_day", f"ceil({cell_days}) AS _cell_days")
    )
    return None if grids.isEmpty() else materialize(grids)
