"""Operators for comparing and merging two snapshots of a keyed table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import Key, as_list
from starloom.operators.versions import find_duplicate_keys


class AmbiguousMergeError(ValueError):
    """Raised when the source of a merge contains duplicate keys."""


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prepend ``prefix`` to every column name that is not in ``keep``."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def join_snapshots(old: DataFrame, new: DataFrame, key: Key) -> DataFrame:
    """Full outer join two snapshots into one row per key, with ``old_*`` and ``new_*`` columns.

    ``old_present`` and ``new_present`` indicate which snapshots contain the key.
    """
    key = as_list(key)
    old, new = (
        with_prefix(snapshot.withColumn("present", F.lit(True)), prefix, keep=key)
        for prefix, snapshot in (("old_", old), ("new_", new))
    )
    return old.join(new, key, "full").fillna(False, ["old_present", "new_present"])


def _unchanged_condition(columns: Sequence[str]) -> str:
    return " AND ".join(f"old_{name} <=> new_{name}" for name in ["present", *columns])


def differing_rows(joined: DataFrame, key: Key, columns: Sequence[str]) -> DataFrame:
    """Return the rows that differ between joined snapshots; ``side`` is before or after."""

    def build_struct(side: str, prefix: str) -> str:
        fields = ", ".join(
            f"{prefix}{column} AS {column}" for column in ["present", *columns]
        )
        return f"struct('{side}' AS side, {fields})"

    both_sides = f"inline(array({build_struct('before', 'old_')}, {build_struct('after', 'new_')}))"
    return (
        joined.filter(f"NOT ({_unchanged_condition(columns)})")
        .selectExpr(*as_list(key), both_sides)
        .filter("present")
        .select("side", *as_list(key), *columns)
    )


def with_merge_action(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Label each source row with its merge ``action``: inserted, updated or unchanged."""
    key = as_list(key)
    values = f"struct({', '.join(name for name in target.columns if name not in key)})"
    return source.join(
        target.selectExpr(*key, f"{values} AS _old"), key, "left"
    ).selectExpr(
        *target.columns,
        f"if(_old IS NULL, 'inserted', if(_old = {values}, 'unchanged', 'updated')) AS action",
    )


def require_unique_keys(source: DataFrame, key: Key) -> None:
    """Raise ``AmbiguousMergeError`` if the source of a merge contains duplicate keys."""
    duplicate = (
        find_duplicate_keys(source, key).agg(F.min(F.struct(*as_list(key)))).first()[0]
    )
    if duplicate is not None:
        raise AmbiguousMergeError(
            f"The source has more than one row for {duplicate.asDict()}"
        )
