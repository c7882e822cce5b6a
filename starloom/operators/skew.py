"""Skew-aware joins and aggregations for data where one key has a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
lookup side that was just aggregated on the join key does not, and that is the usual case here, so
hot keys are detected up front and salted. Sampling affects only partitioning, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions, get_tuning_option
from starloom.sources.scratch import materialize
from starloom.sources.sizes import fits_broadcast, fits_hash_join, is_small

Key = str | Sequence[str]
# Maps each hot key's hash to its number of slices (salt buckets).
HotKeys = dict[int, int]
Plan = Callable[[DataFrame], DataFrame]

SAMPLED_ROWS_PER_SLICE = 32
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_HOT_KEY_CACHE_SIZE = 256
_hot_key_cache: dict[tuple, HotKeys] = {}


def as_list(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def find_hot_keys(rows: DataFrame, key: Key) -> HotKeys:
    """Find the keys that would overload a task, and the number of slices to split each into.

    This scans the key columns of ``rows`` once, so pass a stored table rather than the result of
    a shuffle. A key that is hot after deduplication is at least as large before it. The total
    number of slices is at most ``_MAX_SLICES``, which bounds the size of the result.

    Results are cached, so a table is scanned once per key regardless of how many joins use it. A
    stale entry can unbalance partitions but never affects correctness.
    """
    spark = rows.sparkSession
    if is_small(rows):
        return {}
    hashes = rows.select(F.xxhash64(*as_list(key)).alias("key_hash"))
    partitions = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    settings = (get_tuning_option(spark, "minSliceRows"), partitions)
    optimized_plan = hashes._jdf.queryExecution().optimizedPlan()
    cache_key = (
        optimized_plan.semanticHash(),
        str(optimized_plan.stats().sizeInBytes()),
        settings,
    )
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = _search(hashes, *settings)
    return hot_keys


def _search(hashes: DataFrame, min_slice_rows: int, partitions: int) -> HotKeys:
    min_samples = min(SAMPLED_ROWS_PER_SLICE, min_slice_rows)
    counts = dict(
        hashes.sample(min_samples / min_slice_rows, seed=0)
        .rollup("key_hash")
        .count()
        .filter(F.col("count") >= 2 * min_samples)
        .orderBy(F.desc("count"))
        .take(_MAX_SLICES // 2 + 1)
    )
    total = counts.pop(None, 0)
    slice_size = max(
        min_samples, total / min(partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    )
    return {
        key_hash: math.floor(count / slice_size)
        for key_hash, count in counts.items()
        if count >= 2 * slice_size
    }


def is_hot(key: Key, hot_keys: HotKeys) -> Column:
    return F.expr(
        f"xxhash64({', '.join(as_list(key))}) IN ({', '.join(f'{h}L' for h in hot_keys)})"
    )


def _slice_count(key: list[str], hot_keys: HotKeys) -> Column:
    slices_by_hash = F.expr(
        f"map({', '.join(f'{h}L, {count}' for h, count in hot_keys.items())})"
    )
    return F.when(is_hot(key, hot_keys), slices_by_hash[F.xxhash64(*key)]).otherwise(1)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    condition: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key (or any number, for a semi join).

    A lookup that is known to be small is broadcast. Otherwise each hot key is salted: its rows are
    distributed across its slices, and its lookup rows are replicated to each. Hot keys are detected
    in ``rows``; if that is expensive to compute, pass a stored table with similar skew as ``like``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The key columns must have the
    same names and types on both sides. ``condition`` is an additional SQL join predicate.
    """
    join_keys = as_list(key)
    is_existence_join = how in ("left_semi", "left_anti") and not condition
    if is_existence_join:
        lookup = lookup.selectExpr(*join_keys)
    like = rows if like is None else like
    salt_col = "_salt"
    existing_cols = {name.lower() for name in (*rows.columns, *lookup.columns)}
    while salt_col in existing_cols:
        salt_col += "_"
    if fits_broadcast(lookup, like):
        lookup = F.broadcast(lookup)
    else:
        use_hash_join = fits_hash_join(lookup)
        lookup = lookup.distinct() if is_existence_join else lookup
        if hot_keys := find_hot_keys(like, join_keys):
            # Salting by input partition also spreads exact duplicates. Unlike a random salt it is
            # safe after executor loss, since a partition is recomputed with the same rows.
            n_slices = _slice_count(join_keys, hot_keys)
            rows = rows.withColumn(salt_col, F.spark_partition_id() % n_slices)
            lookup = lookup.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), n_slices - 1))
            )
            join_keys = [*join_keys, salt_col]
        lookup = lookup.hint("shuffle_hash") if use_hash_join else lookup
    if not condition:
        return rows.join(lookup, join_keys, how).drop(salt_col)
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = " AND ".join(
        [*(f"{a} = {b}" for a, b in aliases.items()), f"({condition})"]
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(salt_col, *aliases.values())


def filter_to_batch_keys(table: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Filter a large ``table`` to the keys in ``batch``, to reduce downstream work.

    If the semi join needs a shuffle, the result is materialised so that it runs only once.
    """
    if is_small(table):
        return table
    filtered = lookup_join(table, batch, key, "left_semi")
    is_broadcast = fits_broadcast(batch.selectExpr(*as_list(key)), table)
    return filtered if is_broadcast else materialize(filtered)


def filter_to_batch_range(table: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Filter a large ``table`` to the range of the string column ``name`` in a small ``batch``.

    The predicate is pushed down to the scan. If IDs increase over time, most history is skipped.
    """
    keys = batch.select(name)
    if is_small(table) or not fits_broadcast(keys, table):
        return table
    bounds = [F.try_validate_utf8(agg_func(name)) for agg_func in (F.min, F.max)]
    min_key, max_key = keys.agg(*bounds).first()
    if min_key is None or max_key is None:
        return table
    return table.filter(F.col(name).between(min_key, max_key))


def aggregate_per_key(
    rows: DataFrame,
    key: Key,
    plan: Plan,
    *,
    like: DataFrame | None = None,
    hot_plan: Callable[[DataFrame, HotKeys], DataFrame] | None = None,
) -> DataFrame:
    """Run a ``plan`` of several groupings that all include ``key``, with one shuffle where safe.

    Rows with non-hot keys are repartitioned by ``key`` once, so the groupings need no further
    shuffle. Rows with hot keys are not, so that each grouping partially aggregates them before its
    own shuffle; they use ``hot_plan`` if given. See ``lookup_join`` for ``like``.
    """
    hot_keys = find_hot_keys(rows if like is None else like, key)
    if not hot_keys:
        return plan(rows.repartition(*as_list(key)))
    hot_rows = rows.filter(is_hot(key, hot_keys))
    non_hot_result = plan(
        rows.filter(~is_hot(key, hot_keys)).repartition(*as_list(key))
    )
    return non_hot_result.unionByName(
        hot_plan(hot_rows, hot_keys) if hot_plan else plan(hot_rows)
    )
