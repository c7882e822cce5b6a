"""Test the generic operators on skewed data against brute-force reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom.operators import admission, skew, windows
from starloom.operators.admission import find_rejected_claimants
from starloom.operators.components import connected_components
from starloom.operators.intervals import as_of_join
from starloom.operators.skew import find_hot_keys, lookup_join
from starloom.queries import late_data
from tests import brute_force
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_dataframe,
    read_table_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half the rows and the other keys have a few each."""
    df = spark.range(6000, numPartitions=8)
    return df.selectExpr("id", "if(id % 2 = 0, 0, id % 701) AS key", "id % 13 AS x")


def get_max_partition_share(df) -> float:
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_sizes = to_multiset(
            row[:1] for row in df.select(F.spark_partition_id(), "*").collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_the_hot_key(skewed, as_if_large):
    hot_key_hash = skewed.filter("id = 0").select(F.xxhash64("key")).first()[0]
    assert list(find_hot_keys(skewed, "key")) == [hot_key_hash]
    assert find_hot_keys(skewed, "id") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, as_if_large, how
):
    lookup = spark.range(0, 701, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(skewed, lookup, "key", how)
    assert to_multiset(joined) == to_multiset(skewed.join(lookup, "key", how))
    assert get_max_partition_share(joined) < 0.35


def test_join_preserves_columns_that_collide_with_salt_column(
    spark, skewed, either_size
):
    df = skewed.withColumnRenamed("x", "_salt")
    lookup = spark.range(701).selectExpr("id AS key", "-id AS _SALT_")
    assert to_multiset(lookup_join(df, lookup, "key")) == to_multiset(
        df.join(lookup, "key")
    )


def test_sliced_windows_match_plain_windows_and_balance_partitions(skewed, request):
    measures = {
        "place": windows.row_number(),
        "so_far": windows.running_sum(F.expr("if(id < 3000, NULL, x)")),
        "highest": windows.running_max(F.expr("x * id")),
        "lowest_before": windows.running_min(F.expr("x * -id"), own_row=False),
        "before": windows.lag("id"),
        "after": windows.lead("id"),
        "total": windows.partition_aggregate(F.sum, "x"),
    }
    plain = windows.with_window_measures(skewed, "key", ["x", "id"], measures)
    request.getfixturevalue("as_if_large")
    sliced = windows.with_window_measures(skewed, "key", ["x", "id"], measures)
    assert to_multiset(sliced) == to_multiset(plain)
    assert get_max_partition_share(sliced) < 0.25 < 0.5 < get_max_partition_share(plain)


def test_as_of_join_with_long_irregular_history(spark):
    rng = random.Random(1)
    base_date = date(2000, 1, 1)
    day_offsets = [*range(400), *rng.sample(range(400, 20_000), 400)]
    records = [("long", base_date + timedelta(n), n) for n in day_offsets] + [
        ("short", base_date, -1)
    ]
    events = [
        (rng.choice(["long", "long", "short", "none"]), base_date + timedelta(n))
        for n in [*day_offsets, *range(-50, 21_000, 17)]
    ]
    joined = as_of_join(
        create_dataframe(spark, "key string, day date", events),
        create_dataframe(spark, "key string, start date, value int", records),
        "key",
        "day",
        "start",
        "left",
    )

    def get_record_as_of(key, day):
        return max(
            (r[1:] for r in records if r[0] == key and r[1] <= day),
            default=(None, None),
        )

    expected = [(*event, *get_record_as_of(*event)) for event in events]
    assert to_multiset(joined.select("key", "day", "start", "value")) == to_multiset(
        expected
    )
    assert "_cell" in get_executed_plan(joined)


def test_connected_components_of_chain_star_and_random_graphs(spark, either_size):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((100, n) for n in range(101, 200))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    labelled = connected_components(
        create_dataframe(spark, "a int, b int", edges + edges[:9] + [(7, 7)])
    )
    components = dict(
        labelled.groupBy("component").agg(F.collect_list("node")).collect()
    )
    assert set(
        map(frozenset, components.values())
    ) == brute_force.find_connected_components(edges)
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_rejections_alternate_along_long_conflict_chain(spark):
    claims = spark.range(20_000).selectExpr(
        "id", "stack(2, string(id), 'a', string(id + 1), 'b') AS (slot, value)"
    )
    rejected = find_rejected_claimants(claims, "id", ["id"])
    assert to_multiset(rejected) == to_multiset((n, n - 1) for n in range(1, 20_000, 2))


def test_remaining_conflict_chain_is_not_rewritten_every_stage(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.starloom.taskGraphRows", 100)
    calls = []
    original_with_group = admission._with_group
    monkeypatch.setattr(
        admission,
        "_with_group",
        lambda *args: calls.append(1) or original_with_group(*args),
    )
    claims = session.range(700).selectExpr(
        "id", "stack(2, string(id), 'a', string(id + 1), 'b') AS (slot, value)"
    )
    assert to_multiset(find_rejected_claimants(claims, "id", ["id"])) == to_multiset(
        (n, n - 1) for n in range(1, 700, 2)
    )
    assert len(calls) == 4


def test_hot_keys_are_cached_per_table(skewed, as_if_large, monkeypatch):
    hot_keys = find_hot_keys(skewed, "key")
    monkeypatch.setattr(skew, "_search", None)
    assert (
        find_hot_keys(skewed.selectExpr("key AS renamed", "x"), "renamed") == hot_keys
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_customer_rebuild_groups(spark, request, either_size, tables):
    data_dir = request.getfixturevalue(tables)
    customers_by_order = {}
    for row in read_table_rows(data_dir, "order_versions"):
        customers_by_order.setdefault(row[0], set()).add(row[2])
    assert to_multiset(
        late_data.customer_rebuild_groups(spark, data_dir)
    ) == to_multiset(
        (
            customer,
            min(group),
            len(group),
            sum(customers <= group for customers in customers_by_order.values()),
        )
        for group in brute_force.find_connected_components(customers_by_order.values())
        for customer in group
    )
