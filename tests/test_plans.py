"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from starloom.queries import checks, intake, late_data, model, revenue
from tests.support import assert_matches_named_sql, get_executed_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (intake.sales_csv_scan, 0),
        (intake.change_csv_scan, 0),
        (intake.header_contract, 0),
        (intake.input_manifest, 0),
        (model.latest_version, 1),
        (model.region_stays, 1),
        (model.multi_line_versions, 1),
        (checks.in_batch_conflicts, 1),
        (checks.duplicate_order_audit, 1),
        (late_data.apply_corrections, 1),
        (late_data.ignore_stale_updates, 1),
        (late_data.order_audit_trail, 1),
    ],
)
def test_shuffle_count(spark, sample_tables, query, expected):
    plan = get_executed_plan(query(spark, sample_tables))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_ranking_prunes_columns_and_drops_old_versions_before_shuffle(
    spark, sample_tables
):
    plan = get_executed_plan(revenue.regional_report(spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search(
        "product_id|store_id|loaded_at|md5|CartesianProduct|NestedLoop", plan
    )


def test_order_lookup_pushes_down_filter(spark, sample_tables):
    plan = get_executed_plan(model.order_lookup(spark, sample_tables, "ORD-0000000001"))
    assert "EqualTo(order_id,ORD-0000000001)" in plan


def test_no_broadcast_above_size_threshold(spark, sample_tables, as_if_large):
    assert "Broadcast" not in get_executed_plan(
        checks.unresolved_references(spark, sample_tables)
    )


def test_small_batch_id_range_is_pushed_down_to_large_table_scan(spark, sample_tables):
    session = spark.newSession()
    session.conf.set("spark.starloom.smallInputBytes", 0)
    stored_df = checks.stored_versions(session, sample_tables)
    assert "GreaterThanOrEqual(order_id," in get_executed_plan(stored_df)
    assert_matches_named_sql(stored_df, "stored_versions", sample_tables)
