"""Test that every query with a reference SQL statement matches that statement's result."""

import pytest

from starloom.queries import checks, intake, late_data, loads, model, revenue
from tests.support import assert_matches_named_sql

SAME_NAME_QUERIES = [
    model.latest_version,
    model.scd2_dimension,
    model.region_stays,
    model.date_dimension,
    model.point_in_time_join,
    model.fact_upsert,
    model.fact_snapshot_export,
    model.order_lookup,
    model.apply_order_reversals,
    model.multi_line_versions,
    intake.replay_detection,
    intake.input_manifest,
    intake.sales_row_validation,
    intake.change_validation,
    intake.feed_column_profile,
    intake.raw_sales_append,
    intake.history_append,
    checks.in_batch_conflicts,
    checks.cross_batch_conflicts,
    checks.stored_versions,
    checks.duplicate_history,
    checks.quality_report,
    checks.expectation_report,
    checks.table_counts,
    checks.quality_gate,
    checks.unresolved_references,
    checks.daily_reconciliation,
    checks.state_diff,
    checks.duplicate_order_audit,
    checks.ledger_audit,
    checks.key_repair_suggestions,
    checks.price_outliers,
    late_data.apply_corrections,
    late_data.ignore_stale_updates,
    late_data.late_arriving_facts,
    late_data.history_restatement,
    late_data.idempotent_redelivery,
    late_data.affected_key_refresh,
    late_data.scd2_incremental_merge,
    late_data.order_audit_trail,
    late_data.batch_change_summary,
    late_data.arrival_completeness,
    revenue.regional_report,
    revenue.monthly_regional_ranking,
    revenue.star_revenue_cube,
    revenue.top_products_per_region,
    revenue.region_attribution_shift,
    revenue.revenue_as_reported,
    revenue.revenue_bridge,
    revenue.store_daily_trend,
    revenue.customer_running_revenue,
]
SQL_NAME_BY_QUERY = {query: query.__name__ for query in SAME_NAME_QUERIES} | {
    model.star_schema_rebuild: "sales_facts",
    loads.quarantine_load: "row_dispositions",
    loads.batch_backout: "withdrawn_orders",
    loads.table_query: "quarterly_revenue",
}
ORDERED_QUERIES = [
    model.fact_snapshot_export,
    checks.expectation_report,
    revenue.regional_report,
]

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_NAME_BY_QUERY, ids=lambda query: query.__name__
)


def assert_query_matches_sql(spark, query, data_dir):
    assert_matches_named_sql(
        query(spark, data_dir),
        SQL_NAME_BY_QUERY[query],
        data_dir,
        query in ORDERED_QUERIES,
    )


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_tables, query):
    assert_query_matches_sql(spark, query, sample_tables)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, either_size, query):
    assert_query_matches_sql(spark, query, awkward_tables)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_query_matches_sql(spark, query, empty_tables)
