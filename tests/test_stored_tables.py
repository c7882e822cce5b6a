"""Tests for persisted job output, including rerun and failure behaviour."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.functions.measures import loaded_before
from starloom.models.segments import RFM_FEATURES
from starloom.operators.merge import AmbiguousMergeError
from starloom.plans import quality, star
from starloom.queries import checks, estimates, intake, late_data, loads, model
from starloom.queries.common import CUTOFF, cast_dates_to_string, read_raw
from starloom.schemas import HISTORY, LONG, schema
from starloom.sources import scratch
from starloom.sources.published import Table, TableSet
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse import Warehouse, layers, marts
from starloom.warehouse.net_sales import NetSales
from tests.support import (
    assert_matches_named_sql,
    to_multiset,
    get_executed_plan,
    create_dataframe,
    list_scratch_dirs,
    read_table_rows,
)


@pytest.fixture
def tables(spark, tmp_path):
    table_specs = {
        "log": Table(schema(id=LONG)),
        "keyed": Table(schema(id=LONG, n=LONG), ("id",)),
    }
    return TableSet(spark, tmp_path / "my tables", table_specs)


def test_draft_is_hidden_until_published_and_snapshots_are_immutable(spark, tables):
    before = tables.snapshot()
    with tables.draft() as draft:
        draft.append("log", spark.range(3))
        assert (draft.read("log").count(), tables.read("log").count()) == (3, 0)
    assert (before.read("log").count(), tables.read("log").count()) == (0, 3)


def test_concurrent_write_is_rejected(spark, tables):
    stale_draft = tables.draft()
    stale_draft.append("log", spark.range(5))
    with tables.draft() as concurrent_draft:
        concurrent_draft.append("log", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert tables.read("log").count() == 1


def test_upsert_rejects_missing_columns(spark, tables):
    with pytest.raises(ValueError, match="lack"), tables.draft() as draft:
        draft.upsert("keyed", spark.range(1))


@pytest.mark.parametrize("base_rows", [0, 1_000_000])
def test_upserts_and_deletes_match_dict_semantics_across_compaction(
    spark, tables, base_rows
):
    with tables.draft() as draft:
        draft.replace("keyed", spark.range(-base_rows, 0).selectExpr("id", "id AS n"))
    (base_folder,) = draft.folders["keyed"]
    expected = {}
    for step in range(20):
        rows = [((step * 3 + n) % 11, step, n == 0) for n in range(4)]
        with tables.draft() as draft:
            draft.upsert(
                "keyed",
                create_dataframe(spark, "id long, n long, gone boolean", rows),
                "gone",
            )
        expected |= {key: value for key, value, _ in rows}
        del expected[rows[0][0]]
        assert to_multiset(tables.read("keyed").filter("id >= 0")) == to_multiset(
            expected.items()
        )
    assert tables.read("keyed").filter("id < 0").count() == base_rows
    folders = tables.snapshot().folders["keyed"]
    assert len(folders) <= 6 and folders[0] != base_folder


def test_skewed_key_disables_bucketed_read(spark, tmp_path, as_if_large):
    tables = TableSet(
        spark, tmp_path, {"log": Table(schema(id=LONG), bucket_by=("id",))}
    )
    for key_expr, expect_shuffle in (("id", False), ("id % 2", True)):
        with tables.draft() as draft:
            draft.append("log", spark.range(300).selectExpr(f"{key_expr} AS id"))
        counts = tables.read("log").groupBy("id").count()
        assert ("Exchange" in get_executed_plan(counts)) == expect_shuffle
    assert to_multiset(counts.select("count")) == {(1,): 298, (151,): 2}


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").write_text("someone else's")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    with scratch.Scratch() as scratch_space:
        assert scratch_space.keep_counted(session.range(4))[1] == 4
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["other"]


def test_second_rebuild_overwrites_star_schema(spark, awkward_tables, tmp_path):
    for _ in range(2):
        facts = model.star_schema_rebuild(spark, awkward_tables, str(tmp_path))
    mart = marts.StarSchema(spark, tmp_path)
    customers = cast_dates_to_string(mart.read(layers.CUSTOMERS), "valid_to")
    assert_matches_named_sql(facts, "sales_facts", awkward_tables)
    assert_matches_named_sql(mart.read(layers.DATES), "date_dimension", awkward_tables)
    assert_matches_named_sql(customers, "scd2_dimension", awkward_tables)
    assert to_multiset(mart.read(layers.STORES)) == to_multiset(
        read_table_rows(awkward_tables, "stores")
    )
    expected = [
        row[:2]
        for row in checks.expectation_report(spark, awkward_tables, {}).collect()
    ]
    assert to_multiset(mart.read(marts.CHECKS)) == to_multiset(expected)


def test_merge_is_persisted_idempotent_and_rejects_duplicate_keys(
    spark, awkward_tables, tmp_path
):
    merged = to_multiset(
        model.fact_upsert(spark, awkward_tables, str(tmp_path)).drop("action")
    )
    table = marts.FactTable(spark, tmp_path)
    source = star.sales_facts(*read_raw(spark, awkward_tables))
    scratch_dirs_before = list_scratch_dirs(spark)
    assert set(to_multiset(table.merge(source).select("action"))) == {
        ("unchanged",),
        ("kept",),
    }
    assert list_scratch_dirs(spark) == scratch_dirs_before
    with pytest.raises(AmbiguousMergeError):
        table.merge(source.union(source.limit(1)))
    assert to_multiset(table.facts()) == merged


def test_incremental_refresh_matches_full_upsert(spark, awkward_tables, tmp_path):
    late_data.affected_key_refresh(spark, awkward_tables, str(tmp_path))
    expected = model.fact_upsert(spark, awkward_tables).drop("action")
    assert to_multiset(marts.FactTable(spark, tmp_path).facts()) == to_multiset(
        expected
    )


def test_scd2_incremental_merge_matches_full_rebuild(spark, awkward_tables, tmp_path):
    late_data.scd2_incremental_merge(spark, awkward_tables, str(tmp_path))
    mart = marts.CustomerDimension(spark, tmp_path)
    with pytest.raises(Exception, match="Two history records for STEADY"):
        mart.merge(
            create_dataframe(spark, HISTORY, [("STEADY", "North", date(2025, 3, 1))])
        )
    dimension = cast_dates_to_string(mart.dimension(), "valid_to")
    assert_matches_named_sql(dimension, "scd2_dimension", awkward_tables)
    records = read_table_rows(awkward_tables, "customer_history")
    assert to_multiset(mart.read(layers.HISTORY)) == to_multiset(
        row[:3] for row in records
    )


def test_snapshot_export_is_sorted_across_files(spark, awkward_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    exported = model.fact_snapshot_export(
        session, awkward_tables, str(tmp_path / "snapshot")
    )
    files = sorted((tmp_path / "snapshot").glob("*.parquet"))
    order_ids = [
        order_id
        for file in files
        for order_id in pq.read_table(file)["order_id"].to_pylist()
    ]
    assert len(files) > 1 and order_ids == sorted(order_ids, key=str.encode)
    assert_matches_named_sql(
        exported, "fact_snapshot_export", awkward_tables, ordered=True
    )


def test_reversals_can_arrive_before_their_orders(spark, awkward_tables, tmp_path):
    versions, events = read_tables(
        spark, awkward_tables, "order_versions", "order_reversals"
    )
    before_cutoff = loaded_before(CUTOFF)
    net_sales = NetSales(spark, tmp_path)
    net_sales.rebuild(versions.filter(before_cutoff))
    net_sales.apply_events(
        versions.filter(before_cutoff), events.filter("event_id < 200")
    )
    net_sales.apply_versions(versions, versions.filter(~before_cutoff))
    net_sales.apply_events(versions, events.filter("event_id > 150"))
    assert_matches_named_sql(
        net_sales.orders(), "apply_order_reversals", awkward_tables
    )


def test_append_preserves_existing_rows(spark, awkward_tables, tmp_path):
    first, second = (
        intake.raw_sales_append(spark, awkward_tables, str(tmp_path)) for _ in "12"
    )
    stored = TableSet(spark, tmp_path, intake.PARSED_FEED_TABLES).read("raw.sales")
    assert to_multiset(stored) == to_multiset(first) + to_multiset(second)


def test_validation_persists_error_counts(spark, awkward_tables, tmp_path):
    invalid = intake.sales_row_validation(spark, awkward_tables, str(tmp_path))
    counts = (
        TableSet(spark, tmp_path, intake.VALIDATION_TABLES).read("counts").collect()
    )
    assert {row[:2]: row[2] for row in counts} == to_multiset(
        invalid.select("delivery_id", "reason")
    )
    assert len({row.reason for row in counts}) == 6


def test_quality_gate_dry_run_can_fail_a_delivery(spark, awkward_tables):
    report = checks.quality_gate(spark, awkward_tables)
    quality.enforce_quality_gate(report.filter("delivery_id = 0"))
    with pytest.raises(quality.QualityGateFailed, match='"missing_customer": 1'):
        quality.enforce_quality_gate(report.filter("delivery_id = 22"))


def test_single_order_lookup_matches_bulk_lookup(spark, awkward_tables):
    bulk_results = model.order_lookup(spark, awkward_tables).filter(
        "order_id IN ('HOT', 'unknown')"
    )
    single_results = [
        model.order_lookup(spark, awkward_tables, order_id).first()
        for order_id in ("HOT", "unknown")
    ]
    assert to_multiset(single_results) == to_multiset(bulk_results)


def test_quarantine_accounts_for_every_row_once(spark, awkward_tables, tmp_path):
    first, second = (
        loads.quarantine_load(spark, awkward_tables, str(tmp_path)) for _ in "12"
    )
    assert to_multiset(first) == to_multiset(second)
    snapshot = Warehouse(spark, tmp_path).snapshot()
    feed = read_table(spark, awkward_tables, "order_feed")
    rejected = first.filter(
        "disposition IN ('invalid', 'conflict', 'unknown_reference')"
    )
    quarantined = (
        snapshot.read(layers.QUARANTINE)
        .filter("reason IS NOT NULL")
        .select(feed.columns)
    )
    assert to_multiset(quarantined) == to_multiset(
        feed.join(rejected, ["delivery_id", "line_no"], "left_semi")
    )
    raw = snapshot.read(layers.RAW_SALES)
    initial_count = len(read_table_rows(awkward_tables, "order_versions"))
    assert raw.count() == initial_count + feed.count() - rejected.count()
    assert to_multiset(snapshot.read(layers.FACTS)) == to_multiset(
        star.sales_facts(raw, snapshot.read(layers.HISTORY))
    )
    mismatches = quality.find_ledger_mismatches(snapshot.read(layers.LEDGER), raw)
    assert mismatches.filter("source_name = 'order_feed'").isEmpty()


def test_backout_keeps_ledger_raw_layer_and_facts_consistent(
    spark, awkward_tables, tmp_path
):
    first, second = (
        loads.batch_backout(spark, awkward_tables, str(tmp_path)) for _ in "12"
    )
    snapshot = Warehouse(spark, tmp_path).snapshot()
    assert not first.isEmpty() and second.isEmpty() and snapshot.number == 2
    raw = snapshot.read(layers.RAW_SALES)
    assert quality.find_ledger_mismatches(snapshot.read(layers.LEDGER), raw).isEmpty()
    assert to_multiset(snapshot.read(layers.FACTS)) == to_multiset(
        star.sales_facts(raw, snapshot.read(layers.HISTORY))
    )


@pytest.mark.parametrize(
    ("query", "holds", "rows"),
    [
        (checks.state_diff, "before < after AND NOT states_equal", 3),
        (estimates.correction_risk_model, "area_under_roc BETWEEN 0 AND 1", 1),
        (
            estimates.regional_demand_forecast,
            "forecast_error > 0 AND baseline_error > 0",
            1,
        ),
    ],
)
def test_job_persists_report_metrics(
    spark, sample_tables, tmp_path, query, holds, rows
):
    query(spark, sample_tables, root=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/report/*").filter(holds).count() == rows


def test_segment_sizes_and_centroids_are_persisted(spark, sample_tables, tmp_path):
    customers = estimates.customer_segments(
        spark, sample_tables, str(tmp_path)
    ).collect()
    segments = spark.read.parquet(f"{tmp_path}/report/*").collect()
    assert sum(row.customers for row in segments) == len(customers)
    for row in segments:
        vectors = [
            [customer[feature] for feature in RFM_FEATURES]
            for customer in customers
            if customer.segment == row.segment
        ]
        assert row[1:] == pytest.approx(
            (len(vectors), *np.expm1(np.log1p(vectors).mean(axis=0)))
        )
