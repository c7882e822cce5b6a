"""Tests that streaming jobs match batch results regardless of micro-batch splits or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.queries import streams
from starloom.sources.published import Draft
from starloom.sources.tables import stream_table
from starloom.streaming.monitoring import ALERTS, ConflictAlerts
from starloom.streaming.orders import LiveStoreRevenue
from starloom.warehouse import Warehouse
from starloom.warehouse.layers import LEDGER, REFUSALS
from tests import awkward
from tests.brute_force import load_deliveries
from tests.support import (
    build_arrow_table,
    assert_matches_named_sql,
    to_multiset,
    list_scratch_dirs,
    read_table_rows,
    write_tables,
)

# Maps each job to the reference SQL query for its final result and its streaming source tables.
STREAMING_JOBS = {
    streams.stream_latest_version: ("latest_version", ["order_versions"]),
    streams.stream_customer_dimension: ("scd2_dimension", ["customer_history"]),
    streams.stream_fact_upsert: ("sales_facts", ["order_versions", "customer_history"]),
    streams.stream_daily_store_revenue: ("daily_store_revenue", ["order_versions"]),
    streams.stream_conflict_alerts: ("conflict_alerts", ["order_feed"]),
    streams.stream_ingest_monitor: ("ingest_figures", ["order_versions"]),
}

parametrize_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


def write_input_batch(folder, name, batch_id, rows):
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    if rows:
        pq.write_table(
            build_arrow_table(name, rows),
            folder / f"{name}.parquet" / f"{batch_id}.parquet",
        )


def run_until_crash(monkeypatch, run, commits_before_crash: int, publish_last: bool):
    publish = Draft.publish
    remaining = iter(range(commits_before_crash, -1, -1))

    def publish_or_crash(draft):
        is_last = not next(remaining)
        if publish_last or not is_last:
            publish(draft)
        if is_last:
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", publish_or_crash)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()


@parametrize_jobs
@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_single_run_matches_batch_result(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_matches_named_sql(job(spark, data_dir), STREAMING_JOBS[job][0], data_dir)


@parametrize_jobs
def test_out_of_order_input_with_crashes_matches_batch_result(
    spark, awkward_tables, tmp_path, monkeypatch, either_size, job
):
    sql_name, source_tables = STREAMING_JOBS[job]
    landing = tmp_path / "landing"
    if "order_versions" not in source_tables:
        write_input_batch(
            landing,
            "order_versions",
            "all",
            read_table_rows(awkward_tables, "order_versions"),
        )

    def run():
        return job(spark, str(landing), str(tmp_path / "state"))

    scratch_dirs_before = list_scratch_dirs(spark)
    for batch_id in range(3):
        for name in source_tables:
            rows = read_table_rows(awkward_tables, name)
            random.Random(3).shuffle(rows)
            write_input_batch(landing, name, batch_id, rows[batch_id::3])
        if batch_id:
            run_until_crash(monkeypatch, run, 0, publish_last=batch_id == 1)
        result = run()
    assert_matches_named_sql(result, sql_name, awkward_tables)
    assert list_scratch_dirs(spark) == scratch_dirs_before


def test_micro_batch_rewrites_only_affected_alerts(spark, tmp_path, either_size):
    write_input_batch(tmp_path, "order_versions", "nothing", [])
    for batch_id, order_id in enumerate("ABC"):
        sale = (order_id, "20300105", "K", "G", "T", "1")
        rows = [(batch_id, price, *sale, str(price), "20300201") for price in (1, 2)]
        write_input_batch(tmp_path, "order_feed", batch_id, rows)
        alerts = streams.stream_conflict_alerts(
            spark, str(tmp_path), str(tmp_path / "state")
        )
    latest_folder = (
        ConflictAlerts(spark, tmp_path / "state").snapshot().folders[ALERTS][-1]
    )
    written = spark.read.parquet(str(tmp_path / "state" / latest_folder))
    assert alerts.count() == 3 and to_multiset(written.select("order_id")) == {
        ("C",): 1
    }


def test_regional_totals_update_incrementally_from_deliveries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.streaming.deliveries.regional_sales", None)
    tables = awkward.tables(seed=7)
    for name in ("order_feed", "region_feed", *streams.SEED_TABLES):
        write_input_batch(tmp_path / "landing", name, "all", tables[name])
    steps = load_deliveries(write_tables(tmp_path, tables))
    loaded_ids = {step.delivery_id for step in steps if step.outcome == "loaded"}
    deliveries = sorted(row for row in tables["deliveries"] if row[0] in loaded_ids)
    for batch_id, rows in enumerate([deliveries[:1], deliveries[1:3], deliveries[3:]]):
        write_input_batch(tmp_path / "landing", "deliveries", batch_id, rows)
        totals = streams.stream_delivery_load(
            spark, tmp_path / "landing", tmp_path / "warehouse"
        )
    expected = steps[-1].state.revenue_by(
        lambda sale, record: (record.region, sale.order_date)
    )
    assert to_multiset(totals) == to_multiset(expected)


def test_running_query_commits_each_micro_batch(spark, awkward_tables, tmp_path):
    rows = read_table_rows(awkward_tables, "order_versions")
    for batch_id in range(3):
        write_input_batch(tmp_path, "order_versions", batch_id, rows[batch_id::3])
    store_revenue = LiveStoreRevenue(spark, tmp_path / "state")
    versions = stream_table(spark, tmp_path, "order_versions", files_per_batch=1)
    query = store_revenue.follow(versions, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store_revenue.snapshot().number == 3
    assert_matches_named_sql(
        store_revenue.totals(), "daily_store_revenue", awkward_tables
    )


@pytest.mark.parametrize("first", ["order_versions", "customer_history"])
def test_facts_are_independent_of_source_arrival_order(
    spark, awkward_tables, tmp_path, first
):
    names = sorted(
        ["order_versions", "customer_history"], key=lambda name: name != first
    )
    write_input_batch(tmp_path, names[1], "nothing", [])
    for name in names:
        write_input_batch(tmp_path, name, "all", read_table_rows(awkward_tables, name))
        facts = streams.stream_fact_upsert(
            spark, str(tmp_path), str(tmp_path / "state")
        )
        assert facts.isEmpty() == (name == first)
    assert_matches_named_sql(facts, "sales_facts", awkward_tables)


def test_restart_does_not_retry_rejected_delivery(spark, tmp_path, monkeypatch):
    tables = awkward.tables(seed=7)
    # Delivery 22 is rejected for a missing customer that arrives in 24; crash right after 24.
    tables["deliveries"] = [
        row for row in tables["deliveries"] if row[0] in (0, 22, 24, 28)
    ]
    data_dir = write_tables(tmp_path, tables)

    def run():
        return streams.stream_delivery_load(
            spark, data_dir, str(tmp_path / "warehouse")
        )

    run_until_crash(monkeypatch, run, 2, publish_last=True)
    expected_state = load_deliveries(data_dir)[-1].state
    assert to_multiset(run()) == to_multiset(
        expected_state.revenue_by(lambda sale, record: (record.region, sale.order_date))
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert to_multiset(warehouse.read(LEDGER).select("delivery_id")) == to_multiset(
        [(0,), (24,), (28,)]
    )
    assert to_multiset(warehouse.read(REFUSALS).select("delivery_id")) == to_multiset(
        [(22,)]
    )
