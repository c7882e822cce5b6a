"""Test a series of deliveries against a reference model that does a full rebuild at each step."""

import json
from datetime import UTC, datetime

import pytest

from starloom.queries import intake, loads, streams
from starloom.sources.files import Location
from starloom.sources.scratch import scratch_folder
from starloom.warehouse import Warehouse
from starloom.warehouse.layers import FACTS, REFUSALS
from tests.brute_force import load_deliveries
from tests.support import to_multiset, read_table_rows


@pytest.fixture(scope="module")
def steps(sample_tables):
    return load_deliveries(sample_tables)


def count_outcomes(steps):
    return to_multiset(
        (*step[:3], len(step.sales) * (step.outcome == "loaded")) for step in steps
    )


def test_incremental_load_matches_reference_for_every_outcome(
    spark, awkward_tables, either_size, tmp_path
):
    steps = load_deliveries(awkward_tables)
    assert len({step.outcome for step in steps}) == 9
    assert to_multiset(
        loads.incremental_load(spark, awkward_tables, str(tmp_path))
    ) == count_outcomes(steps)
    assert to_multiset(Warehouse(spark, tmp_path).read(FACTS)) == to_multiset(
        steps[-1].state.facts()
    )


def test_fact_load_matches_full_rebuild_and_cleans_up_scratch_dirs(
    spark, sample_tables, steps, tmp_path
):
    scratch_root = Location(spark, scratch_folder(spark).path.rpartition("/")[0])
    initial_scratch_dirs = set(scratch_root.child_names())
    facts_df = loads.load_fact_table(spark, sample_tables, str(tmp_path))
    assert to_multiset(facts_df) == to_multiset(steps[-1].state.facts())
    assert set(scratch_root.child_names()) == initial_scratch_dirs


def test_readers_see_only_published_loads(spark, sample_tables, steps):
    expected = [
        (s.delivery_id, s.outcome == "loaded", *s.state.totals()) for s in steps
    ]
    assert to_multiset(loads.audited_publish(spark, sample_tables)) == to_multiset(
        expected
    )


def test_restart_does_not_lose_or_duplicate_rows(spark, sample_tables, steps, tmp_path):
    current_sales = {sale for sale, _ in steps[-1].state.orders()}
    expected = [
        (
            *s[:2],
            len(s.sales),
            len(s.sales),
            len(s.changes),
            len(current_sales & set(s.sales)),
        )
        for s in steps
        if s.outcome == "loaded"
    ]
    assert to_multiset(
        loads.load_restart(spark, sample_tables, str(tmp_path))
    ) == to_multiset(expected)
    orphaned_dirs = Warehouse(spark, tmp_path).unused_folders()
    table_names = [path.split("/")[-2] for path in orphaned_dirs]
    assert table_names == ["fact_sales", "batches", "customer_history", "sales"]


def test_run_report_matches_reference(spark, sample_tables, steps, tmp_path):
    state = steps[-1].state
    region_totals = state.revenue_by(lambda sale, record: (record.region,))
    revenues = sorted(
        {revenue_cents for *_, revenue_cents in region_totals}, reverse=True
    )
    ranked_regions = [
        (*region, revenues.index(region[2]) + 1) for region in region_totals
    ]
    *_, batch_count, order_count, revenue_cents = state.totals()
    expected = [
        (*row, batch_count)
        for row in [*ranked_regions, (None, order_count, revenue_cents, None)]
    ]
    assert to_multiset(
        loads.load_run_report(spark, sample_tables, str(tmp_path))
    ) == to_multiset(expected)

    (report_path,) = (tmp_path / "reports").glob("run-*.json")
    report = json.loads(report_path.read_text("utf-8"))
    assert [batch["status"] for batch in report["batches"]] == [
        step.outcome for step in steps
    ]
    assert list(report["quality"].values()) == [0] * 6
    reported_regions = [tuple(row.values()) for row in report["regional_sales"]]
    assert reported_regions == sorted(
        ranked_regions, key=lambda row: (row[3], row[0].encode())
    )


def test_verified_run_evidence_has_expected_metrics_and_timestamp(
    spark, sample_tables, steps
):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    ((verified_at, *metrics),) = loads.verified_run_evidence(
        spark, sample_tables
    ).collect()
    raw_rows, customer_versions, batch_count, order_count, revenue_cents = steps[
        -1
    ].state.totals()
    assert metrics == [
        order_count,
        revenue_cents,
        raw_rows,
        customer_versions,
        batch_count,
        batch_count,
        True,
    ]
    assert started_at <= verified_at <= datetime.now(UTC).replace(tzinfo=None)


def test_streaming_load_matches_reference_and_records_rejections(
    spark, sample_tables, steps, tmp_path
):
    expected = steps[-1].state.revenue_by(
        lambda sale, record: (record.region, sale.order_date)
    )
    assert to_multiset(
        streams.stream_delivery_load(spark, sample_tables, str(tmp_path))
    ) == to_multiset(expected)
    expected_rejections = [
        (s.delivery_id, s.outcome)
        for s in steps
        if s.outcome not in ("loaded", "replayed")
    ]
    rejections_df = (
        Warehouse(spark, tmp_path).read(REFUSALS).select("delivery_id", "status")
    )
    assert to_multiset(rejections_df) == to_multiset(expected_rejections)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (loads.incremental_load, []),
        (loads.load_fact_table, []),
        (loads.audited_publish, []),
        (loads.load_restart, []),
        (loads.load_run_report, [(None, 0, 0, None, 0)]),
        (streams.stream_delivery_load, []),
    ],
)
def test_queries_handle_empty_input(spark, empty_tables, query, expected):
    assert to_multiset(query(spark, empty_tables)) == to_multiset(expected)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_fingerprints_match_if_and_only_if_content_matches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feeds = [read_table_rows(data_dir, name) for name in ("order_feed", "region_feed")]
    headers = {row[0]: row[2] for row in read_table_rows(data_dir, "deliveries")}

    def get_content(delivery_id, start_column):
        rows = [
            to_multiset(row[start_column:] for row in feed if row[0] == delivery_id)
            for feed in feeds
        ]
        return [headers[delivery_id], *rows]

    def find_first_match(delivery_id, start_column):
        content = get_content(delivery_id, start_column)
        return min(
            other_id
            for other_id in headers
            if get_content(other_id, start_column) == content
        )

    fingerprints_df = intake.delivery_fingerprint(spark, data_dir)
    assert to_multiset(fingerprints_df.drop("fingerprint")) == to_multiset(
        (
            d,
            *(rows.total() for rows in get_content(d, 1)[1:]),
            find_first_match(d, 1),
            find_first_match(d, 2),
        )
        for d in headers
    )
    pairs = set(to_multiset(fingerprints_df.select("fingerprint", "same_as")))
    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({first_id for _, first_id in pairs})
    )
