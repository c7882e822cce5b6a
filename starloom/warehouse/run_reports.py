"""JSON run reports, and verified runs that persist their report to an audit table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import utc_now
from starloom.plans import quality
from starloom.plans.reports import regional_ranking
from starloom.session import run_concurrently
from starloom.sources.files import Location
from starloom.sources.published import Snapshot
from starloom.warehouse.batches import Batch
from starloom.warehouse.comparison import compare_snapshots
from starloom.warehouse.layers import (
    EVIDENCE,
    Warehouse,
    read_audit_entries,
    regional_sales,
    totals,
)
from starloom.warehouse.loader import LOADED, REPLAYED, Loader, LoadResult

REPORT_SCHEMA = """
    batches array<struct<
        source string, status string, rows bigint, batch_hash string, detail string>>,
    fact_rows bigint,
    revenue_cents bigint,
    quality map<string, bigint>,
    regional_sales array<struct<region string, orders bigint, revenue_cents bigint, rank bigint>>
"""


class VerificationFailed(ValueError):
    """Raised when a run fails one or more verification assertions."""


def build_report(snapshot: Snapshot, results: Sequence[LoadResult]) -> dict:
    """Build a report of batch statuses, snapshot totals, quality checks and regional ranking."""
    regions = regional_ranking(regional_sales(snapshot)).withColumnRenamed(
        "revenue_rank", "rank"
    )
    metrics, ranking = run_concurrently(
        snapshot.spark,
        lambda: quality.compute_quality_metrics(read_audit_entries(snapshot)).first(),
        regions.collect,
    )
    return {
        "batches": [asdict(result) for result in results],
        "fact_rows": metrics.fact_rows,
        "revenue_cents": metrics.revenue_cents,
        "quality": {name: metrics[name] for name in quality.CHECKS},
        "regional_sales": [region.asDict() for region in ranking],
    }


def write_report(warehouse: Warehouse, report: Mapping) -> str:
    """Write a report as a JSON file in the warehouse's ``reports`` folder and return its path."""
    path = f"{warehouse.root}/reports/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    Location(warehouse.spark, path).create(
        json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON reports at ``path``, one row per report."""
    return spark.read.schema(REPORT_SCHEMA).json(
        str(path), multiLine=True, mode="FAILFAST"
    )


def regional_report_rows(report: DataFrame) -> DataFrame:
    """Explode a report into one row per region, then a total row with null region and rank."""
    total_row_sql = """named_struct('region', string(NULL), 'orders', fact_rows,
                            'revenue_cents', revenue_cents, 'rank', bigint(NULL))"""
    return report.selectExpr(
        f"inline(array_append(regional_sales, {total_row_sql}))",
        f"bigint(size(filter(batches, batch -> batch.status = '{LOADED}'))) AS loaded_batches",
    )


def load_and_verify(
    loader: Loader, batches: Sequence[Batch], expected: Mapping[str, int] | None = None
) -> dict:
    """Load batches, replay them to verify idempotency, and write an audit record.

    ``expected`` may specify values for any of ``quality.TOTALS``. If an assertion fails, this
    raises ``VerificationFailed`` and writes no audit record; loaded batches are not rolled back.
    """
    warehouse = loader.warehouse
    results = loader.offer_all(batches)
    before_replay = warehouse.snapshot()
    replay_results = loader.offer_all(
        b for b, result in zip(batches, results) if result.status == LOADED
    )
    after_replay = warehouse.snapshot()
    report, metrics, is_unchanged = run_concurrently(
        warehouse.spark,
        lambda: build_report(after_replay, results + replay_results),
        lambda: totals(after_replay).first().asDict(),
        lambda: compare_snapshots(before_replay, after_replay).equal(),
    )
    replayed_count = sum(result.status == REPLAYED for result in replay_results)
    assertions = {
        "replays_skipped": replayed_count == len(replay_results),
        "replay_unchanged": is_unchanged,
        "checks_pass": not any(report["quality"].values()),
        **{
            f"expected_{name}": metrics[name] == value
            for name, value in (expected or {}).items()
        },
    }
    failed_assertions = [name for name, passed in assertions.items() if not passed]
    if failed_assertions:
        raise VerificationFailed(
            f"These assertions failed: {', '.join(failed_assertions)}"
        )
    report |= metrics | {
        "replayed_batches": replayed_count,
        "assertions": assertions,
        "input_digests": [
            {"source": b.source_name, "digest": b.batch_hash} for b in batches
        ],
    }
    audit_record = warehouse.spark.range(0, 1, 1, 1).select(
        utc_now().alias("verified_at"),
        F.parse_json(F.lit(json.dumps(report))).alias("report"),
    )
    with warehouse.draft() as draft:
        draft.append(EVIDENCE, audit_record)
    return report


def read_audit_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the key metrics of every verified run from the audit table."""
    metric_names = [
        "fact_rows",
        "revenue_cents",
        *quality.TABLE_COUNTS,
        "replayed_batches",
    ]
    return warehouse.read(EVIDENCE).selectExpr(
        "verified_at",
        *[
            f"variant_get(report, '$.{name}', 'bigint') AS {name}"
            for name in metric_names
        ],
        "variant_get(report, '$.assertions.replay_unchanged', 'boolean') AS replay_unchanged",
    )
