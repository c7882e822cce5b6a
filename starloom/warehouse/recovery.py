"""Recovery from interrupted loads and per-delivery row count reconciliation."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import union_by_name
from starloom.schemas import VERSION_KEY
from starloom.session import run_concurrently
from starloom.sources.published import Snapshot
from starloom.sources.scratch import Scratch, default_result_scratch
from starloom.warehouse.batches import Batch, delivery_batches
from starloom.warehouse.layers import (
    FACTS,
    HISTORY,
    LEDGER,
    RAW_SALES,
    Warehouse,
    totals,
)
from starloom.warehouse.loader import LoadAttempt, Loader, LoadResult

log = logging.getLogger(__name__)


def load_until_interrupted(
    loader: Loader, batches: Iterable[Batch]
) -> LoadResult | None:
    """Simulate a crash: commit one batch, then write and audit the next without committing it.

    If only one batch passes validation, that batch is interrupted. Returns the interrupted
    attempt's result, and raises ``RuntimeError`` if its uncommitted writes are visible to readers.
    """
    pending_batches = iter(batches)

    def prepare_next_valid_batch(base_snapshot: Snapshot) -> LoadAttempt | None:
        attempts = (loader.attempt(batch, base_snapshot) for batch in pending_batches)
        return next((attempt for attempt in attempts if attempt.draft), None)

    committed_snapshot = loader.warehouse.snapshot()
    current_attempt = prepare_next_valid_batch(committed_snapshot)
    if current_attempt is None:
        return None
    if next_attempt := prepare_next_valid_batch(current_attempt.draft):
        current_attempt.commit()
        committed_snapshot = current_attempt.draft
        current_attempt = next_attempt
    expected, actual = run_concurrently(
        committed_snapshot.spark,
        totals(committed_snapshot).first,
        totals(loader.warehouse.snapshot()).first,
    )
    if actual != expected:
        raise RuntimeError(f"Readers see {actual} instead of {expected}")
    log.info(
        "Stopped before committing %s; readers see %s",
        current_attempt.result.source,
        actual,
    )
    return current_attempt.result


def get_pending_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    order_feed: DataFrame,
    region_feed: DataFrame,
    scratch: Scratch = default_result_scratch,
) -> list[Batch]:
    """Return the deliveries above the ledger's high-water mark, the only state needed to resume.

    Deliveries rejected since then are validated against the same state, so they are rejected again.
    """
    last_delivery_id = warehouse.read(LEDGER).agg(F.max("delivery_id")).first()[0]
    pending_filter = (
        "true" if last_delivery_id is None else f"delivery_id > {last_delivery_id}"
    )
    pending_dfs = [
        df.filter(pending_filter) for df in (deliveries, order_feed, region_feed)
    ]
    return delivery_batches(*pending_dfs, scratch)


def reconcile_deliveries(snapshot: Snapshot) -> DataFrame:
    """Return each ledger entry's recorded row count, visible row counts and current order count."""
    raw_sales = snapshot.read(RAW_SALES)
    batch_versions = raw_sales.select(*VERSION_KEY, "batch_hash").distinct()
    metric_dfs = {
        "raw_rows": raw_sales,
        "history_rows": snapshot.read(HISTORY),
        "current_orders": batch_versions.join(
            snapshot.read(FACTS), VERSION_KEY, "left_semi"
        ),
    }
    counts = (
        union_by_name(
            *[
                df.selectExpr("batch_hash", f"1 AS {name}")
                for name, df in metric_dfs.items()
            ]
        )
        .groupBy("batch_hash")
        .agg(*[F.count(name).alias(name) for name in metric_dfs])
    )
    return (
        snapshot.read(LEDGER)
        .join(counts, "batch_hash", "left")
        .fillna(0, list(metric_dfs))
        .selectExpr(
            "delivery_id", "source_name", "row_count AS ledger_rows", *metric_dfs
        )
    )
