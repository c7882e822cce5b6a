"""Streaming ingestion of deliveries into the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.digests import surrogate_key
from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join, filter_to_batch_keys
from starloom.plans.reports import daily_totals
from starloom.sources.literals import literal_frame
from starloom.sources.published import Draft, Snapshot
from starloom.sources.scratch import Scratch, materialize
from starloom.streaming.runner import start
from starloom.warehouse.batches import Batch, delivery_batches
from starloom.warehouse.layers import (
    FACTS,
    HISTORY,
    REFUSALS,
    REGION_DAYS,
    SIDE_TABLES,
    regional_sales,
)
from starloom.warehouse.loader import Loader

_STREAM_POSITION_KEY = "stream_position"
# Tracks the latest fact table folder reflected in the totals.
_TOTALS_VERSION_KEY = "totals_of"


def start_delivery_stream(
    loader: Loader,
    deliveries: DataFrame,
    read_feeds: Callable[[], list[DataFrame]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads each delivery, records rejections and updates regional totals.

    Each row of ``deliveries`` signals that a delivery is fully written to the order and region
    feeds. ``read_feeds`` re-reads both feeds for every micro-batch.

    The stream position is committed with each delivery, so a mid-batch restart cannot retry a
    rejected delivery against state that later deliveries have changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        position = loader.warehouse.snapshot().marks.get(_STREAM_POSITION_KEY)
        if position and position[0] == batch_id:
            batch_df = batch_df.filter(f"delivery_id > {position[1]}")
        min_id, max_id = batch_df.selectExpr(
            "min(delivery_id)", "max(delivery_id)"
        ).first()
        if min_id is None:
            _load_micro_batch(loader, [], batch_id)
            return
        feeds = [
            feed.filter(f"delivery_id BETWEEN {min_id} AND {max_id}")
            for feed in read_feeds()
        ]
        with Scratch() as scratch:
            _load_micro_batch(
                loader, delivery_batches(batch_df, *feeds, scratch), batch_id
            )

    return start(loader.warehouse, deliveries, process_batch, every)


def _load_micro_batch(loader: Loader, batches: list[Batch], batch_id: int) -> None:
    rejections, written_facts = [], []
    before = loader.warehouse.snapshot()

    def record_progress(draft: Draft, last_batch: Batch) -> None:
        if rejections:
            rejection_schema = SIDE_TABLES[REFUSALS].schema
            draft.append(
                REFUSALS, literal_frame(draft.spark, rejections, rejection_schema)
            )
            rejections.clear()
        draft.marks[_STREAM_POSITION_KEY] = [batch_id, last_batch.delivery_id]

    for batch in batches:
        attempt = loader.attempt(batch)
        if attempt.draft:
            record_progress(attempt.draft, batch)
            written_facts.append(attempt.facts)
        result = attempt.commit()
        if result.refused:
            identifiers = (batch.delivery_id, batch.source_name, batch.batch_hash)
            rejections.append((*identifiers, result.status, result.detail))
    with loader.warehouse.draft() as draft:
        if batches:
            record_progress(draft, batches[-1])
        if (
            draft.marks.get(_TOTALS_VERSION_KEY, [])
            != before.folders.get(FACTS, [])[-1:]
        ):
            # Recompute stale totals: facts were loaded by another job or just before a crash.
            draft.replace(REGION_DAYS, daily_totals(regional_sales(draft), "region"))
        elif written_facts:
            draft.replace(
                REGION_DAYS,
                _adjusted_totals(before, draft, union_by_name(*written_facts)),
            )
        draft.marks[_TOTALS_VERSION_KEY] = draft.folders.get(FACTS, [])[-1:]


def _adjusted_totals(
    before: Snapshot, after: Snapshot, changed_orders: DataFrame
) -> DataFrame:
    """Return the stored totals minus the old facts of ``changed_orders``, plus their new facts."""
    retractions, additions = (
        lookup_join(
            snapshot.read(FACTS), changed_orders, "order_id", "left_semi"
        ).selectExpr(
            "customer_key",
            "date_key AS order_date",
            f"{sign}L AS orders",
            f"{sign} * revenue_cents AS revenue_cents",
        )
        for snapshot, sign in ((before, -1), (after, 1))
    )
    deltas = materialize(retractions.union(additions))
    key = surrogate_key("customer_id", "valid_from").alias("customer_key")
    regions = filter_to_batch_keys(
        after.read(HISTORY).select(key, "region"), deltas, "customer_key"
    )
    return (
        union_by_name(
            after.read(REGION_DAYS), lookup_join(deltas, regions, "customer_key")
        )
        .groupBy("region", "order_date")
        .agg(
            F.expr("sum(orders) AS orders"),
            F.expr("sum(revenue_cents) AS revenue_cents"),
        )
        .filter("orders > 0")
    )
