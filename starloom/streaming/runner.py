"""Streaming queries that write to a table set.

Spark replays a micro-batch if the query stopped before checkpointing it. The last micro-batch ID
is therefore committed together with the tables, and batches that were already applied are
skipped. No watermarks are used, since corrections can arrive arbitrarily late.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.published import Draft, TableSet
from starloom.sources.scratch import unit_of_work

_MICRO_BATCH_KEY = "micro_batch"


def start(
    tables: TableSet,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query, checkpointing under ``tables.root`` to keep the checkpoint with its data.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and stops; the next run resumes from the checkpoint.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with unit_of_work():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", f"{tables.root}/_stream")
        .trigger(**trigger)
        .start()
    )


def start_exactly_once_query(
    tables: TableSet,
    stream: DataFrame,
    apply_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``tables`` exactly once, in one commit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = tables.draft()
        if batch_id <= draft.marks.get(_MICRO_BATCH_KEY, -1):
            # Upstream stateful operators only commit their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with draft:
            apply_batch(draft, batch_df)
            draft.marks[_MICRO_BATCH_KEY] = batch_id

    return start(tables, stream, process_batch, every)
