"""Monitoring of sales streams for conflicts, duplicates and late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.skew import lookup_join, filter_to_batch_range
from starloom.plans.validation import valid_sales
from starloom.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    SALES,
    SALES_FIELDS,
    TEXT,
    TIMESTAMP_NTZ,
    VERSION_KEY,
    schema,
)
from starloom.sources.published import Draft, Table, TableSet
from starloom.streaming.runner import start_exactly_once_query

PAYLOADS = "payloads_seen"
ALERTS = "alerts"
ARRIVALS = "arrivals"
METRICS = "figures"

LATE_AFTER_HOURS = 7 * 24


class ConflictAlerts(TableSet):
    """Alerts for streamed versions with conflicting payloads, however far apart they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        alert_schema = schema(
            order_id=TEXT,
            updated_at=TIMESTAMP_NTZ,
            payloads=LONG,
            feed_rows=LONG,
            is_stored=BOOLEAN,
        )
        tables = {
            PAYLOADS: Table(
                schema(SALES, feed_rows=LONG), bucket_by=tuple(VERSION_KEY)
            ),
            ALERTS: Table(alert_schema, key=tuple(VERSION_KEY)),
        }
        super().__init__(spark, root, tables)

    def alerts(self) -> DataFrame:
        return self.read(ALERTS)

    def follow(
        self, feed: DataFrame, stored: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Check the valid rows of an unparsed sales stream against each other and ``stored``."""
        valid_df = valid_sales(feed.select(*SALES_FIELDS))
        return start_exactly_once_query(
            self, valid_df, partial(self._apply, stored), every
        )

    @staticmethod
    def _apply(stored: DataFrame, draft: Draft, batch_df: DataFrame) -> None:
        payload_counts = batch_df.groupBy(*SALES_FIELDS).agg(
            F.expr("count(*) AS feed_rows")
        )
        incoming = draft.append(PAYLOADS, payload_counts)
        stored = filter_to_batch_range(stored, incoming, "order_id")
        streamed, stored = (
            lookup_join(df, incoming, VERSION_KEY, "left_semi")
            for df in (
                draft.read(PAYLOADS),
                stored.selectExpr(*SALES_FIELDS, "0L AS feed_rows"),
            )
        )
        alerts = (
            streamed.unionByName(stored)
            .groupBy(*SALES_FIELDS)
            .agg(
                F.expr("sum(feed_rows) AS feed_rows"),
                F.expr("min(feed_rows) = 0 AS is_stored"),
            )
            .groupBy(*VERSION_KEY)
            .agg(
                F.expr("count(*) AS payloads"),
                F.expr("sum(feed_rows) AS feed_rows"),
                F.expr("bool_or(is_stored) AS is_stored"),
            )
        )
        draft.upsert(ALERTS, alerts.filter("payloads > 1 AND feed_rows > 0"))


class IngestMonitor(TableSet):
    """Metrics per store and load date: rows, distinct versions, late rows and maximum delay."""

    def __init__(self, spark: SparkSession, root: str):
        metrics_schema = schema(
            store_id=TEXT,
            load_date=DATE,
            row_count=LONG,
            versions=LONG,
            late_rows=LONG,
            max_delay_seconds=LONG,
        )
        arrivals_schema = schema(
            metrics_schema, order_id=TEXT, updated_at=TIMESTAMP_NTZ
        )
        super().__init__(
            spark,
            root,
            {ARRIVALS: Table(arrivals_schema), METRICS: Table(metrics_schema)},
        )

    def figures(self) -> DataFrame:
        return self.read(METRICS)

    def follow(self, versions: DataFrame, every: str | None = None) -> StreamingQuery:
        row_metrics = versions.selectExpr(
            "store_id",
            "date(loaded_at) AS load_date",
            *VERSION_KEY,
            "1 AS row_count",
            f"int(loaded_at - updated_at > INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_rows",
            "bigint(floor(cast(loaded_at - updated_at AS decimal(24, 6)))) AS max_delay_seconds",
        )
        return start_exactly_once_query(self, row_metrics, self._apply, every)

    @staticmethod
    def _apply(draft: Draft, batch_df: DataFrame) -> None:
        group_cols = ["store_id", "load_date"]
        dedup_key = [*group_cols, *VERSION_KEY]
        mergeable_aggs = [
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(late_rows) AS late_rows"),
            F.expr("max(max_delay_seconds) AS max_delay_seconds"),
        ]
        # Duplicates only count within a load date. Distinct dates are few enough to broadcast.
        dates = F.broadcast(batch_df.select("load_date").distinct())
        seen = (
            draft.read(ARRIVALS)
            .filter("versions = 1")
            .join(dates, "load_date", "left_semi")
        )
        arrivals = (
            batch_df.groupBy(*dedup_key)
            .agg(*mergeable_aggs)
            .join(seen.selectExpr(*dedup_key, "0L AS versions"), dedup_key, "left")
            .fillna(1, ["versions"])
        )
        metrics = (
            draft.append(ARRIVALS, arrivals)
            .drop(*VERSION_KEY)
            .unionByName(draft.read(METRICS))
            .groupBy(*group_cols)
            .agg(*mergeable_aggs, F.expr("sum(versions) AS versions"))
        )
        draft.replace(METRICS, metrics)
