"""Streaming updates to staging, store revenue, the customer dimension and the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.functions.measures import revenue_cents
from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join, filter_to_batch_keys
from starloom.operators.versions import latest_rows
from starloom.plans import star
from starloom.schemas import (
    DATE,
    LONG,
    PAYLOAD_FIELDS,
    SALES_FIELDS,
    TEXT,
    VERSION_ORDER,
    schema,
)
from starloom.session import run_concurrently
from starloom.sources.published import Draft, Table, TableSet
from starloom.streaming.runner import start_exactly_once_query
from starloom.warehouse.layers import FACTS, HISTORY, STAGING
from starloom.warehouse.marts import CustomerDimension

STORE_DAYS = "marts.store_days"

_CURRENT_ORDERS = Table(schemas.RAW_SALES, key=("order_id",))


def _upsert_current_orders(
    draft: Draft, versions: DataFrame, *previous_cols: str
) -> DataFrame:
    """Upsert and return the versions that are newer than those in staging.

    The ``was`` struct holds ``previous_cols`` from the replaced version and is null for new orders.
    The join uses the staging table's bucketing, so only the micro-batch is shuffled.
    """
    current = draft.read(STAGING).select(
        "order_id", F.struct(*VERSION_ORDER, *previous_cols).alias("was")
    )
    incoming = latest_rows(
        versions.select(*schemas.RAW_SALES.names), "order_id", VERSION_ORDER
    )
    is_newer = (
        "was IS NULL OR (updated_at, batch_hash) > (was.updated_at, was.batch_hash)"
    )
    return draft.upsert(
        STAGING, incoming.join(current, "order_id", "left").filter(is_newer)
    )


class LiveStaging(TableSet):
    """The current version of every order.

    Spark's state store tracks each order's latest version, so updates never read the stored table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, {STAGING: Table(schemas.SALES, key=("order_id",))}
        )

    def orders(self) -> DataFrame:
        return self.read(STAGING)

    def follow(self, versions: DataFrame, every: str | None = None) -> StreamingQuery:
        latest = (
            versions.groupBy("order_id")
            .agg(F.max(F.struct(*VERSION_ORDER, *PAYLOAD_FIELDS)).alias("best"))
            .select("order_id", "best.*")
            .select(*SALES_FIELDS)
        )
        return start_exactly_once_query(
            self, latest, lambda draft, df: draft.upsert(STAGING, df), every
        )


class LiveCustomerDimension(CustomerDimension):
    """SCD Type 2 customer dimension. A backdated record shortens an existing validity interval."""

    def follow(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_exactly_once_query(
            self, changes.select(*schemas.CHANGE_FIELDS), self.merge_into, every
        )


class LiveStoreRevenue(TableSet):
    """Orders and revenue per store and day. Corrected orders are retracted from their old totals."""

    def __init__(self, spark: SparkSession, root: str):
        totals = Table(
            schema(store_id=TEXT, order_date=DATE, orders=LONG, revenue_cents=LONG)
        )
        super().__init__(spark, root, {STAGING: _CURRENT_ORDERS, STORE_DAYS: totals})

    def totals(self) -> DataFrame:
        return self.read(STORE_DAYS)

    def follow(self, versions: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_exactly_once_query(
            self, versions.select(*schemas.RAW_SALES.names), self._apply, every
        )

    @staticmethod
    def _apply(draft: Draft, versions: DataFrame) -> None:
        upserted = _upsert_current_orders(
            draft, versions, "store_id", "order_date", "quantity", "unit_price_cents"
        )
        replaced = upserted.filter("was IS NOT NULL").select("was.*")
        additions, retractions = (
            df.select("store_id", "order_date", F.lit(sign), revenue_cents() * sign)
            for df, sign in ((upserted, 1), (replaced, -1))
        )
        totals = (
            draft.read(STORE_DAYS)
            .union(additions)
            .union(retractions)
            .groupBy("store_id", "order_date")
            .agg(
                F.expr("sum(orders) AS orders"),
                F.expr("sum(revenue_cents) AS revenue_cents"),
            )
        )
        draft.replace(STORE_DAYS, totals.filter("orders > 0"))


class LiveFacts(TableSet):
    """The fact table, maintained from streams of order versions and customer changes.

    An order has no fact until it matches a customer version. Backdated changes update the fact's
    customer key, and the fact is deleted if a newer order version has no matching customer.
    """

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            STAGING: _CURRENT_ORDERS,
            HISTORY: Table(schemas.HISTORY),
            FACTS: Table(schemas.FACTS, key=("order_id",)),
        }
        super().__init__(spark, root, tables)

    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def follow(
        self, versions: DataFrame, changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        # One query reads both streams, so the tables have a single writer.
        combined = union_by_name(
            versions.selectExpr(*schemas.RAW_SALES.names, "true AS is_order"),
            changes.selectExpr(*schemas.CHANGE_FIELDS, "false AS is_order"),
        )
        return start_exactly_once_query(self, combined, self._apply, every)

    @staticmethod
    def _apply(draft: Draft, batch_df: DataFrame) -> None:
        existing_orders = draft.read(STAGING)
        upserted, changes = run_concurrently(
            draft.spark,
            lambda: _upsert_current_orders(draft, batch_df.filter("is_order")).drop(
                "was"
            ),
            lambda: draft.append(HISTORY, batch_df.filter("NOT is_order")),
        )
        affected_orders = lookup_join(
            existing_orders, changes, "customer_id", "left_semi"
        )
        orders = upserted.unionByName(
            affected_orders.join(upserted, "order_id", "left_anti")
        )
        orders_estimate = upserted.unionByName(affected_orders)
        history = filter_to_batch_keys(
            draft.read(HISTORY), union_by_name(upserted, changes), "customer_id"
        )
        enriched = star.join_customer_version(
            orders, history, "left", like=orders_estimate
        )
        draft.upsert(
            FACTS,
            star.select_fact_columns(enriched),
            delete_where="customer_key IS NULL",
        )
