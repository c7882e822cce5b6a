"""Rollback of batches previously loaded into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import revenue_cents
from starloom.operators.skew import lookup_join
from starloom.plans import quality, star
from starloom.schemas import PAYLOAD_FIELDS, VERSION_ORDER
from starloom.session import run_concurrently
from starloom.sources.scratch import Scratch, materialize
from starloom.warehouse.layers import FACTS, HISTORY, LEDGER, RAW_SALES, Warehouse


def roll_back_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Atomically delete the raw rows and ledger entries of each ``batch_hash`` and update facts.

    The batches can then be reloaded; their customer changes are retained. Returns one row per
    affected order with the ``action`` taken on its fact: ``deleted``, ``restored``, ``reverted`` to
    an earlier version or ``unchanged``. Only those facts are written. Unknown batches are ignored,
    so the rollback is idempotent.
    """
    with Scratch() as scratch:
        snapshot = warehouse.snapshot()
        hashes = scratch.keep(
            batches.selectExpr("batch_hash", "true AS withdrawn").distinct()
        )
        stored = map(snapshot.read, (RAW_SALES, LEDGER))
        raw, ledger = (lookup_join(df, hashes, "batch_hash", "left") for df in stored)
        affected_order_ids = scratch.keep(
            raw.filter("withdrawn").select("order_id").distinct()
        )
        versions = scratch.keep(
            lookup_join(raw, affected_order_ids, "order_id", "left_semi")
        )
        orders = materialize(
            _remaining_orders_with_old_revenue(versions, snapshot.read(HISTORY))
        )
        if not (orders.isEmpty() and ledger.filter("withdrawn").isEmpty()):
            with warehouse.draft() as draft:
                run_concurrently(
                    warehouse.spark,
                    lambda: draft.replace(RAW_SALES, raw.filter("withdrawn IS NULL")),
                    lambda: draft.replace(LEDGER, ledger.filter("withdrawn IS NULL")),
                    lambda: draft.upsert(
                        FACTS, star.select_fact_columns(orders), "customer_key IS NULL"
                    ),
                )
    return orders.selectExpr(
        "order_id",
        "removed_rows",
        """CASE WHEN old_cents IS NOT NULL AND customer_key IS NULL THEN 'deleted'
                WHEN old_cents IS NULL AND customer_key IS NOT NULL THEN 'restored'
                WHEN old_cents IS NOT NULL AND differs THEN 'reverted'
                ELSE 'unchanged' END AS action""",
        "if(customer_key IS NULL, NULL, updated_at) AS updated_at",
        "if(customer_key IS NULL, NULL, revenue_cents) AS revenue_cents",
        "nvl2(customer_key, revenue_cents, 0) - coalesce(old_cents, 0) AS revenue_delta_cents",
    )


def _remaining_orders_with_old_revenue(
    versions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each order's latest remaining version with its customer and pre-rollback revenue."""
    version = F.struct(*VERSION_ORDER, *PAYLOAD_FIELDS)
    fields = ["updated_at", *PAYLOAD_FIELDS]
    version_pairs = (
        versions.groupBy("order_id")
        .agg(
            F.count("withdrawn").alias("removed_rows"),
            F.max(version).alias("old"),
            F.max(F.when(F.isnull("withdrawn"), version)).alias("new"),
        )
        .selectExpr(
            "order_id",
            "removed_rows",
            *[f"new.{name}" for name in fields],
            *[f"old.{name} AS old_{name}" for name in fields],
            f"{' OR '.join(f'old.{name} != new.{name}' for name in fields)} AS differs",
        )
    )
    enriched = quality.with_customer_since(
        version_pairs, history, like=versions, prefix="old_"
    )
    old_cents = F.when(
        F.expr(quality.has_customer_version_sql("old_")), revenue_cents("old_")
    )
    orders = enriched.withColumn("old_cents", old_cents)
    return star.join_customer_version(orders, history, "left", like=versions)
