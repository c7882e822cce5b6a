"""Jobs that load pending deliveries into a warehouse and report on the results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.merge import union_by_name
from starloom.plans.quality import TOTALS, find_ledger_mismatches
from starloom.queries.common import resolve_output_root
from starloom.schemas import BOOLEAN, INT, LONG, TEXT, schema
from starloom.session import run_concurrently
from starloom.sources.literals import literal_frame
from starloom.sources.scratch import Scratch
from starloom.sources.tables import read_table, read_tables, table_path
from starloom.warehouse import (
    Batch,
    Loader,
    Warehouse,
    delivery_batches,
    recovery,
    run_reports,
)
from starloom.warehouse.backout import roll_back_batches
from starloom.warehouse.layers import FACTS, LEDGER, RAW_SALES, totals
from starloom.warehouse.loader import LOADED
from starloom.warehouse.quarantine import load_with_quarantine

SEED_TABLES = ["products", "stores", "customer_history"]
DELIVERY_TABLES = ["deliveries", "order_feed", "region_feed"]

_REVENUE_BY_PERIOD = """
    SELECT trunc(date_key, :period) AS period_start, region, category,
           count(*) AS orders, sum(revenue_cents) AS revenue_cents
    FROM marts.fact_sales
    JOIN marts.dim_customer USING (customer_key)
    LEFT JOIN marts.dim_product USING (product_id)
    GROUP BY ALL
"""


@contextmanager
def _open_loader(
    spark: SparkSession, data_dir: str, root: str | None
) -> Iterator[tuple[Loader, list[Batch]]]:
    """Yield a loader and the batches to load, seeding the warehouse at ``root`` if it is new."""
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    with Scratch() as scratch:
        _, batches = run_concurrently(
            spark,
            lambda: warehouse.seed(*read_tables(spark, data_dir, *SEED_TABLES)),
            lambda: delivery_batches(
                *read_tables(spark, data_dir, *DELIVERY_TABLES), scratch
            ),
        )
        yield Loader(warehouse), batches


def incremental_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Attempt to load each delivery atomically and return its outcome."""
    with _open_loader(spark, data_dir, root) as (loader, batches):
        results = loader.offer_all(batches)
    outcomes = [
        (batch.delivery_id, result.source, result.status, result.rows)
        for batch, result in zip(batches, results)
    ]
    outcome_schema = schema(
        delivery_id=LONG, source_name=TEXT, outcome=TEXT, rows_loaded=LONG
    )
    return literal_frame(spark, outcomes, outcome_schema)


def load_fact_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Attempt to load each delivery and return the published fact table."""
    with _open_loader(spark, data_dir, root) as (loader, batches):
        loader.offer_all(batches)
    return loader.warehouse.read(FACTS)


def audited_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Attempt to load each delivery; return the published table counts and revenue after each."""
    with _open_loader(spark, data_dir, root) as (loader, batches):
        warehouse = loader.warehouse
        attempts = [
            (
                batch.delivery_id,
                loader.offer(batch).status == LOADED,
                warehouse.snapshot().number,
            )
            for batch in batches
        ]
    commit_numbers = {number for *_, number in attempts} or {0}
    commit_totals = [
        totals(warehouse.snapshot(n)).selectExpr("*", f"{n} AS commit")
        for n in commit_numbers
    ]
    return (
        literal_frame(
            spark, attempts, schema(delivery_id=LONG, published=BOOLEAN, commit=INT)
        )
        .join(union_by_name(*commit_totals), "commit")
        .select("delivery_id", "published", *TOTALS)
    )


def load_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a failure between a delivery's writes and its commit, then resume and reconcile.

    If multiple deliveries load, the failure occurs after the first commit so that there is
    committed data to preserve. The resumed run recovers its state from the warehouse path alone.
    """
    with _open_loader(spark, data_dir, root) as (loader, batches):
        recovery.load_until_interrupted(loader, batches)

    resumed_warehouse = Warehouse(spark, loader.warehouse.root)
    tables = read_tables(spark, data_dir, *DELIVERY_TABLES)
    with Scratch() as scratch:
        Loader(resumed_warehouse).offer_all(
            recovery.get_pending_deliveries(resumed_warehouse, *tables, scratch)
        )
    return recovery.reconcile_deliveries(resumed_warehouse.snapshot())


def load_run_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the load, write its JSON report and return the report's regional rows and total."""
    with _open_loader(spark, data_dir, root) as (loader, batches):
        results = loader.offer_all(batches)
    report = run_reports.build_report(loader.warehouse.snapshot(), results)
    path = run_reports.write_report(loader.warehouse, report)
    return run_reports.regional_report_rows(run_reports.read_report(spark, path))


def verified_run_evidence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the load, verify that replays are idempotent and return this run's audit table row."""
    with _open_loader(spark, data_dir, root) as (loader, batches):
        run_reports.load_and_verify(loader, batches)
    runs = run_reports.read_audit_metrics(loader.warehouse)
    return runs.orderBy("verified_at", ascending=False).limit(1)


def _open_warehouse_from_raw(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Open the warehouse at ``root``, bootstrapping it from the stored raw layer if it is new."""
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    if not warehouse.snapshot().number:
        table_names = [
            "order_versions",
            "customer_history",
            "products",
            "stores",
            "batch_ledger",
        ]
        warehouse.take_over(*[table_path(data_dir, name) for name in table_names])
    return warehouse


def quarantine_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the feed on top of stored orders, quarantine bad rows and return each row's outcome."""
    feed = read_table(spark, data_dir, "order_feed")
    return load_with_quarantine(
        _open_warehouse_from_raw(spark, data_dir, root), feed, "order_feed"
    )


def batch_backout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll back batches missing from or miscounted in the ledger and return the affected orders."""
    warehouse = _open_warehouse_from_raw(spark, data_dir, root)
    return roll_back_batches(
        warehouse, find_ledger_mismatches(*map(warehouse.read, (LEDGER, RAW_SALES)))
    )


def table_query(
    spark: SparkSession, data_dir: str, root: str | None = None, period: str = "quarter"
) -> DataFrame:
    """Query the stored marts with SQL for revenue by ``period``, region and category."""
    return _open_warehouse_from_raw(spark, data_dir, root).sql(
        _REVENUE_BY_PERIOD, {"period": period}
    )
