"""The six data quality checks that gate publishing, and their diagnostic reports.

The checks run on reconciliation *entries*. An entry has staging metrics (``staged_orders``,
``staged_cents`` and the three ``missing_*`` flags), per-order fact metrics (``facts`` and
``fact_cents``), or both. This shared layout lets a single pass validate stored tables, an
uncommitted upsert, or multiple batches.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import OPEN_END, revenue_cents, wide_sum
from starloom.operators.merge import union_by_name, with_prefix
from starloom.operators.skew import lookup_join
from starloom.operators.versions import latest_rows
from starloom.plans.star import current_orders
from starloom.plans.validation import valid_changes, valid_sales
from starloom.sources.literals import literal_frame

REFERENCE_CHECKS = ["missing_customer", "missing_product", "missing_store"]
CHECKS = [*REFERENCE_CHECKS, "fact_count", "revenue_reconciliation", "duplicate_fact"]
TABLE_COUNTS = ["raw_sales_rows", "customer_versions", "committed_batches"]
TOTALS = [*TABLE_COUNTS, "fact_rows", "revenue_cents"]


class QualityGateFailed(ValueError):
    """Raised when any check is nonzero. ``failures`` maps each failed check to its value."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(f"Quality gate failed: {json.dumps(failures)}")
        self.failures = dict(failures)


def with_customer_since(
    orders: DataFrame,
    history: DataFrame,
    *,
    like: DataFrame | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add ``customer_since``, the customer's earliest ``valid_from``, or null without history.

    Customer history has no gaps, so this date shows whether an order has a matching customer
    version and avoids an interval join.
    """
    first_dates = history.groupBy("customer_id").agg(
        F.expr("min(valid_from) AS customer_since")
    )
    like = None if like is None else with_prefix(like, prefix)
    join_key = f"{prefix}customer_id"
    return lookup_join(
        orders, with_prefix(first_dates, prefix), join_key, "left", like=like
    )


def has_customer_version_sql(prefix: str = "") -> str:
    """Return a SQL predicate on ``customer_since`` that tests for a matching customer version."""
    date_col = f"{prefix}order_date"
    return f"coalesce({prefix}customer_since <= {date_col} AND {date_col} < DATE '{OPEN_END}', false)"


def flag_missing_references(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the ``missing_*`` flags and staging metrics to orders that have ``customer_since``."""
    for name, dimension in (("product", products), ("store", stores)):
        known_ids = dimension.selectExpr(f"{name}_id", f"false AS missing_{name}")
        orders = lookup_join(orders, known_ids, f"{name}_id", "left")
    return orders.fillna(True, ["missing_product", "missing_store"]).withColumns(
        {
            "missing_customer": F.expr(f"NOT {has_customer_version_sql()}"),
            "staged_orders": F.lit(1),
            "staged_cents": revenue_cents(),
        }
    )


def build_staged_entries(
    versions: DataFrame, history: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the current version of each order with its revenue and missing-reference flags."""
    orders = with_customer_since(current_orders(versions), history, like=versions)
    return flag_missing_references(orders, products, stores)


def aggregate_by_flags(staged: DataFrame) -> DataFrame:
    """Eagerly aggregate staged entries to one row per flag combination (at most eight)."""
    totals = staged.groupBy(*REFERENCE_CHECKS).agg(
        F.expr("sum(staged_orders) AS staged_orders"),
        wide_sum(F.expr("staged_cents")).alias("staged_cents"),
    )
    return literal_frame(staged.sparkSession, totals.collect(), totals.schema)


def reconcile_with_fact_table(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Union staged entries with stored facts, aggregated per order in the table's own buckets."""
    fact_totals = facts.groupBy("order_id").agg(
        F.expr("count(*) AS facts"),
        wide_sum(F.expr("revenue_cents")).alias("fact_cents"),
    )
    return union_by_name(staged, fact_totals)


def with_fact_metrics(staged: DataFrame, cents_sql: str) -> DataFrame:
    """Add ``fact_cents`` from ``cents_sql``, and a ``facts`` count of 0 if it is null, else 1."""
    return staged.selectExpr(
        "*", f"{cents_sql} AS fact_cents", f"int({cents_sql} IS NOT NULL) AS facts"
    )


def reconcile_with_rebuild(staged: DataFrame) -> DataFrame:
    """Return entries that compare staged orders with the facts a rebuild would produce."""
    return with_fact_metrics(staged, "if(missing_customer, NULL, staged_cents)")


def compute_quality_metrics(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``by`` group with the six checks, ``fact_rows`` and ``revenue_cents``."""
    totals = entries.groupBy(*by).agg(
        *[
            F.expr(f"sum(if({name}, staged_orders, 0)) AS {name}")
            for name in REFERENCE_CHECKS
        ],
        F.expr("sum(coalesce(staged_orders, 0)) AS staged"),
        F.expr("sum(coalesce(facts, 0)) AS fact_rows"),
        F.expr("count_if(facts > 1) AS doubled"),
        wide_sum(F.expr("coalesce(staged_cents, 0)")).alias("staged_cents"),
        wide_sum(F.expr("coalesce(fact_cents, 0)")).alias("fact_cents"),
    )
    metrics = {
        **{name: name for name in REFERENCE_CHECKS},
        "fact_count": "abs(staged - fact_rows)",
        "revenue_reconciliation": "abs(staged_cents - fact_cents)",
        "duplicate_fact": "doubled",
        "fact_rows": "fact_rows",
        "revenue_cents": "fact_cents",
    }
    return totals.selectExpr(
        *by,
        *[f"bigint(coalesce({expr}, 0)) AS {name}" for name, expr in metrics.items()],
    )


def quality_report(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the six checks into ``check_name`` and ``failures`` rows for each ``by`` group."""
    return compute_quality_metrics(entries, by).unpivot(
        list(by), CHECKS, "check_name", "failures"
    )


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise ``QualityGateFailed`` if any check for a single batch or state is nonzero."""
    failures = dict(
        report.filter("failures != 0").select("check_name", "failures").collect()
    )
    if failures:
        raise QualityGateFailed(failures)


def check_delivery_quality(
    deliveries: DataFrame,
    order_feed: DataFrame,
    region_feed: DataFrame,
    history: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return the checks each delivery's valid rows would fail as an initial warehouse load."""
    join_keys = ["delivery_id", "customer_id"]
    orders = latest_rows(
        valid_sales(order_feed), ["delivery_id", "order_id"], ["updated_at", "line_no"]
    )
    changes = valid_changes(region_feed)
    first_changes = changes.groupBy(*join_keys).agg(
        F.expr("min(valid_from) AS changed_from")
    )
    orders = with_customer_since(orders, history, like=order_feed)
    orders = lookup_join(orders, first_changes, join_keys, "left", like=order_feed)
    orders = orders.withColumn(
        "customer_since", F.least("customer_since", "changed_from")
    )
    entries = reconcile_with_rebuild(flag_missing_references(orders, products, stores))
    return (
        quality_report(entries, by=["delivery_id"])
        .filter("failures != 0")
        .join(deliveries.select("delivery_id"), "delivery_id")
    )


def table_counts(
    versions: DataFrame,
    history: DataFrame,
    ledger: DataFrame,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return one row of ``TABLE_COUNTS``, or of all ``TOTALS`` if ``facts`` is given."""
    parts = [
        table.selectExpr(f"1L AS {name}")
        for name, table in zip(TABLE_COUNTS, (versions, history, ledger))
    ]
    if facts is not None:
        parts.append(facts.selectExpr("1L AS fact_rows", "revenue_cents"))
    combined = union_by_name(*parts)
    return combined.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns]
    )


def expectation_report(
    entries: DataFrame, counts: DataFrame, expected: Mapping[str, int]
) -> DataFrame:
    """Report the actual value and pass/fail result of each ``expected`` total and each check."""
    unknown = sorted(set(expected) - set(TOTALS))
    if unknown:
        raise ValueError(f"Unknown totals {unknown}; choose from {TOTALS}")
    expectations = {**expected, **dict.fromkeys(CHECKS, 0)}
    map_args = ", ".join(
        f"'{name}', {int(value)}L" for name, value in expectations.items()
    )
    actual = [
        df.unpivot([], df.columns, "check_name", "actual_value")
        for df in (compute_quality_metrics(entries), counts.select(*TABLE_COUNTS))
    ]
    return (
        union_by_name(*actual)
        .selectExpr("*", f"map({map_args})[check_name] AS expected_value")
        .filter("expected_value IS NOT NULL")
        .selectExpr("*", "actual_value = expected_value AS passed")
        .orderBy("check_name")
    )


def unresolved_references(staged: DataFrame) -> DataFrame:
    """Return one row per current order and missing reference, with the affected revenue."""
    return (
        staged.filter(" OR ".join(REFERENCE_CHECKS))
        .selectExpr(
            "order_id",
            """stack(3,
                'missing_customer', missing_customer, customer_id, customer_since IS NOT NULL,
                'missing_product', missing_product, product_id, false,
                'missing_store', missing_store, store_id, false
            ) AS (check_name, failed, missing_id, id_known)""",
            "staged_cents AS revenue_cents",
        )
        .filter("failed")
        .drop("failed")
    )


def find_ledger_mismatches(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the batches whose stored row count does not match the ledger."""
    stored_counts = versions.groupBy("batch_hash").agg(
        F.expr("count(*) AS stored_rows")
    )
    return (
        ledger.join(stored_counts, "batch_hash", "full")
        .fillna(0, ["stored_rows"])
        .filter("NOT (row_count <=> stored_rows)")
        .selectExpr(
            "batch_hash",
            "source_name",
            "row_count AS declared_rows",
            "stored_rows",
            """CASE WHEN row_count IS NULL THEN 'unregistered'
                    WHEN stored_rows = 0 THEN 'rows_lost'
                    ELSE 'count_mismatch' END AS problem""",
        )
    )
