"""Measure the impact of late-arriving data by comparing a cutoff snapshot with the current one.

Both snapshots come from one shuffle of the raw layer, as ``old_*`` and ``new_*`` columns with one
row per order. ``merge.join_snapshots`` produces the same layout from two stored fact tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import (
    loaded_before,
    matching_condition_names,
    revenue_cents,
    wide_sum,
)
from starloom.operators.intervals import as_of_join
from starloom.operators.merge import with_prefix
from starloom.operators.skew import lookup_join
from starloom.plans.quality import (
    flag_missing_references,
    has_customer_version_sql,
    with_customer_since,
    with_fact_metrics,
)
from starloom.plans.star import current_orders, join_customer_version
from starloom.schemas import PAYLOAD_FIELDS, VERSION_ORDER
from starloom.sources.scratch import materialize_unless_small

# Columns required to attribute an order's revenue to a region.
REVENUE_FIELDS = ["order_date", "customer_id", "quantity", "unit_price_cents"]


def compare_order_snapshots(
    versions: DataFrame, cutoff: date, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Return each order's current version and its latest version loaded before ``cutoff``, if any."""
    version = F.struct(*VERSION_ORDER, *fields)
    return (
        versions.select(
            "order_id", *VERSION_ORDER, *fields, loaded_before(cutoff).alias("early")
        )
        .groupBy("order_id")
        .agg(
            F.max(F.when(F.col("early"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .selectExpr(
            "order_id",
            *[f"old.{name} AS old_{name}" for name in ["updated_at", *fields]],
            *[f"new.{name} AS new_{name}" for name in ["updated_at", *fields]],
        )
        .withColumns(
            {
                f"{prefix}revenue_cents": revenue_cents(prefix)
                for prefix in ("old_", "new_")
            }
        )
    )


def compare_fact_snapshots(
    versions: DataFrame,
    history: DataFrame,
    cutoff: date,
    fields: Sequence[str] = PAYLOAD_FIELDS,
) -> DataFrame:
    """Return each order's fact and region in both snapshots; ``*_present`` flags existing facts."""
    snapshots = compare_order_snapshots(versions, cutoff, fields)
    for prefix, known_history in (
        ("old_", history.filter(loaded_before(cutoff))),
        ("new_", history),
    ):
        snapshots = join_customer_version(
            snapshots, known_history, "left", like=versions, prefix=prefix
        ).selectExpr(
            "*",
            f"{prefix}order_date AS {prefix}date_key",
            f"{prefix}valid_from IS NOT NULL AS {prefix}present",
        )
    return snapshots


def _with_published_cents(
    snapshots: DataFrame, history: DataFrame, cutoff: date, versions: DataFrame
) -> DataFrame:
    """Add ``published_cents``, the revenue of the order's fact before ``cutoff`` if it had one."""
    known_history = history.filter(loaded_before(cutoff))
    return with_customer_since(
        snapshots, known_history, like=versions, prefix="old_"
    ).selectExpr(
        "*",
        f"if({has_customer_version_sql('old_')}, old_revenue_cents, NULL) AS published_cents",
    )


def entries_after_upsert(
    versions: DataFrame,
    history: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Build input for the six quality checks after upserting current facts into those at ``cutoff``.

    An upsert never deletes, so an order that no longer matches a customer version keeps its old fact.
    """
    snapshots = _with_published_cents(
        compare_order_snapshots(versions, cutoff), history, cutoff, versions
    )
    orders = snapshots.selectExpr(
        "order_id",
        "published_cents",
        *[f"new_{name} AS {name}" for name in PAYLOAD_FIELDS],
    )
    orders = with_customer_since(orders, history, like=versions)
    staged = flag_missing_references(orders, products, stores)
    return with_fact_metrics(
        staged, "if(missing_customer, published_cents, staged_cents)"
    )


def find_corrections(versions: DataFrame, cutoff: date) -> DataFrame:
    """Return orders that were loaded before ``cutoff`` and have since been corrected."""
    changed_columns = matching_condition_names(
        {name: f"old_{name} != new_{name}" for name in PAYLOAD_FIELDS}
    )
    return (
        compare_order_snapshots(versions, cutoff)
        .filter("new_updated_at > old_updated_at")
        .select(
            "order_id",
            "old_updated_at",
            "new_updated_at",
            "old_quantity",
            "new_quantity",
            changed_columns.alias("changed_columns"),
            F.expr("new_revenue_cents - old_revenue_cents AS revenue_delta_cents"),
        )
    )


def find_restatements(
    versions: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Return facts as of ``cutoff`` whose customer version changes due to records loaded since."""
    before_cutoff = loaded_before(cutoff)
    orders = current_orders(versions.filter(before_cutoff))
    changed_history = lookup_join(
        history, history.filter(~before_cutoff), "customer_id", "left_semi"
    )
    changed_history = materialize_unless_small(changed_history, history)
    restated = join_customer_version(orders, changed_history, like=versions).selectExpr(
        "*", *[f"{name} AS old_{name}" for name in REVENUE_FIELDS]
    )
    return (
        join_customer_version(
            restated,
            changed_history.filter(before_cutoff),
            like=versions,
            prefix="old_",
        )
        .filter("old_valid_from != valid_from")
        .selectExpr(
            "order_id",
            "order_date",
            "old_customer_key",
            "customer_key AS new_customer_key",
            "old_region",
            "region AS new_region",
            "revenue_cents",
        )
    )


def find_late_arrivals(
    versions: DataFrame, history: DataFrame, grace_days: int
) -> DataFrame:
    """Return facts first loaded more than ``grace_days`` after their order date.

    Includes the customer's region on both the order date and the arrival date.
    """
    late_orders = (
        versions.groupBy("order_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *REVENUE_FIELDS)).alias("current"),
            F.expr("date(min(loaded_at)) AS arrival_day"),
        )
        .select("order_id", "arrival_day", "current.*")
        .withColumn("days_late", F.datediff("arrival_day", "order_date"))
        .filter(F.col("days_late") > grace_days)
    )
    facts = join_customer_version(late_orders, history, like=versions)
    arrival_history = with_prefix(history, "arrival_", keep=["customer_id"])
    arrivals = versions.withColumn("arrival_day", F.expr("date(loaded_at)"))
    return as_of_join(
        facts,
        arrival_history,
        "customer_id",
        "arrival_day",
        "arrival_valid_from",
        "left",
        like=arrivals,
    ).select(
        "order_id",
        "order_date",
        "days_late",
        "region",
        F.expr("arrival_region AS region_on_arrival"),
        F.expr("arrival_region != region AS moved"),
        "revenue_cents",
    )


def revenue_bridge(snapshots: DataFrame) -> DataFrame:
    """Break down the change from opening to closing revenue for each region."""
    region_changed = "old_region != new_region"
    # Output column -> (snapshot whose region it is attributed to, condition, amount).
    components = {
        "opening_cents": ("old", "true", "old_cents"),
        "added_cents": ("new", "old_region IS NULL", "new_cents"),
        "dropped_cents": ("old", "new_region IS NULL", "old_cents"),
        "corrected_cents": ("new", "old_region IS NOT NULL", "new_cents - old_cents"),
        "moved_in_cents": ("new", region_changed, "old_cents"),
        "moved_out_cents": ("old", region_changed, "old_cents"),
        "closing_cents": ("new", "true", "new_cents"),
    }
    flows = snapshots.groupBy("old_region", "new_region").agg(
        wide_sum(F.col("old_revenue_cents")).alias("old_cents"),
        wide_sum(F.col("new_revenue_cents")).alias("new_cents"),
    )
    return (
        flows.selectExpr(
            "*", "stack(2, 'old', old_region, 'new', new_region) AS (side, region)"
        )
        .filter("region IS NOT NULL")
        .groupBy("region")
        .agg(
            *[
                F.expr(
                    f"bigint(sum(if(side = '{side}' AND {condition}, {amount}, 0))) AS {name}"
                )
                for name, (side, condition, amount) in components.items()
            ]
        )
    )


def daily_reconciliation(
    versions: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Reconcile staging against the facts published at ``cutoff``, by order date.

    Offsetting errors cancel in the net gap. The gross gap sums the absolute per-order differences.
    """
    snapshots = compare_order_snapshots(versions, cutoff, REVENUE_FIELDS)
    same_date = "old_order_date = new_order_date"
    staged = "coalesce(staged, 0)"
    published = "coalesce(published, 0)"
    return (
        _with_published_cents(snapshots, history, cutoff, versions)
        .selectExpr(f"""stack(2,
                new_order_date, new_revenue_cents, if({same_date}, published_cents, NULL),
                old_order_date, bigint(NULL), if({same_date}, NULL, published_cents)
            ) AS (order_date, staged, published)""")
        .filter("staged IS NOT NULL OR published IS NOT NULL")
        .groupBy("order_date")
        .agg(
            F.expr("count(staged) AS staging_orders"),
            F.expr("count(published) AS fact_orders"),
            F.expr(f"sum({staged}) AS staging_cents"),
            F.expr(f"sum({published}) AS fact_cents"),
            F.expr(f"abs(sum({staged}) - sum({published})) AS net_gap_cents"),
            F.expr(f"sum(abs({staged} - {published})) AS gross_gap_cents"),
        )
    )
