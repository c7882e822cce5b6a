"""Find the model rows affected by an incremental load of order versions and customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.digests import surrogate_key
from starloom.functions.measures import OPEN_END, revenue_cents
from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join
from starloom.operators.windows import lead, with_window_measures
from starloom.plans.conflicts import stored_versions
from starloom.plans.star import select_fact_columns, join_customer_version
from starloom.schemas import CHANGE_FIELDS, PAYLOAD_FIELDS, VERSION_ORDER
from starloom.sources.scratch import Scratch, default_result_scratch
from starloom.sources.sizes import fits_broadcast, is_small


def affected_versions(
    stored: DataFrame,
    new_versions: DataFrame,
    new_history: DataFrame,
    scratch: Scratch = default_result_scratch,
) -> DataFrame:
    """Return stored versions of orders that are in the increment or belong to a changed customer.

    Order IDs are selected before their versions, since a correction may change the customer.
    """
    customer_orders = stored.selectExpr("customer_id", "order_id")
    changed_customer_orders = lookup_join(
        customer_orders, new_history, "customer_id", "left_semi"
    )
    order_ids = new_versions.selectExpr("order_id").union(
        changed_customer_orders.selectExpr("order_id")
    )
    if not is_small(stored) and not fits_broadcast(order_ids, stored):
        # Materialize to get the actual size, so a small increment never shuffles the raw layer.
        order_ids = scratch.keep(order_ids.distinct())
    return stored_versions(stored, order_ids)


def affected_facts(
    stored: DataFrame,
    history: DataFrame,
    new_versions: DataFrame,
    new_history: DataFrame,
) -> DataFrame:
    """Return facts for the affected orders, with a ``cause`` of ``order``, ``customer`` or ``both``.

    ``history`` must include ``new_history``. Orders with no matching customer version have a null
    ``customer_key``.
    """
    versions = stored.unionByName(new_versions)
    affected_stored = affected_versions(stored, new_versions, new_history)
    orders = (
        union_by_name(affected_stored, new_versions.selectExpr("*", "true AS is_new"))
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *PAYLOAD_FIELDS)).alias("now"),
            F.bool_or("is_new").alias("is_new"),
        )
        .select(
            "order_id", "now.*", "is_new", revenue_cents("now.").alias("revenue_cents")
        )
    )
    changed_customers = new_history.selectExpr(
        "customer_id", "true AS customer_changed"
    ).distinct()
    cause_sql = """
        CASE WHEN is_new AND customer_changed THEN 'both'
             WHEN is_new THEN 'order'
             WHEN customer_changed THEN 'customer' END"""
    affected_orders = (
        lookup_join(orders, changed_customers, "customer_id", "left", like=versions)
        .withColumn("cause", F.expr(cause_sql))
        .filter("cause IS NOT NULL")
    )
    return select_fact_columns(
        join_customer_version(affected_orders, history, "left", like=versions), "cause"
    )


def dimension_changes(dimension: DataFrame, new_history: DataFrame) -> DataFrame:
    """Return the SCD Type 2 rows that new customer records insert or give an earlier end date.

    Only changed customers are shuffled. A duplicate ``(customer_id, valid_from)`` fails the job.
    """
    stored = dimension.selectExpr(*CHANGE_FIELDS, "valid_to AS old_valid_to")
    incoming = new_history.selectExpr(*CHANGE_FIELDS, "date(NULL) AS old_valid_to")
    merged = lookup_join(stored, incoming, "customer_id", "left_semi").union(incoming)
    measures = {"next_from": lead("valid_from")}
    duplicate_error_sql = (
        "concat('Two history records for ', customer_id, ' on ', string(valid_from))"
    )
    return (
        with_window_measures(
            merged, "customer_id", ["valid_from"], measures, like=stored.union(incoming)
        )
        .withColumn("customer_key", surrogate_key("customer_id", "valid_from"))
        .selectExpr(
            "customer_key",
            *CHANGE_FIELDS,
            f"""if(next_from = valid_from, raise_error({duplicate_error_sql}),
                   coalesce(next_from, DATE '{OPEN_END}')) AS valid_to""",
            "old_valid_to",
            "if(old_valid_to IS NULL, 'inserted', 'shortened') AS action",
        )
        .filter("NOT (valid_to <=> old_valid_to)")
    )
