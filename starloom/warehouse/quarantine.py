"""Feed loading with row-level validation: quarantine bad records and load the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.digests import rows_digest
from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join, filter_to_batch_keys
from starloom.operators.windows import with_key_totals
from starloom.plans import quality, star
from starloom.plans.validation import (
    first_failed_rule,
    validate_sales,
    select_typed_sales,
)
from starloom.schemas import FEED_POSITION, PAYLOAD_FIELDS, SALES_FIELDS, VERSION_KEY
from starloom.session import run_concurrently
from starloom.sources.published import Draft, Snapshot
from starloom.sources.scratch import Scratch, unit_of_work
from starloom.sources.sizes import is_small
from starloom.warehouse.layers import (
    DISPOSITIONS,
    FACTS,
    HISTORY,
    LEDGER,
    PRODUCTS,
    QUARANTINE,
    RAW_SALES,
    STORES,
    Warehouse,
)
from starloom.warehouse.loader import register_batch

_QUARANTINE_CONDITION = "disposition IN ('invalid', 'conflict', 'unknown_reference')"


def load_with_quarantine(
    warehouse: Warehouse, feed: DataFrame, source_name: str
) -> DataFrame:
    """Load an unparsed sales feed as one batch and return the ``disposition`` of each row.

    Rows marked ``invalid``, ``conflict`` or ``unknown_reference`` are quarantined with their
    original text. The rest are appended to the raw layer and counted in the ledger, and those not
    marked ``repeat`` or ``stale`` are ``applied`` to the fact table. The load is idempotent:
    replaying a feed changes nothing and returns the original dispositions.
    """
    digest = F.sha2(rows_digest([*FEED_POSITION.names, *SALES_FIELDS]), 256)
    (batch_hash,) = feed.agg(digest).first()
    batch_filter = F.col("batch_hash") == batch_hash
    if warehouse.read(LEDGER).filter(batch_filter).isEmpty():
        with unit_of_work() as scratch, warehouse.draft() as draft:
            classified_df = scratch.keep(_with_disposition(feed, draft, scratch))
            accepted_df = classified_df.filter(f"NOT {_QUARANTINE_CONDITION}")
            run_concurrently(
                warehouse.spark,
                lambda: _write_by_disposition(
                    draft, classified_df.withColumn("batch_hash", F.lit(batch_hash))
                ),
                lambda: register_batch(
                    draft, batch_hash, source_name, accepted_df.count()
                ),
            )
    return warehouse.read(DISPOSITIONS).filter(batch_filter).drop("batch_hash")


def _write_by_disposition(draft: Draft, df: DataFrame) -> None:
    reason = F.when(F.col("is_valid"), F.col("disposition")).otherwise(
        first_failed_rule()
    )
    typed_df = select_typed_sales(df)

    def upsert_facts() -> None:
        applied_df = typed_df.filter("disposition = 'applied'")
        history = filter_to_batch_keys(draft.read(HISTORY), applied_df, "customer_id")
        draft.upsert(
            FACTS,
            star.select_fact_columns(star.join_customer_version(applied_df, history)),
        )

    run_concurrently(
        draft.spark,
        upsert_facts,
        lambda: draft.append(
            RAW_SALES, typed_df.filter(f"NOT {_QUARANTINE_CONDITION}")
        ),
        lambda: draft.append(
            QUARANTINE, df.filter(_QUARANTINE_CONDITION).withColumn("reason", reason)
        ),
        lambda: draft.append(DISPOSITIONS, df),
    )


def _with_disposition(
    feed: DataFrame, snapshot: Snapshot, scratch: Scratch
) -> DataFrame:
    validated_df = validate_sales(feed)
    if not is_small(feed):
        validated_df = scratch.keep(validated_df)
    valid_df = validated_df.filter("is_valid")
    join_keys = ["order_id", "parsed_updated_at"]
    flags_df = _validate_versions(
        select_typed_sales(valid_df), snapshot
    ).withColumnRenamed("updated_at", join_keys[1])
    disposition_sql = """
        CASE WHEN conflicted THEN 'conflict'
             WHEN unresolved THEN 'unknown_reference'
             WHEN is_stored OR first_place != struct(delivery_id, line_no) THEN 'repeat'
             WHEN newest > parsed_updated_at THEN 'stale'
             ELSE 'applied' END"""
    return (
        lookup_join(valid_df, flags_df, join_keys)
        .selectExpr(*validated_df.columns, f"{disposition_sql} AS disposition")
        .union(validated_df.filter("NOT is_valid").selectExpr("*", "'invalid'"))
    )


def _validate_versions(incoming_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return one row per incoming order version with the fields needed to assign dispositions."""
    stored_df = filter_to_batch_keys(snapshot.read(RAW_SALES), incoming_df, "order_id")
    enriched_df = quality.with_customer_since(incoming_df, snapshot.read(HISTORY))
    flagged_df = quality.flag_missing_references(
        enriched_df, snapshot.read(PRODUCTS), snapshot.read(STORES)
    )
    payload_sql = f"struct({', '.join(PAYLOAD_FIELDS)}) AS payload"
    combined_df = union_by_name(
        flagged_df.selectExpr(
            *VERSION_KEY,
            payload_sql,
            "struct(delivery_id, line_no) AS place",
            f"{' OR '.join(quality.REFERENCE_CHECKS)} AS unresolved",
        ),
        stored_df.selectExpr(*VERSION_KEY, payload_sql),
    )
    aggregations = [
        F.expr("min(payload) != max(payload) AS conflicted"),
        F.expr("bool_or(unresolved) AS unresolved"),
        F.expr("bool_or(place IS NULL) AS is_stored"),
        F.expr("min(place) AS first_place"),
    ]
    accepted_updated_at = F.expr(
        "if(is_stored OR NOT (conflicted OR unresolved), updated_at, NULL)"
    )
    return with_key_totals(
        combined_df,
        "order_id",
        {"newest": F.max(accepted_updated_at)},
        collapse=lambda df: df.groupBy(*VERSION_KEY).agg(*aggregations),
        like=union_by_name(incoming_df, snapshot.read(RAW_SALES)),
    ).filter("first_place IS NOT NULL")
