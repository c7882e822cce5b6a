"""Detect conflicts among incoming rows and between incoming and stored rows.

Rows with the same order ID and update timestamp must have the same payload, or the correct one is
ambiguous. Values are compared after parsing, against both current and superseded versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import matching_condition_names, revenue_cents
from starloom.functions.parsing import parse_date, parse_timestamp
from starloom.operators.admission import find_rejected_claimants
from starloom.operators.skew import (
    lookup_join,
    aggregate_per_key,
    filter_to_batch_range,
)
from starloom.operators.windows import with_key_totals
from starloom.plans.uploads import ARRIVAL_ORDER, has_sales_header, sales_records
from starloom.plans.validation import parse_sales, valid_changes, valid_sales
from starloom.schemas import PAYLOAD_FIELDS, RAW_SALES, VERSION_KEY, VERSION_ORDER
from starloom.sources.scratch import materialize, materialize_unless_small


def stored_versions(versions: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return all stored rows whose ``order_id`` appears in ``order_ids``."""
    versions = filter_to_batch_range(
        versions.selectExpr(*RAW_SALES.names), order_ids, "order_id"
    )
    return lookup_join(versions, order_ids, "order_id", "left_semi")


def _parse_version_keys(feed: DataFrame) -> DataFrame:
    """Parse only ``updated_at``, giving a cheap proxy of the sales feed for hot key detection."""
    return feed.withColumn("updated_at", parse_timestamp(F.expr("updated_at")))


def in_batch_conflicts(feed: DataFrame) -> DataFrame:
    """Return versions that have more than one distinct payload within a delivery."""
    key = ["delivery_id", *VERSION_KEY]

    def count_payloads(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            F.count_distinct(*PAYLOAD_FIELDS).alias("payloads"),
            F.expr("count(*) AS row_count"),
            F.expr("min(line_no) AS first_line_no"),
        )

    payload_counts = aggregate_per_key(
        valid_sales(feed), key, count_payloads, like=_parse_version_keys(feed)
    )
    return payload_counts.filter("payloads > 1")


def find_conflicting_stored_rows(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored rows that conflict with a typed batch, which must have no internal conflicts."""
    incoming = batch.select(
        *VERSION_KEY, F.struct(*PAYLOAD_FIELDS).alias("offered")
    ).distinct()
    matched = lookup_join(versions, incoming, VERSION_KEY)
    return matched.filter(F.struct(*PAYLOAD_FIELDS) != F.col("offered"))


def _compare_with_stored(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return valid feed rows matching a stored version, with ``differing_columns`` and ``superseded``.

    A value differs from some stored value if and only if it differs from the min or the max. Each
    stored version is therefore aggregated to one row, which avoids a many-to-many join.
    """
    bounds = [
        F.expr(f"{agg}({n}) AS {agg}_{n}")
        for n in PAYLOAD_FIELDS
        for agg in ("min", "max")
    ]
    version_bounds = with_key_totals(
        stored,
        "order_id",
        {"newest": F.max("updated_at")},
        collapse=lambda df: df.groupBy(*VERSION_KEY).agg(*bounds),
    )
    incoming = valid_sales(feed)
    diff_conditions = {
        name: f"{name} != min_{name} OR {name} != max_{name}" for name in PAYLOAD_FIELDS
    }
    return lookup_join(
        incoming, version_bounds, VERSION_KEY, like=_parse_version_keys(feed)
    ).select(
        *incoming.columns,
        matching_condition_names(diff_conditions).alias("differing_columns"),
        F.expr("newest > updated_at AS superseded"),
    )


def cross_batch_conflicts(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Return feed rows that conflict with a stored version, along with the columns that differ."""
    return (
        _compare_with_stored(
            feed, materialize_unless_small(stored_versions(versions, feed), versions)
        )
        .filter("differing_columns != ''")
        .select(
            "delivery_id", "line_no", *VERSION_KEY, "differing_columns", "superseded"
        )
    )


def redelivery_effect(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize the affected orders after appending feed rows that duplicate stored versions."""
    stored = materialize_unless_small(stored_versions(versions, feed), versions)
    matched = _compare_with_stored(feed, stored)
    redelivered = matched.filter("differing_columns = ''").select(
        *VERSION_KEY, *PAYLOAD_FIELDS
    )
    version = F.struct(*VERSION_ORDER, revenue_cents().alias("revenue_cents"))
    return (
        stored.unionByName(redelivered, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.expr("count(batch_hash) AS raw_rows_before"),
            F.expr("count_if(batch_hash IS NULL) AS redelivered_rows"),
            F.expr("count(*) AS raw_rows_after"),
            F.max(version).alias("current"),
        )
        .filter("redelivered_rows > 0")
        .select("*", "current.updated_at", "current.revenue_cents")
        .drop("current")
    )


def duplicate_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(customer_id, valid_from)`` keys a delivery would duplicate, even if regions match."""
    history_key = ["customer_id", "valid_from"]
    parsed_feed = feed.withColumn("valid_from", parse_date(F.expr("valid_from")))
    incoming = (
        valid_changes(feed).groupBy("delivery_id", *history_key, "region").count()
    )
    stored = history.selectExpr(*history_key, "region AS stored_region")
    return (
        lookup_join(incoming, stored, history_key, "left", like=parsed_feed)
        .groupBy("delivery_id", *history_key)
        .agg(
            F.expr("sum(count) AS incoming_rows"),
            F.expr("bigint(bool_or(stored_region IS NOT NULL)) AS stored_rows"),
            F.expr("count_if(NOT (region <=> stored_region)) AS regions"),
        )
        .filter("incoming_rows + stored_rows > 1")
        .withColumn("regions", F.expr("regions + stored_rows"))
    )


def admit_uploads(uploads: DataFrame) -> DataFrame:
    """Admit or reject a backlog of uploads as if each were checked against those admitted before it.

    Invalid or internally conflicting uploads are omitted. For a rejected upload, ``blocked_by``
    identifies the earliest admitted upload it conflicts with.
    """
    payload = F.to_json(F.struct(*PAYLOAD_FIELDS))
    versions = materialize(
        parse_sales(sales_records(uploads, *ARRIVAL_ORDER))
        .groupBy(
            *ARRIVAL_ORDER, F.expr("concat(string(updated_at), '|', order_id) AS slot")
        )
        .agg(
            F.min(payload).alias("value"),
            (F.bool_and("is_valid") & (F.min(payload) == F.max(payload))).alias(
                "sound"
            ),
        )
    )
    invalid_uploads = versions.filter("NOT sound").select("upload_id").distinct()
    claims = lookup_join(versions, invalid_uploads, "upload_id", "left_anti")
    rejected_uploads = find_rejected_claimants(
        claims, claimant="upload_id", turn=ARRIVAL_ORDER
    )
    return (
        uploads.filter(has_sales_header())
        .select("upload_id")
        .join(invalid_uploads, "upload_id", "left_anti")
        .join(rejected_uploads, "upload_id", "left")
        .selectExpr("upload_id", "blocked_by IS NULL AS admitted", "blocked_by")
    )
