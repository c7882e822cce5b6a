"""Batch validation errors, reported by file, line, failed rule and record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import union_by_name
from starloom.operators.windows import with_key_totals
from starloom.plans.uploads import (
    change_records,
    first_chunks,
    has_sales_header,
    sales_records,
)
from starloom.plans.validation import (
    first_failed_rule,
    validate_changes,
    validate_sales,
    select_typed_sales,
)
from starloom.schemas import (
    CHANGE_FIELDS,
    LONG,
    PAYLOAD_FIELDS,
    SALES_FIELDS,
    TEXT,
    VERSION_KEY,
    schema,
)
from starloom.sources.scratch import Scratch

ERROR_SCHEMA = schema(
    upload_id=LONG,
    source_name=TEXT,
    file_kind=TEXT,
    line_no=LONG,
    reason=TEXT,
    other_line_no=LONG,
    record_text=TEXT,
)
_LOCATION_COLUMNS = ["upload_id", "path", "line_no"]


def find_record_errors(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per invalid header or record in upload chunks, with its first failed rule.

    The header is line 1, and a multiline record counts as one line. Records under an invalid sales
    header are not validated. A record that conflicts with an earlier one in the same upload is a
    ``batch_conflict``, and ``other_line_no`` points to the first record it conflicts with.
    """
    bad_headers = first_chunks(chunks).filter(~has_sales_header())
    bad_headers = bad_headers.selectExpr(
        "upload_id", "path", "1L AS line_no", "'bad_header' AS reason"
    )
    rule = F.replace(first_failed_rule(), F.lit("zoned_"), F.lit("bad_"))
    validated = validate_sales(sales_records(chunks, *_LOCATION_COLUMNS)).withColumns(
        {
            "reason": F.when(~F.col("is_valid"), rule),
            "record_text": _concat_fields(SALES_FIELDS),
        }
    )
    sales = scratch.keep(select_typed_sales(validated))
    conflicts = _find_conflicts(sales.filter("is_valid"))
    sales_errors = union_by_name(bad_headers, sales.filter("NOT is_valid"), conflicts)
    change_errors = (
        validate_changes(change_records(chunks, *_LOCATION_COLUMNS))
        .filter("NOT is_valid")
        .withColumn("record_text", _concat_fields(CHANGE_FIELDS))
        .selectExpr(*_LOCATION_COLUMNS, "verdict AS reason", "record_text")
    )
    errors = union_by_name(
        sales_errors.withColumn("file_kind", F.lit("sales")),
        change_errors.withColumn("file_kind", F.lit("changes")),
    )
    return errors.withColumnRenamed("path", "source_name").select(ERROR_SCHEMA.names)


def find_feed_errors(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one example error per ``delivery_id`` and ``fault`` from parsed, line-numbered feeds.

    Each example has a ``line_no``, a ``reason`` and a ``subject`` (the order or customer ID).
    """
    conflicts = (
        sales.filter("is_valid")
        .groupBy("delivery_id", *SALES_FIELDS)
        .agg(F.expr("min(line_no) AS line_no"))
        .groupBy("delivery_id", *VERSION_KEY)
        .agg(F.expr("count(*) AS payloads"), F.expr("max(line_no) AS line_no"))
        .filter("payloads > 1")
    )
    error_sources = {
        "invalid_sales": (sales.filter("NOT is_valid"), "reason", "order_id"),
        "batch_conflict": (conflicts, "'batch_conflict'", "order_id"),
        "invalid_changes": (changes.filter("NOT is_valid"), "verdict", "customer_id"),
    }
    examples = [
        df.selectExpr(
            "delivery_id",
            f"'{error_type}' AS fault",
            f"struct(line_no, {reason_sql} AS reason, {id_col} AS subject) AS example",
        )
        for error_type, (df, reason_sql, id_col) in error_sources.items()
    ]
    grouped = union_by_name(*examples).groupBy("delivery_id", "fault")
    return grouped.agg(F.min("example").alias("least")).select(
        "delivery_id", "fault", "least.*"
    )


def _concat_fields(fields: list[str]) -> Column:
    return F.array_join(F.array(*fields), "|", "")


def _find_conflicts(valid_sales: DataFrame) -> DataFrame:
    """Pair each conflicting record with the first record of its version whose payload differs."""
    records = valid_sales.withColumns(
        {"place": F.struct("path", "line_no"), "says": F.struct(*PAYLOAD_FIELDS)}
    )
    key_cols = ["upload_id", *VERSION_KEY]
    first_record = F.min(F.struct("place", "says"))
    payload_aggs = {
        "first": first_record,
        "least": F.min("says"),
        "greatest": F.max("says"),
    }
    conflicting = with_key_totals(records, key_cols, payload_aggs).filter(
        "least != greatest"
    )
    first_conflict_agg = {
        "dissent": F.min(F.expr("if(says != first.says, place, NULL)"))
    }
    return (
        with_key_totals(conflicting, key_cols, first_conflict_agg, like=valid_sales)
        .filter("place >= dissent")
        .selectExpr(
            *_LOCATION_COLUMNS,
            "'batch_conflict' AS reason",
            "if(says != first.says, first.place, dissent).line_no AS other_line_no",
            "record_text",
        )
    )
