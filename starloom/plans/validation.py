"""Parse and validate raw string columns of sales and customer change records.

Values are not trimmed, and malformed values never fail the job. Extra columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import (
    is_integer,
    is_zoned_timestamp,
    parse_date,
    parse_integer,
    parse_timestamp,
)
from starloom.schemas import SALES_FIELDS

# Inclusive (min, max) bounds for the numeric sales fields.
LIMITS = {"quantity": (1, 1_000_000), "unit_price_cents": (0, 1_000_000_000)}

_PARSERS = {
    "order_date": parse_date,
    "quantity": parse_integer,
    "unit_price_cents": parse_integer,
    "updated_at": parse_timestamp,
}


def _field_is_valid_sql(name: str) -> str:
    """Return a SQL predicate that validates one field, using its parsed column if it has one."""
    if name in LIMITS:
        return f"coalesce(parsed_{name} BETWEEN {LIMITS[name][0]} AND {LIMITS[name][1]}, false)"
    return (
        f"parsed_{name} IS NOT NULL"
        if name in _PARSERS
        else f"coalesce({name}, '') != ''"
    )


def validate_sales(raw_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and a ``parsed_<field>`` column per typed field, keeping the raw columns."""
    parsed_cols = [
        parse(F.expr(name)).alias(f"parsed_{name}") for name, parse in _PARSERS.items()
    ]
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return raw_df.select("*", F.inline(F.array(F.struct(*parsed_cols)))).selectExpr(
        "*", f"{' AND '.join(map(_field_is_valid_sql, SALES_FIELDS))} AS is_valid"
    )


def select_typed_sales(validated_df: DataFrame) -> DataFrame:
    """Replace the raw columns in the output of ``validate_sales`` with their parsed values."""
    return validated_df.selectExpr(
        *[
            f"parsed_{name} AS {name}" if name in _PARSERS else name
            for name in validated_df.columns
            if not name.startswith("parsed_")
        ]
    )


def parse_sales(raw_df: DataFrame) -> DataFrame:
    """Return all sales rows with typed columns and an ``is_valid`` flag."""
    return select_typed_sales(validate_sales(raw_df))


def valid_sales(raw_df: DataFrame) -> DataFrame:
    """Return the valid sales rows with typed columns."""
    return parse_sales(raw_df).filter("is_valid").drop("is_valid")


def first_failed_rule() -> Column:
    """Return the name of the first failed rule for an invalid row from ``validate_sales``."""
    has_missing_field = F.expr(
        " OR ".join(f"coalesce({name}, '') = ''" for name in SALES_FIELDS)
    )
    has_integer_amounts = is_integer(F.col("quantity")) & is_integer(
        F.col("unit_price_cents")
    )
    return (
        F.when(has_missing_field, "missing_field")
        .when(F.isnull("parsed_order_date"), "bad_date")
        .when(is_zoned_timestamp(F.col("updated_at")), "zoned_timestamp")
        .when(F.isnull("parsed_updated_at"), "bad_timestamp")
        .when(~has_integer_amounts, "bad_integer")
        .otherwise("out_of_range")
    )


def parse_sales_with_reason(raw_df: DataFrame) -> DataFrame:
    """Parse rows like ``parse_sales``, adding a failure ``reason`` for each invalid row."""
    reason = F.when(~F.col("is_valid"), first_failed_rule())
    return select_typed_sales(validate_sales(raw_df).withColumn("reason", reason))


def invalid_sales(raw_df: DataFrame) -> DataFrame:
    """Return the invalid sales rows with their raw values and failure ``reason``."""
    invalid_df = validate_sales(raw_df).filter("NOT is_valid")
    return invalid_df.select(*raw_df.columns, first_failed_rule().alias("reason"))


def validate_changes(raw_df: DataFrame) -> DataFrame:
    """Add ``parsed_valid_from``, ``verdict`` and ``is_valid``, keeping the raw columns."""
    verdict_sql = """
        CASE WHEN coalesce(customer_id, '') = '' OR coalesce(region, '') = '' THEN 'empty_attribute'
             WHEN parsed_valid_from IS NULL THEN 'bad_date'
             ELSE 'ok' END"""
    return raw_df.withColumn(
        "parsed_valid_from", parse_date(F.col("valid_from"))
    ).selectExpr("*", f"{verdict_sql} AS verdict", f"{verdict_sql} = 'ok' AS is_valid")


def parse_changes(raw_df: DataFrame) -> DataFrame:
    """Parse all changes, adding ``verdict`` and ``is_valid``. Invalid rows get a null date."""
    valid_from = F.expr("if(is_valid, parsed_valid_from, NULL)")
    return (
        validate_changes(raw_df)
        .withColumn("valid_from", valid_from)
        .drop("parsed_valid_from")
    )


def valid_changes(raw_df: DataFrame) -> DataFrame:
    """Return the valid customer changes with typed columns."""
    return parse_changes(raw_df).filter("is_valid").drop("verdict", "is_valid")


def profile_columns(raw_df: DataFrame, batch_col: str) -> DataFrame:
    """Count missing, malformed and out-of-range values per ``batch_col`` and sales field.

    Identical values are pre-aggregated, so each distinct value is shuffled and parsed only once.
    """
    value_counts = (
        raw_df.unpivot(batch_col, SALES_FIELDS, "column_name", "value")
        .groupBy(batch_col, "column_name", "value")
        .count()
    )
    value = F.col("value")
    field = F.col("column_name")
    error_type = F.when(F.expr("coalesce(value, '') = ''"), "missing")
    error_type = error_type.when(field.isin(*LIMITS) & ~is_integer(value), "malformed")
    for name, parse in _PARSERS.items():
        if name in LIMITS:
            in_range = parse(value).between(*LIMITS[name]).eqNullSafe(True)
            error_type = error_type.when((field == name) & ~in_range, "out_of_range")
        else:
            error_type = error_type.when(
                (field == name) & parse(value).isNull(), "malformed"
            )
    return (
        value_counts.withColumn("fault", error_type)
        .groupBy(batch_col, "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            *[
                F.expr(f"sum(if(fault = '{kind}', count, 0)) AS {kind}")
                for kind in ("missing", "malformed", "out_of_range")
            ],
            F.expr("count_if(value != '') AS distinct_values"),
            F.expr("coalesce(max(length(value)), 0) AS max_length"),
        )
    )
