"""Money, calendar and comparison expressions shared by the sales model."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive end date for the latest version of a dimension member.
OPEN_END = date(9999, 12, 31)


def revenue_cents(prefix: str = "") -> Column:
    """Multiply quantity by unit price, casting first because the product can exceed 32 bits."""
    return F.expr(f"cast({prefix}quantity AS bigint) * {prefix}unit_price_cents")


def wide_sum(cents: Column) -> Column:
    """Sum as an exact decimal to avoid overflow, for totals reported only as a difference."""
    return F.sum(cents.cast("decimal(28)"))


def loaded_before(cutoff_date: date) -> Column:
    """Check whether a row was loaded before the start of ``cutoff_date``."""
    return F.expr(f"loaded_at < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'")


def descending_timestamp_key(timestamp: str) -> Column:
    """Return a sort key that reverses ``timestamp`` order, for mixed-direction sorts."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' - {timestamp}")


def utc_now() -> Column:
    """Return the current UTC time as TIMESTAMP_NTZ, regardless of the session time zone."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the true SQL conditions, or an empty string if none."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {name_exprs})")
