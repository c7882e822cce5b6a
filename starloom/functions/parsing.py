"""Strict parsing of strings into dates, timestamps and integers.

Spark's casts are lenient: they accept ``2031`` and ``2031-3-4 junk`` as dates and silently drop a
timestamp's time zone. These parsers validate the format first and return null for invalid
input. They never raise and do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO 8601 formats. Anchored with ``\z`` because ``$`` allows a trailing newline.
_DATE_PART = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|[0-9]{4})"
_TIME_PART = (
    r"(?:[01][0-9]|2[0-3])(?:(:?)[0-5][0-9]\1[0-5][0-9](?:\.[0-9]+)?|:[0-5][0-9])"
)
_DATE = rf"\A{_DATE_PART}\z"
_TIMESTAMP = rf"\A{_DATE_PART}(?:[T ]{_TIME_PART})?\z"
_ZONED_TIMESTAMP = (
    rf"\A{_DATE_PART}[T ]{_TIME_PART}(?=(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)\z)"
)
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"

# (pattern, replacement) pairs that add the separators Spark's casts require to compact formats.
_COMPACT_DATE = (r"\A([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")
_COMPACT_TIME = (r"\A(.{11}[0-9]{2})([0-9]{2})([0-9]{2})", "$1:$2:$3")


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` or ``YYYYMMDD`` date in the years 1 to 9999."""
    normalized = F.when(text.contains("-"), text).otherwise(
        F.regexp_replace(text, *_COMPACT_DATE)
    )
    return F.when(text.rlike(_DATE), normalized.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and no time zone, truncating to microseconds."""
    expanded = F.regexp_replace(F.regexp_replace(text, *_COMPACT_DATE), *_COMPACT_TIME)
    normalized = F.when(text.contains("-") & text.contains(":"), text).otherwise(
        expanded
    )
    return F.when(text.rlike(_TIMESTAMP), normalized.try_cast("timestamp_ntz"))


def is_zoned_timestamp(text: Column) -> Column:
    """Check whether the text is an otherwise valid timestamp with a ``Z`` or offset suffix."""
    return parse_timestamp(F.regexp_extract(text, _ZONED_TIMESTAMP, 0)).isNotNull()


def is_integer(text: Column) -> Column:
    """Check for an integer of any length, with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def parse_integer(text: Column) -> Column:
    """Parse an integer, returning null if it is malformed or overflows 32 bits."""
    return F.when(is_integer(text), text.try_cast("int"))
