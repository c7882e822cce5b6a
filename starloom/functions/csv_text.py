"""Expressions for parsing CSV files whose full contents are stored in a string column.

Spark's CSV source applies one header to all the files it reads. These expressions work per row,
so each of millions of small files is parsed with its own header. Lines end in LF or CRLF, quoted
fields may contain commas, newlines and doubled quotes, and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    quoted = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    plain = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(quoted, unquote)).otherwise(plain)


def header_line(text: Column) -> Column:
    """Return the first record without its line terminator, or null if it is empty or missing."""
    return F.regexp_substr(text, F.lit(rf"\A{_RECORD}"))


def data_records(text: Column) -> Column:
    """Return the raw records after the header, skipping empty lines."""
    body = F.regexp_replace(text, rf"\A{_RECORD}", "")
    quoted = F.regexp_extract_all(body, F.lit(rf"\n({_RECORD})"))
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    plain = F.slice(lines, 2, F.octet_length(text))
    return F.array_remove(F.when(text.contains('"'), quoted).otherwise(plain), "")


def last_field_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last field named ``name``, or null if it is missing."""
    from_end = F.nullifzero(F.array_position(F.reverse(header), name))
    return (F.size(header) - from_end).cast("int")
