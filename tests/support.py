"""Helpers for writing small test tables and comparing query results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.queries.sql import load_statement
from starloom.schemas import INPUT_TABLES
from starloom.sources.literals import literal_frame
from starloom.sources.scratch import scratch_folder


def build_arrow_table(name: str, rows) -> pa.Table:
    schema = INPUT_TABLES[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=INPUT_TABLES[name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def create_dataframe(spark, schema: str | StructType, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_frame(spark, rows, schema)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return conn


def assert_matches_named_sql(
    df: DataFrame, name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the column names, types and rows of the SQL statement ``name``."""
    assert_matches_sql_text(df, load_statement(name), data_dir, ordered)


def assert_matches_sql_text(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    conn = connect_duckdb(data_dir)
    conn.register("actual", df.toArrow())
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual_columns, expected_columns = (
        [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_columns == expected_columns
    actual, expected = (
        conn.sql(f"FROM {table}").fetchall() for table in ("actual", "expected")
    )
    assert (
        actual == expected if ordered else to_multiset(actual) == to_multiset(expected)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_scratch_dirs(spark) -> set[Path]:
    """Return the scratch directories of the current Spark application."""
    return set(Path(scratch_folder(spark).path.removeprefix("file:")).parent.glob("*"))
