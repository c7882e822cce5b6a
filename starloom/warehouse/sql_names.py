"""One state of stored tables as views in Spark's session catalog, such as ``marts.fact_sales``."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from starloom.sources.catalog import register_external_table, sql_string_literal
from starloom.sources.published import Snapshot
from starloom.sources.scratch import scratch_folder

# The catalog is shared by all sessions of an application.
_SQL_NAMES_LOCK = threading.RLock()


@contextmanager
def named(
    state: Snapshot, tables: Mapping[str, Sequence[str]], views: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily register ``tables`` with the given columns, along with ``views`` over them.

    DataFrames created inside the context remain valid after it exits. Existing catalog objects
    are never replaced: a name collision raises Spark's own error.
    """
    spark = state.spark
    with _SQL_NAMES_LOCK, ExitStack() as cleanup:
        for database in sorted({name.partition(".")[0] for name in [*tables, *views]}):
            if not spark.catalog.databaseExists(database):
                empty_folder = sql_string_literal(scratch_folder(spark).path)
                spark.sql(f"CREATE DATABASE {database} LOCATION {empty_folder}")
                cleanup.callback(spark.sql, f"DROP DATABASE {database} RESTRICT")
        table_queries = {
            name: _register_snapshot_query(state, name, columns, cleanup)
            for name, columns in tables.items()
        }
        for name, query in {**table_queries, **views}.items():
            spark.sql(f"CREATE VIEW {name} AS {query}")
            cleanup.callback(spark.sql, f"DROP VIEW {name}")
        yield


def _register_snapshot_query(
    state: Snapshot, name: str, columns: Sequence[str], cleanup: ExitStack
) -> str:
    """Register a table's files as external tables; return SQL equivalent to ``Snapshot.read``."""
    table = state.table_set.tables[name]
    scans = []
    for paths, buckets in state.file_groups(name, state.folders.get(name, [])):
        external_table = f"{name}_files_{len(scans)}"
        register_external_table(
            state.spark, external_table, table.stored_schema, paths, buckets
        )
        cleanup.callback(state.spark.sql, f"DROP TABLE {external_table}")
        scans.append(f"TABLE {external_table}")
    if not scans:
        column_types = {
            column: table.schema[column].dataType.simpleString() for column in columns
        }
        return f"SELECT {', '.join(f'cast(NULL AS {dtype}) AS {c}' for c, dtype in column_types.items())} LIMIT 0"
    subquery = " UNION ALL ".join(scans)
    if table.key:
        rank_sql = f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _change_set DESC)"
        version_rank_sql = rank_sql if len(state.folders[name]) > 1 else "1"
        subquery = f"""SELECT * FROM (SELECT *, {version_rank_sql} AS _age FROM ({subquery}))
                   WHERE _age = 1 AND _deleted IS NOT TRUE"""
    return f"SELECT {', '.join(columns)} FROM ({subquery})"
