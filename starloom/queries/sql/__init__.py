"""Reference SQL implementations of the queries, in DuckDB's dialect.

They are written for clarity rather than scale, and tests compare the query results against them.
They read the input tables by name and may use the relations defined in ``shared.sql``.
"""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def with_shared_relations(query: str) -> str:
    return f"{_read_sql('shared')}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and prepend the shared relations."""
    return with_shared_relations(_read_sql(name))
