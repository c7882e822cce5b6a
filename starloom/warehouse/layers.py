"""Warehouse raw, staging and marts layers, with initial seeding and SQL access."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from starloom import schemas
from starloom.functions.measures import OPEN_END, utc_now
from starloom.functions.parsing import parse_date
from starloom.operators.merge import union_by_name
from starloom.plans import quality, star
from starloom.schemas import DATE, LONG, TEXT, TIMESTAMP_NTZ, schema
from starloom.session import run_concurrently
from starloom.sources.csv_files import read_by_position
from starloom.sources.folders import list_files, with_sha256
from starloom.sources.published import Draft, Snapshot, Table, TableSet
from starloom.sources.scratch import unit_of_work
from starloom.warehouse.sql_names import named

LEDGER = "raw.batches"
RAW_SALES = "raw.sales"
HISTORY = "raw.customer_history"
PRODUCTS = "marts.dim_product"
STORES = "marts.dim_store"
FACTS = "marts.fact_sales"
STAGING = "staging.sales"
CUSTOMERS = "marts.dim_customer"
DATES = "marts.dim_date"

REFUSALS = "raw.refused_deliveries"
QUARANTINE = "raw.quarantine"
DISPOSITIONS = "raw.row_dispositions"
EVIDENCE = "marts.run_evidence"
INPUT_FILES = "marts.input_files"
REGION_DAYS = "marts.region_days"

MODEL_TABLES = {
    LEDGER: Table(schema(schemas.LEDGER, delivery_id=LONG)),
    RAW_SALES: Table(schemas.RAW_SALES, bucket_by=("order_id",)),
    HISTORY: Table(schema(schemas.HISTORY, batch_hash=TEXT)),
    PRODUCTS: Table(schemas.PRODUCTS),
    STORES: Table(schemas.STORES),
    FACTS: Table(schemas.FACTS, key=("order_id",)),
}
VIEWS = {
    STAGING: f"""
        SELECT {", ".join(schemas.SALES_FIELDS)}
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY order_id ORDER BY updated_at DESC, batch_hash DESC) AS age
              FROM {RAW_SALES})
        WHERE age = 1""",
    CUSTOMERS: f"""
        SELECT md5(concat(customer_id, '|', string(valid_from))) AS customer_key,
               customer_id, region, valid_from,
               lead(valid_from, 1, DATE '{OPEN_END}') OVER (
                   PARTITION BY customer_id ORDER BY valid_from) AS valid_to
        FROM {HISTORY}""",
    DATES: f"""
        SELECT date_key, year(date_key) AS calendar_year, month(date_key) AS calendar_month,
               day(date_key) AS day_of_month
        FROM (SELECT DISTINCT order_date AS date_key FROM {STAGING})""",
}
# Job-specific auxiliary tables stored alongside the core model.
SIDE_TABLES = {
    REFUSALS: Table(
        schema(
            delivery_id=LONG,
            source_name=TEXT,
            batch_hash=TEXT,
            status=TEXT,
            detail=TEXT,
        )
    ),
    QUARANTINE: Table(
        schema(schemas.FEED_POSITION, schemas.SALES_TEXT, reason=TEXT, batch_hash=TEXT)
    ),
    DISPOSITIONS: Table(
        schema(schemas.FEED_POSITION, order_id=TEXT, disposition=TEXT, batch_hash=TEXT)
    ),
    EVIDENCE: Table(schema(verified_at=TIMESTAMP_NTZ, report=VariantType())),
    INPUT_FILES: Table(
        schema(
            read_at=TIMESTAMP_NTZ,
            upload_id=LONG,
            batch_hash=TEXT,
            path=TEXT,
            sha256=TEXT,
        )
    ),
    REGION_DAYS: Table(
        schema(region=TEXT, order_date=DATE, orders=LONG, revenue_cents=LONG)
    ),
}

# Lineage columns link a stored row to its load. They are excluded from the SQL views.
_LINEAGE_COLUMNS = {LEDGER: ["delivery_id"], HISTORY: ["batch_hash"]}


def record_inputs(draft: Draft, files: DataFrame) -> None:
    """Record input files' ``path`` and ``sha256``, plus any ``batch_hash`` and ``upload_id``."""
    empty_df = draft.read(INPUT_FILES).limit(0)
    draft.append(
        INPUT_FILES, union_by_name(empty_df, files.withColumn("read_at", utc_now()))
    )


def read_staged_entries(snapshot: Snapshot) -> DataFrame:
    return quality.build_staged_entries(
        *map(snapshot.read, (RAW_SALES, HISTORY, PRODUCTS, STORES))
    )


def read_audit_entries(snapshot: Snapshot) -> DataFrame:
    """Return the input to the six quality checks for a full snapshot audit."""
    return quality.reconcile_with_fact_table(
        read_staged_entries(snapshot), snapshot.read(FACTS)
    )


def totals(snapshot: Snapshot) -> DataFrame:
    """Return one row with the snapshot's table row counts and revenue."""
    return quality.table_counts(
        *map(snapshot.read, (RAW_SALES, HISTORY, LEDGER, FACTS))
    )


def regional_sales(snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's facts with their point-in-time regions, for reporting."""
    return star.facts_with_region(snapshot.read(FACTS), snapshot.read(HISTORY))


class Warehouse(TableSet):
    """The warehouse under ``root``. Opening one writes nothing, and a new one reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, MODEL_TABLES | SIDE_TABLES)

    def sql_names(self) -> AbstractContextManager:
        """Return a context manager exposing the latest snapshot as views like ``raw.sales``."""
        columns = {
            name: [
                column
                for column in table.schema.names
                if column not in _LINEAGE_COLUMNS.get(name, [])
            ]
            for name, table in self.tables.items()
        }
        return named(self.snapshot(), columns, VIEWS)

    def sql(
        self, query: str, args: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL that names relations such as ``marts.fact_sales``, all in one state.

        ``args`` are bound to ``:name`` or ``?`` markers. The names last only until Spark has
        resolved them, so any number of warehouses can be queried side by side.
        """
        if args and not isinstance(args, Mapping):
            # Spark 4.1 binds long lists of positional parameters incorrectly if passed directly.
            named_args = {f"value_{index}": value for index, value in enumerate(args)}
            args = {"query": query, **named_args}
            query = f"EXECUTE IMMEDIATE :query USING {', '.join(f':{name}' for name in named_args)}"
        with self.sql_names():
            return self.spark.sql(query, dict(args or {}))

    def inventory(self) -> DataFrame:
        """List each relation in the model with its kind (table or view) and row count."""
        relation_kinds = dict.fromkeys(MODEL_TABLES, "table") | dict.fromkeys(
            VIEWS, "view"
        )
        count_queries = [
            f"SELECT '{name}' AS relation, '{kind}' AS kind, count(*) AS row_count FROM {name}"
            for name, kind in relation_kinds.items()
        ]
        return self.sql(" UNION ALL ".join(count_queries))

    def is_seeded(self) -> bool:
        return not self.read(PRODUCTS).isEmpty()

    def seed(
        self,
        products: DataFrame,
        stores: DataFrame,
        customers: DataFrame,
        files: DataFrame | None = None,
    ) -> bool:
        """Atomically publish the initial dimensions and record their source ``files``, if given.

        Returns False without making changes if the product dimension is already populated.
        """
        if self.is_seeded():
            return False
        customers = customers.selectExpr(
            *schemas.CHANGE_FIELDS, "string(NULL) AS batch_hash"
        )
        with self.draft() as draft:
            run_concurrently(
                self.spark,
                lambda: draft.replace(PRODUCTS, products),
                lambda: draft.replace(STORES, stores),
                lambda: draft.replace(HISTORY, customers.union(_loaded_history(draft))),
            )
            _validate_dimension_keys(draft)
            if files is not None:
                record_inputs(draft, files)
        return True

    def seed_from_csv(
        self, products_path: str, stores_path: str, customers_path: str
    ) -> bool:
        """Run ``seed`` from CSV files or folders with header rows, mapping columns by position."""

        def read_csv(
            files: DataFrame, columns: list[str], *non_null_columns: str
        ) -> DataFrame:
            return read_by_position(files, columns).fillna("", list(non_null_columns))

        if self.is_seeded():
            return False
        with unit_of_work():
            files = [
                list_files(self.spark, path)
                for path in (products_path, stores_path, customers_path)
            ]
            history = read_csv(files[2], schemas.CHANGE_FIELDS, "customer_id", "region")
            return self.seed(
                read_csv(files[0], schemas.PRODUCTS.names, "product_id"),
                read_csv(files[1], schemas.STORES.names, "store_id"),
                history.withColumn("valid_from", parse_date(F.col("valid_from"))),
                with_sha256(union_by_name(*files)).selectExpr(
                    "location AS path", "sha256"
                ),
            )

    def take_over(
        self,
        versions: str,
        history: str,
        products: str,
        stores: str,
        ledger: str | None = None,
    ) -> None:
        """Initialize from an existing Parquet raw layer without moving or modifying its files.

        The fact build skips the quality gate, since the layer's foreign keys were never validated.
        """
        with self.draft() as draft:
            if draft.folders:
                raise ValueError("Only a new warehouse can take over a raw layer")
            paths = {
                RAW_SALES: versions,
                HISTORY: history,
                PRODUCTS: products,
                STORES: stores,
            }
            for name, path in (paths | {LEDGER: ledger} if ledger else paths).items():
                draft.adopt(name, path)
            draft.replace(
                FACTS, star.sales_facts(draft.read(RAW_SALES), draft.read(HISTORY))
            )


def _loaded_history(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(HISTORY).filter("batch_hash IS NOT NULL")


def _validate_dimension_keys(snapshot: Snapshot) -> None:
    """Check that dimension keys are unique and non-null, as Parquet enforces no primary keys."""
    primary_keys = {
        PRODUCTS: ["product_id"],
        STORES: ["store_id"],
        HISTORY: ["customer_id", "valid_from"],
    }
    key_dfs = [
        snapshot.read(name).selectExpr(
            f"'{name}' AS relation",
            f"array({', '.join(f'string({column})' for column in key)}) AS key",
        )
        for name, key in primary_keys.items()
    ]
    (violation,) = (
        union_by_name(*key_dfs)
        .groupBy("relation", "key")
        .count()
        .filter("count > 1 OR size(array_compact(key)) < size(key)")
        .selectExpr("min(struct(relation, key))")
        .first()
    )
    if violation:
        raise ValueError(
            f"{violation.relation} has an invalid or repeated key: {violation.key}"
        )
