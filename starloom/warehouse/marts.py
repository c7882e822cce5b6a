"""Data marts built from an external raw layer by full rebuild or incremental refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.merge import require_unique_keys, with_merge_action
from starloom.plans import quality, star
from starloom.plans.increments import affected_facts, dimension_changes
from starloom.schemas import LONG, TEXT, schema
from starloom.session import run_concurrently
from starloom.sources.published import Draft, Table, TableSet
from starloom.sources.scratch import materialize
from starloom.warehouse.layers import (
    CUSTOMERS,
    DATES,
    FACTS,
    HISTORY,
    PRODUCTS,
    STAGING,
    STORES,
)

CHECKS = "marts.quality_checks"


class StarSchema(TableSet):
    """The fact table, its four dimensions, staging, and the last rebuild's quality results."""

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            STAGING: schemas.SALES,
            FACTS: schemas.FACTS,
            CUSTOMERS: schemas.CUSTOMER_DIMENSION,
            DATES: schemas.DATE_DIMENSION,
            PRODUCTS: schemas.PRODUCTS,
            STORES: schemas.STORES,
            CHECKS: schema(check_name=TEXT, failures=LONG),
        }
        super().__init__(
            spark,
            root,
            {name: Table(table_schema) for name, table_schema in tables.items()},
        )

    def rebuild(
        self,
        versions: DataFrame,
        history: DataFrame,
        products: DataFrame,
        stores: DataFrame,
    ) -> None:
        """Overwrite all tables atomically. Quality check failures are recorded but non-blocking."""
        with self.draft() as draft:
            orders, customers, *_ = run_concurrently(
                self.spark,
                lambda: draft.replace(STAGING, star.current_orders(versions)),
                lambda: draft.replace(CUSTOMERS, star.customer_dimension(history)),
                lambda: draft.replace(PRODUCTS, products),
                lambda: draft.replace(STORES, stores),
            )

            def write_facts() -> None:
                facts = draft.replace(
                    FACTS, star.build_facts_from_staging(orders, customers)
                )
                enriched_orders = quality.with_customer_since(orders, history)
                staged_entries = quality.flag_missing_references(
                    enriched_orders, products, stores
                )
                draft.replace(
                    CHECKS,
                    quality.quality_report(
                        quality.reconcile_with_fact_table(staged_entries, facts)
                    ),
                )

            dates = star.date_dimension(orders)
            run_concurrently(
                self.spark, write_facts, lambda: draft.replace(DATES, dates)
            )


class FactTable(TableSet):
    """A stored fact table supporting merges and incremental refreshes. Neither deletes rows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {FACTS: Table(schemas.FACTS, key=("order_id",))})

    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def rebuild(self, versions: DataFrame, history: DataFrame) -> None:
        with self.draft() as draft:
            draft.replace(FACTS, star.sales_facts(versions, history))

    def merge(self, source: DataFrame) -> DataFrame:
        """Upsert facts on ``order_id`` and return the merged table with each row's ``action``.

        Only the source is shuffled and written, once. Raises ``AmbiguousMergeError`` and leaves
        the table unchanged if the source contains a duplicate ``order_id``.
        """
        with self.draft() as draft:
            target = draft.read(FACTS)
            upserted_facts = draft.upsert(
                FACTS, with_merge_action(source, target, "order_id")
            )
            require_unique_keys(upserted_facts, "order_id")
        unmatched_facts = target.join(
            upserted_facts, "order_id", "left_anti"
        ).withColumn("action", F.lit("kept"))
        return upserted_facts.unionByName(unmatched_facts)

    def refresh(
        self,
        stored_sales: DataFrame,
        history: DataFrame,
        new_versions: DataFrame,
        new_history: DataFrame,
    ) -> DataFrame:
        """Recompute only the orders an increment can affect and return them with their ``cause``.

        ``stored_sales`` is the raw layer excluding ``new_versions``; ``history`` includes
        ``new_history``.
        """
        recomputed_facts = materialize(
            affected_facts(stored_sales, history, new_versions, new_history)
        )
        with self.draft() as draft:
            draft.upsert(
                FACTS, recomputed_facts.filter("customer_key IS NOT NULL").drop("cause")
            )
        return recomputed_facts


class CustomerDimension(TableSet):
    """A stored SCD Type 2 customer dimension and its source history."""

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            HISTORY: Table(schemas.HISTORY),
            CUSTOMERS: Table(schemas.CUSTOMER_DIMENSION, key=("customer_key",)),
        }
        super().__init__(spark, root, tables)

    def dimension(self) -> DataFrame:
        return self.read(CUSTOMERS)

    def rebuild(self, history: DataFrame) -> None:
        with self.draft() as draft:
            run_concurrently(
                self.spark,
                lambda: draft.replace(CUSTOMERS, star.customer_dimension(history)),
                lambda: draft.replace(HISTORY, history),
            )

    def merge(self, records: DataFrame) -> DataFrame:
        """Merge customer records, including late arrivals; return inserted and end-dated rows."""
        with self.draft() as draft:
            return self.merge_into(draft, records)

    @staticmethod
    def merge_into(draft: Draft, records: DataFrame) -> DataFrame:
        """Like ``merge``, but write to a draft that the caller publishes."""
        changes, _ = run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                CUSTOMERS, dimension_changes(draft.read(CUSTOMERS), records)
            ),
            lambda: draft.append(HISTORY, records),
        )
        return changes
