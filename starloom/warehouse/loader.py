"""Atomic batch loading for the warehouse.

A batch is rejected at the first validation it fails, in this order: header, sales rows, conflicts
within the batch, customer changes, then (unless it is a replay, which is skipped) conflicts with
stored versions, history uniqueness per customer and day, and the six quality checks on the
resulting snapshot.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join, filter_to_batch_keys
from starloom.operators.versions import find_duplicate_keys
from starloom.plans import quality, star
from starloom.plans.conflicts import find_conflicting_stored_rows
from starloom.plans.increments import affected_versions
from starloom.session import run_concurrently
from starloom.sources.literals import literal_frame
from starloom.sources.published import Draft, Snapshot
from starloom.sources.scratch import Scratch, unit_of_work
from starloom.sources.sizes import is_small
from starloom.warehouse.batches import Batch, csv_batch
from starloom.warehouse.layers import (
    FACTS,
    HISTORY,
    LEDGER,
    MODEL_TABLES,
    PRODUCTS,
    RAW_SALES,
    STORES,
    Warehouse,
    record_inputs,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
REPLAYED = "replayed"

# Each batch adds one small file to the ledger, which is compacted at this threshold.
_MAX_LEDGER_FOLDERS = 32


class BatchRefused(ValueError):
    """Raised when a batch is rejected. ``status`` identifies the failed validation rule."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status
        self.detail = detail


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a batch load. ``rows`` counts the sales rows loaded, including duplicates."""

    source: str
    status: str
    rows: int
    batch_hash: str
    detail: str = ""

    @property
    def refused(self) -> bool:
        return self.status not in (LOADED, REPLAYED)


@dataclass(frozen=True)
class LoadAttempt:
    """An uncommitted load: validated and, if it passed, written, but not yet visible to readers.

    ``facts`` holds the fact rows written by the batch.
    """

    result: LoadResult
    draft: Draft | None = None
    facts: DataFrame | None = None

    def commit(self) -> LoadResult:
        if self.draft:
            self.draft.publish()
        log.log(
            logging.WARNING if self.result.refused else logging.INFO, "%s", self.result
        )
        return self.result


class Loader:
    """Loads batches into one warehouse.

    Only the facts that a batch can affect are recomputed and written. The six quality checks then
    scan the full snapshot. With ``audit_all=False`` they scan only the affected orders, so the cost
    scales with batch size. The result is the same as long as the published snapshot passes them.
    """

    def __init__(self, warehouse: Warehouse, audit_all: bool = True):
        self.warehouse = warehouse
        self.audit_all = audit_all

    def load_csv(self, sales_path: str, changes_path: str | None = None) -> LoadResult:
        """Run ``load`` on a sales CSV file or folder, with an optional changes file or folder."""
        with unit_of_work() as scratch:
            return self.load(
                csv_batch(self.warehouse.spark, sales_path, changes_path, scratch)
            )

    def load(self, batch: Batch) -> LoadResult:
        """Load a batch or skip it as a replay; otherwise raise ``BatchRefused``."""
        result = self.offer(batch)
        if result.refused:
            raise BatchRefused(result.status, result.detail)
        return result

    def offer(self, batch: Batch) -> LoadResult:
        """Like ``load``, but return rejections without raising. Rejected batches can be retried."""
        return self.attempt(batch).commit()

    def offer_all(self, batches: Iterable[Batch]) -> list[LoadResult]:
        """Load batches in order. Each commits separately, so a rejection keeps earlier loads.

        A loaded batch's input files are recorded in its commit, and all others when the run ends.
        """
        results, unrecorded_files = [], []
        for batch in batches:
            results.append(self.offer(batch))
            if results[-1].status != LOADED and batch.files is not None:
                unrecorded_files.append(batch.files)
        if unrecorded_files:
            with self.warehouse.draft() as draft:
                record_inputs(draft, union_by_name(*unrecorded_files))
        return results

    def attempt(
        self, batch: Batch, base_snapshot: Snapshot | None = None
    ) -> LoadAttempt:
        """Validate and write a batch on ``base_snapshot`` (default: latest) without committing."""

        def build_result(status: str, rows: int = 0, detail: str = "") -> LoadResult:
            return LoadResult(batch.source_name, status, rows, batch.batch_hash, detail)

        if batch.fault:
            location_hint = batch.fault_place and f"; see {batch.fault_place}"
            return LoadAttempt(
                build_result(batch.fault, detail=batch.fault_detail + location_hint)
            )
        draft = self.warehouse.draft(base_snapshot)
        if draft.read(LEDGER).filter(F.col("batch_hash") == batch.batch_hash).collect():
            return LoadAttempt(build_result(REPLAYED))
        try:
            with unit_of_work() as scratch:
                facts = self._check_write_and_audit(draft, batch, scratch)
        except BatchRefused as exc:
            draft.discard()
            return LoadAttempt(build_result(exc.status, detail=exc.detail))
        except Exception:
            draft.discard()
            raise
        return LoadAttempt(build_result(LOADED, batch.sales_rows), draft, facts)

    def _check_write_and_audit(
        self, draft: Draft, batch: Batch, scratch: Scratch
    ) -> DataFrame:
        conflict_candidates = draft.read(RAW_SALES)
        stored_sales = affected_versions(
            conflict_candidates, batch.sales, batch.changes, scratch
        )
        if not is_small(conflict_candidates):
            # Materialize the affected versions so later steps do not rescan the raw layer.
            stored_sales = conflict_candidates = scratch.keep(stored_sales)
        customers = union_by_name(stored_sales, batch.sales, batch.changes)
        history = filter_to_batch_keys(draft.read(HISTORY), customers, "customer_id")
        run_concurrently(
            draft.spark,
            lambda: _reject_stored_conflicts(conflict_candidates, batch),
            lambda: _reject_duplicate_history(history, batch),
        )
        facts, audit_entries = self._write(draft, batch, stored_sales, history)
        _reject_quality_failures(audit_entries)
        return facts

    def _write(
        self, draft: Draft, batch: Batch, stored_sales: DataFrame, history: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Write a batch to the draft's tables and return its fact rows and audit entries."""
        sales = batch.sales.withColumn("batch_hash", F.lit(batch.batch_hash))
        changes = batch.changes.withColumn("batch_hash", F.lit(batch.batch_hash))
        versions, history = stored_sales.union(sales), history.union(changes)

        def write_raw_layer() -> DataFrame:
            ledger_entry = (
                batch.batch_hash,
                batch.source_name,
                batch.sales_rows,
                batch.delivery_id,
            )
            writes = [lambda: register_batch(draft, *ledger_entry)]
            if batch.sales_rows:
                writes.append(lambda: draft.append(RAW_SALES, sales))
            if batch.change_rows:
                writes.append(lambda: draft.append(HISTORY, changes))
            if batch.files is not None:
                writes.append(lambda: record_inputs(draft, batch.files))
            run_concurrently(draft.spark, *writes)
            # Compute the staging side of the audit without waiting for the fact write.
            raw_tables = (
                map(draft.read, (RAW_SALES, HISTORY))
                if self.audit_all
                else (versions, history)
            )
            dimensions = map(draft.read, (PRODUCTS, STORES))
            return quality.aggregate_by_flags(
                quality.build_staged_entries(*raw_tables, *dimensions)
            )

        def write_facts() -> tuple[DataFrame, DataFrame]:
            upserted_facts = draft.upsert(FACTS, star.sales_facts(versions, history))
            if self.audit_all:
                return upserted_facts, draft.read(FACTS)
            return upserted_facts, lookup_join(
                draft.read(FACTS), versions, "order_id", "left_semi"
            )

        staged_entries, (upserted_facts, audit_facts) = run_concurrently(
            draft.spark, write_raw_layer, write_facts
        )
        return upserted_facts, quality.reconcile_with_fact_table(
            staged_entries, audit_facts
        )


def register_batch(
    draft: Draft,
    batch_hash: str,
    source_name: str,
    row_count: int,
    delivery_id: int | None = None,
) -> None:
    """Add a batch's entry to the ledger."""
    ledger_entry = (batch_hash, source_name, row_count, delivery_id)
    draft.append(
        LEDGER, literal_frame(draft.spark, [ledger_entry], MODEL_TABLES[LEDGER].schema)
    )
    if len(draft.folders[LEDGER]) >= _MAX_LEDGER_FOLDERS:
        draft.compact(LEDGER)


def _reject_stored_conflicts(stored_sales: DataFrame, batch: Batch) -> None:
    conflicts = find_conflicting_stored_rows(stored_sales, batch.sales)
    conflict_count, sample_id = conflicts.selectExpr(
        "count(*)", "min(order_id)"
    ).first()
    if conflict_count:
        raise BatchRefused(
            "stored_conflict",
            f"{conflict_count} stored rows differ, as for order {sample_id}",
        )


def _reject_duplicate_history(history: DataFrame, batch: Batch) -> None:
    if not batch.change_rows:
        return
    duplicates = find_duplicate_keys(
        union_by_name(history, batch.changes), ["customer_id", "valid_from"]
    )
    duplicate_count, sample_id = duplicates.selectExpr(
        "count(*)", "min(customer_id)"
    ).first()
    if duplicate_count:
        raise BatchRefused(
            "duplicate_history",
            f"{duplicate_count} days repeat, as for customer {sample_id}",
        )


def _reject_quality_failures(audit_entries: DataFrame) -> None:
    try:
        quality.enforce_quality_gate(quality.quality_report(audit_entries))
    except quality.QualityGateFailed as exc:
        raise BatchRefused("quality_gate", str(exc)) from exc
