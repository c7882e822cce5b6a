"""Comparison of facts and table counts between two warehouse states."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.measures import loaded_before
from starloom.operators.merge import differing_rows, join_snapshots
from starloom.plans.changes import compare_fact_snapshots
from starloom.plans.quality import TABLE_COUNTS, table_counts
from starloom.schemas import FACT_FIELDS
from starloom.session import run_concurrently
from starloom.sources.published import Snapshot
from starloom.warehouse.layers import FACTS, HISTORY, LEDGER, RAW_SALES


@dataclass(frozen=True)
class StateDifference:
    """The ``facts`` that differ between two states, and each table count before and after."""

    facts: DataFrame
    counts: dict[str, tuple[int, int]]

    def equal(self) -> bool:
        return (
            all(old == new for old, new in self.counts.values())
            and self.facts.isEmpty()
        )


def _build_state_difference(
    fact_pairs: DataFrame, before: DataFrame, after: DataFrame
) -> StateDifference:
    old_counts, new_counts = run_concurrently(
        fact_pairs.sparkSession, before.first, after.first
    )
    return StateDifference(
        facts=differing_rows(fact_pairs, "order_id", FACT_FIELDS[1:]),
        counts={name: (old_counts[name], new_counts[name]) for name in TABLE_COUNTS},
    )


def compare_snapshots(before: Snapshot, after: Snapshot) -> StateDifference:
    """Compare two published snapshots from the same warehouse or different warehouses."""

    def count_rows(snapshot: Snapshot) -> DataFrame:
        return table_counts(*map(snapshot.read, (RAW_SALES, HISTORY, LEDGER)))

    fact_pairs = join_snapshots(before.read(FACTS), after.read(FACTS), "order_id")
    return _build_state_difference(fact_pairs, count_rows(before), count_rows(after))


def compare_since(
    versions: DataFrame, history: DataFrame, cutoff: date
) -> StateDifference:
    """Compare a raw layer's state as of ``cutoff`` with its current state."""

    def count_rows(raw: DataFrame, changes: DataFrame) -> DataFrame:
        return table_counts(raw, changes, raw.select("batch_hash").distinct())

    is_before_cutoff = loaded_before(cutoff)
    return _build_state_difference(
        compare_fact_snapshots(versions, history, cutoff),
        before=count_rows(
            versions.filter(is_before_cutoff), history.filter(is_before_cutoff)
        ),
        after=count_rows(versions, history),
    )
