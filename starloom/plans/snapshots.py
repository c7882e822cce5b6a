"""Change data capture: derive the loader's change records from periodic full customer snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.windows import with_window_measures, lag
from starloom.schemas import CHANGE_FIELDS
from starloom.sources.csv_files import CSV_DIALECT
from starloom.sources.scratch import materialize


def capture_changes(snapshots: DataFrame) -> DataFrame:
    """Return a record whenever a customer first appears (``new``) or changes region (``moved``).

    ``snapshots`` has ``snapshot_date``, ``customer_id`` and ``region`` columns. A customer missing
    from some snapshots is compared with their most recent prior record. Raises ``ValueError`` if a
    snapshot has a duplicate customer or a missing value.
    """
    records = snapshots.selectExpr(
        "customer_id", "snapshot_date AS valid_from", "region"
    )
    measures = {"before": lag(F.struct("valid_from", "region"))}
    is_complete = " AND ".join(
        f"coalesce(string({name}), '') != ''" for name in CHANGE_FIELDS
    )
    changes = materialize(
        with_window_measures(
            records.fillna("", ["customer_id"]), "customer_id", ["valid_from"], measures
        )
        .withColumn(
            "unsound",
            F.expr(f"before.valid_from <=> valid_from OR NOT ({is_complete})"),
        )
        .filter("unsound OR NOT (before.region <=> region)")
    )
    if (
        bad_row := changes.filter("unsound")
        .orderBy("valid_from", "customer_id")
        .first()
    ):
        raise ValueError(
            f"The snapshot of {bad_row.valid_from} lists {bad_row.customer_id!r} twice or in part"
        )
    return changes.selectExpr(
        *records.columns,
        "before.region AS previous_region",
        "if(before IS NULL, 'new', 'moved') AS change_kind",
    )


def write_changes(changes: DataFrame, output_dir: str) -> None:
    """Write change records as CSV to a new directory, usable as a batch's changes input."""
    changes.select(*CHANGE_FIELDS).write.options(**CSV_DIALECT, quoteAll=True).csv(
        str(output_dir)
    )
