"""Write-audit-publish with atomic commits across multiple Parquet tables.

Parquet tables have no transactions, so jobs follow a commit protocol. Every write goes to a new
folder, and a numbered JSON manifest in ``_commits`` lists the folders that make up each table.
Readers use the highest-numbered manifest, so creating it publishes all changes atomically, and
output from failed jobs is never visible. The protocol assumes a single writer at a time.

Keyed tables use Spark bucketing, so that joins and aggregations on the key avoid a shuffle.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.merge import union_by_name
from starloom.operators.skew import find_hot_keys
from starloom.schemas import BOOLEAN, INT, schema
from starloom.session import shuffle_partitions, get_tuning_option
from starloom.sources.catalog import BucketSpec, read_buckets, write_buckets
from starloom.sources.files import UniqueFolder, Location, exact_path
from starloom.sources.literals import empty_frame
from starloom.sources.sizes import estimated_bytes

# A keyed table is compacted once its change sets exceed both 10% of its base and this size.
# Each change set also adds a fixed file open cost to the total.
_MIN_REWRITE_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 4 << 20
_CHANGE_METADATA_SCHEMA = schema(_change_set=INT, _deleted=BOOLEAN)


def _table_dir(table_name: str) -> str:
    return table_name.replace(".", "/")


def _latest_changes(changes_df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    # ``rank`` preserves duplicate keys within a change set so that the audit can detect them.
    latest_first = Window.partitionBy(*key_cols).orderBy(F.desc("_change_set"))
    return (
        changes_df.withColumn("_age", F.rank().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


@dataclass(frozen=True)
class Table:
    """A table definition: its schema and either an upsert ``key`` or optional bucket columns."""

    schema: StructType
    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        return schema(self.schema, _CHANGE_METADATA_SCHEMA) if self.key else self.schema


class TableSet:
    """Declared tables under one root folder. All tables are empty until the first commit."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.root = Location(spark, str(root)).qualified()
        self.tables = dict(tables)

    def commit_file(self, commit_number: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{commit_number:010d}.json")

    def snapshot(self, commit_number: int | None = None) -> "Snapshot":
        """Return a snapshot of the tables as of a commit, by default the latest."""
        if commit_number is None:
            commit_number = self._latest_number()
        manifest = (
            json.loads(self.commit_file(commit_number).read_bytes())
            if commit_number
            else {}
        )
        return Snapshot(
            self, commit_number, manifest.get("folders", {}), manifest.get("marks", {})
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def draft(self, base_snapshot: "Snapshot | None" = None) -> "Draft":
        """Start a draft commit on top of ``base_snapshot``, by default the latest snapshot."""
        base_snapshot = base_snapshot or self.snapshot()
        return Draft(
            self,
            base_snapshot.number + 1,
            dict(base_snapshot.folders),
            dict(base_snapshot.marks),
        )

    def unused_folders(self) -> list[str]:
        """List folders the latest commit does not reference: superseded, or orphaned by a crash.

        Nothing is deleted. They are safe to remove once no job is reading or writing them.
        """
        referenced = {
            folder for folders in self.snapshot().folders.values() for folder in folders
        }
        existing = {
            f"{table_dir}/{child}"
            for table_dir in map(_table_dir, self.tables)
            for child in Location(self.spark, f"{self.root}/{table_dir}").child_names()
        }
        return [f"{self.root}/{folder}" for folder in sorted(existing - referenced)]

    def _latest_number(self) -> int:
        # Commit numbers are contiguous, so an exponential search avoids listing a long history.
        commit_number, stride = 0, 1
        while stride:
            if self.commit_file(commit_number + stride).exists():
                commit_number = commit_number + stride
                stride = stride * 2
            else:
                stride //= 2
        return commit_number


class Snapshot:
    """A consistent view of a table set, isolated from later commits.

    ``marks`` holds small metadata values, such as stream offsets, committed with the tables.
    """

    def __init__(
        self, table_set: TableSet, commit_number: int, folders: dict, marks: dict
    ):
        self.table_set = table_set
        self.spark = table_set.spark
        self.number = commit_number
        self.folders = folders
        self.marks = marks

    def read(self, name: str) -> DataFrame:
        table = self.table_set.tables[name]
        folders = self.folders.get(name, [])
        if not table.key:
            return self._scan(name, table.schema, folders)
        base_df, changes_df = self._base_and_changes(name)
        if len(folders) > 1:
            unchanged_df = base_df.join(
                changes_df.selectExpr(*table.key), list(table.key), "left_anti"
            )
            base_df = unchanged_df.unionByName(_latest_changes(changes_df, table.key))
        return base_df.filter("_deleted IS NOT TRUE").selectExpr(*table.schema.names)

    def file_groups(
        self, name: str, folders: list[str]
    ) -> list[tuple[list[str], BucketSpec | None]]:
        """Group a table's ``folders`` into ``(paths, bucket_spec)`` pairs, one per scan."""
        managed_paths = [
            f"{self.table_set.root}/{folder}" for folder in folders if ":" not in folder
        ]
        external_groups = [([folder], None) for folder in folders if ":" in folder]
        return external_groups + [(managed_paths, self._buckets(name))] * bool(
            managed_paths
        )

    def _buckets(self, name: str) -> BucketSpec | None:
        table = self.table_set.tables[name]
        bucket_count = self.marks.get(f"buckets of {name}")
        return (
            BucketSpec(bucket_count, table.key or table.bucket_by)
            if bucket_count
            else None
        )

    def _base_and_changes(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Read a keyed table's base data (its first folder) and its subsequent change sets."""
        stored_schema = self.table_set.tables[name].stored_schema
        folders = self.folders.get(name, [])
        return self._scan(name, stored_schema, folders[:1]), self._scan(
            name, stored_schema, folders[1:]
        )

    def _scan(
        self, name: str, read_schema: StructType, folders: list[str]
    ) -> DataFrame:
        dfs = [
            (
                read_buckets(self.spark, read_schema, paths, bucket_spec)
                if bucket_spec
                else self.spark.read.schema(read_schema).parquet(
                    *map(exact_path, paths)
                )
            )
            for paths, bucket_spec in self.file_groups(name, folders)
        ]
        return union_by_name(*dfs) if dfs else empty_frame(self.spark, read_schema)


class Draft(Snapshot):
    """A pending commit to a table set. Its writes are visible only to itself until published.

    As a context manager, it publishes on success and rolls back its writes on error.
    """

    def __init__(
        self, table_set: TableSet, commit_number: int, folders: dict, marks: dict
    ):
        super().__init__(table_set, commit_number, folders, marks)
        self._written: list[UniqueFolder] = []

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type:
            self.discard()
        else:
            self.publish()

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without a key, and return the rows read back from storage."""
        table = self.table_set.tables[name]
        if table.key:
            raise ValueError(f"{name} has a key, so it takes upserts and not appends")
        return self._write(name, df, table.schema, self.folders.get(name, []))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, and return the rows read back from storage."""
        return self._write(name, df, self.table_set.tables[name].schema, [])

    def adopt(self, name: str, path: str) -> None:
        """Replace the table's contents with existing Parquet files, without moving or copying them."""
        self.folders[name] = [Location(self.spark, path).qualified()]
        self.marks.pop(f"buckets of {name}", None)

    def upsert(
        self, name: str, df: DataFrame, delete_where: str = "false"
    ) -> DataFrame:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``delete_where``.

        Only these rows are written, so cost scales with the change set rather than the table.
        Returns the rows read back from storage, including any columns outside the table's schema.
        """
        if self._is_due_for_rewrite(name):
            self.compact(name)
        table = self.table_set.tables[name]
        folders = self.folders.get(name, [])
        extra_fields = StructType(
            [field for field in df.schema if field.name not in table.schema.names]
        )
        changes_df = df.selectExpr(
            "*", f"{len(folders)} AS _change_set", f"{delete_where} AS _deleted"
        )
        written_df = self._write(
            name, changes_df, schema(table.stored_schema, extra_fields), folders
        )
        return written_df.drop(*_CHANGE_METADATA_SCHEMA.names)

    def compact(self, name: str) -> None:
        """Compact a table into a single folder of evenly sized files."""
        self.replace(name, self.read(name).hint("rebalance"))

    def publish(self) -> None:
        """Commit the draft. Raises ``FileExistsError`` if another writer committed first."""
        manifest = json.dumps({"folders": self.folders, "marks": self.marks}, indent=1)
        self.table_set.commit_file(self.number).create(manifest)
        self._written.clear()

    def discard(self) -> None:
        """Delete the unpublished folders that this draft wrote."""
        while self._written:
            self._written.pop().remove()

    def _is_due_for_rewrite(self, name: str) -> bool:
        change_set_count = len(self.folders.get(name, [])) - 1
        if change_set_count < 1:
            return False
        base_bytes, change_bytes = map(estimated_bytes, self._base_and_changes(name))
        return change_bytes + change_set_count * _FILE_OPEN_COST_BYTES > max(
            base_bytes / 10, _MIN_REWRITE_BYTES
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        write_schema: StructType,
        retained_folders: list[str],
    ) -> DataFrame:
        """Write ``df`` to a new folder and point the table at ``retained_folders`` plus that one."""
        missing_cols = set(write_schema.names) - set(df.columns)
        if missing_cols:
            raise ValueError(f"The rows for {name} lack {sorted(missing_cols)}")
        table = self.table_set.tables[name]
        bucket_count_key = f"buckets of {name}"
        if table.bucket_by and find_hot_keys(df, table.bucket_by):
            # Each bucket is read by a single task, so with a hot key a shuffle outperforms bucketing.
            self.marks.pop(bucket_count_key, None)
        elif (table.key or table.bucket_by) and not retained_folders:
            self.marks[bucket_count_key] = min(
                shuffle_partitions(self.spark),
                get_tuning_option(self.spark, "maxBuckets"),
            )
        folder = UniqueFolder(self.spark, f"{self.table_set.root}/{_table_dir(name)}")
        self._written.append(folder)
        if bucket_spec := self._buckets(name):
            write_buckets(df.to(write_schema), folder.path, bucket_spec)
        else:
            df.to(write_schema).write.parquet(folder.path)
        self.folders[name] = [
            *retained_folders,
            folder.path.removeprefix(f"{self.table_set.root}/"),
        ]
        return self._scan(name, write_schema, self.folders[name][-1:])
