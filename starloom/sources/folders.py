"""Recursively list and hash files on the executors.

Spark's built-in readers skip names that start with a dot or an underscore, and list folders on the
driver. Input folders are therefore read with PyArrow's file systems, which cover local and mounted
paths, HDFS, S3 and GCS, including behind a Hadoop mount table. Only the marker files created by
Spark's writers are skipped.
"""

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.operators.merge import union_by_name
from starloom.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, schema
from starloom.session import shuffle_partitions
from starloom.sources.files import Location
from starloom.sources.scratch import Scratch, default_result_scratch

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = schema(
    location=TEXT,
    name=TEXT,
    size_bytes=LONG,
    modified_at=TIMESTAMP_NTZ,
    is_folder=BOOLEAN,
)
_ARROW_ENTRY_SCHEMA = to_arrow_schema(_ENTRY_SCHEMA)
_MARKER_FILE_PATTERN = r"\A(_SUCCESS|\..*\.crc)\z"
_CHUNK_BYTES = 1 << 20
_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def list_files(
    spark: SparkSession, root: str, scratch: Scratch = default_result_scratch
) -> DataFrame:
    """Recursively list the files at ``root``, running one job per folder level.

    Returns each file's ``location``, ``name``, ``size_bytes``, ``modified_at`` and ``path``.
    ``path`` is relative to ``root``, or is the file name if ``root`` is itself a file.
    """
    root = Location(spark, str(root)).resolved()
    file_system, path = _resolve_file_system(root)
    root_info = file_system.get_file_info(path)
    level_df = spark.createDataFrame(
        pa.Table.from_pylist([_to_entry(root, root_info)], _ARROW_ENTRY_SCHEMA),
        _ENTRY_SCHEMA,
    )
    if root_info.is_file:
        return level_df.withColumn("path", F.col("name")).drop("is_folder")
    level_dfs = []
    while folder_count := level_df.where("is_folder").count():
        folders_df = level_df.where("is_folder").repartition(
            min(folder_count, shuffle_partitions(spark))
        )
        level_df = scratch.keep(folders_df.mapInArrow(_list_children, _ENTRY_SCHEMA))
        level_dfs.append(level_df)
    return (
        union_by_name(*level_dfs)
        .where(~F.col("is_folder") & ~F.col("name").rlike(_MARKER_FILE_PATTERN))
        .withColumn("path", F.substr("location", F.lit(len(root.rstrip("/")) + 2)))
        .drop("is_folder")
    )


def repartition_for_io(files_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to parallelize reads, since Spark cannot see the I/O cost of these small rows."""
    return files_df.repartition(
        shuffle_partitions(files_df.sparkSession), *partition_cols
    )


def sha256_of(*location_cols: str) -> Column:
    """Compute the SHA-256 of files of any size, joined by a zero byte. Nulls count as empty files."""

    def compute_digests(location_groups: pa.Array) -> pa.Array:
        return pa.array(
            [_sha256(locations) for locations in location_groups.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(compute_digests, TEXT)(F.array(*location_cols))


def with_sha256(files_df: DataFrame) -> DataFrame:
    """Add a ``sha256`` column to a file listing. Files dropped by a later filter are never opened."""
    return repartition_for_io(files_df, "location").withColumn(
        "sha256", sha256_of("location")
    )


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(location)
    return file_system.open_input_file(path)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", location
    ).groups("")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    if base_uri not in _file_systems:
        _file_systems[base_uri] = fs.FileSystem.from_uri(base_uri)
    file_system, base_path = _file_systems[base_uri]
    return file_system, base_path.rstrip("/") + path


def _to_entry(location: str, file_info: fs.FileInfo) -> dict:
    return {
        "location": location,
        "name": file_info.base_name,
        "size_bytes": file_info.size,
        "modified_at": (file_info.mtime_ns or 0) // 1000,
        "is_folder": file_info.type == fs.FileType.Directory,
    }


def _list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["location"].to_pylist():
            file_system, path = _resolve_file_system(folder)
            children = file_system.get_file_info(fs.FileSelector(path))
            entries = [
                _to_entry(f"{folder.rstrip('/')}/{child.base_name}", child)
                for child in children
            ]
            yield pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)


def _sha256(locations: list[str | None]) -> str:
    digest = hashlib.sha256()
    for index, location in enumerate(locations):
        digest.update(b"\0" if index else b"")
        if location:
            with open_file(location) as file:
                while chunk := file.read(_CHUNK_BYTES):
                    digest.update(chunk)
    return digest.hexdigest()
