"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently
from starloom.sources.files import UniqueFolder, exact_path
from starloom.sources.sizes import is_small

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> UniqueFolder:
    """Return a new scratch folder for this application under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return UniqueFolder(
        spark, f"{checkpoint_dir.rstrip('/')}/starloom-{sc.applicationId}"
    )


class Scratch:
    """Intermediate tables that are deleted together, by ``clear`` or on context manager exit."""

    def __init__(self) -> None:
        self._folders: list[UniqueFolder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.clear()

    def clear(self) -> None:
        while self._folders:
            self._folders.pop().remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back, with truncated lineage and a known size."""
        return _read_with_same_schema(df, self._write(df))

    def keep_split(
        self, df: DataFrame, partition_col: str
    ) -> tuple[DataFrame, Callable[[int], DataFrame]]:
        """Like ``keep``, but partition by ``partition_col`` and also return a per-partition reader."""
        path = self._write(df, partition_col)
        return _read_with_same_schema(df, path), lambda value: _read_with_same_schema(
            df.drop(partition_col), f"{path}/{partition_col}={value}"
        )

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Like ``keep``, but materialize several DataFrames concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, *[partial(self.keep, df) for df in dfs]
        )

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``keep``, but also return the row count."""
        materialized_df = self.keep(df)
        return materialized_df, materialized_df.count()

    def _write(self, df: DataFrame, partition_col: str | None = None) -> str:
        folder = scratch_folder(df.sparkSession)
        owner = _result_scratch.get(self) if self is default_result_scratch else self
        owner._folders.append(folder)
        df.write.parquet(folder.path, partitionBy=partition_col)
        return folder.path


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(exact_path(path))


# Holds the tables backing DataFrames returned to callers. Applications should clear it once they
# are done with those results; otherwise the files remain on storage, like Spark's own checkpoints.
default_result_scratch = Scratch()
_result_scratch: ContextVar[Scratch] = ContextVar("result_owner")


@contextmanager
def unit_of_work() -> Iterator[Scratch]:
    """Provide scratch space for a job that returns no DataFrame, such as a load or a micro-batch.

    Results that operators materialize in this context are also cleaned up, so none accumulate.
    """
    with Scratch() as scratch:
        token = _result_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _result_scratch.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table that can back a result returned to the caller."""
    return default_result_scratch.keep(df)


def materialize_unless_small(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless ``source_df`` is small enough to read again."""
    return df if is_small(source_df) else materialize(df)
