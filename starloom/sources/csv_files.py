"""Read CSV files of any size in chunks, each of which is a self-contained CSV document.

A chunk contains the file's header and the records that start within one byte range. All chunks are
parsed by the expressions in ``functions.csv_text``, so the same grammar applies at every file size.

A newline inside quotes does not end a record, and a task cannot tell whether its range starts
inside quotes. Each range therefore computes its final quote state for both possible initial states,
and the results are chained in file order. This makes any file splittable.
"""

import io
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.csv_text import data_records, split_fields
from starloom.operators.merge import union_by_name
from starloom.session import get_tuning_option
from starloom.sources.folders import (
    list_files,
    open_file,
    sha256_of,
    repartition_for_io,
)
from starloom.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Options for Spark's CSV writer: escape quotes by doubling them and preserve whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A quote left unclosed after this many bytes fails the job with an error that names the file.
MAX_QUOTED_BYTES = 256 << 20

# Matches complete lines with no unclosed quoted field. Only a quote at a field's start opens one.
_CLOSED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')


def read_chunks(files_df: DataFrame, text_col: str) -> DataFrame:
    """Read the listed files into ``text_col``, with one row per chunk, indexed by ``piece``.

    ``records_before`` counts the data records in the file's earlier chunks. Every file has a
    chunk 0, which is empty if the file is empty or its ``location`` is null.
    """
    chunk_bytes = get_tuning_option(files_df.sparkSession, "csvPieceBytes")
    last_chunk_index = F.expr(f"greatest(size_bytes - 1, 0) div {chunk_bytes}")
    chunks_df = files_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_chunk_index))
    )
    start = F.col("piece") * chunk_bytes
    chunk_range = F.struct(
        "location", start.alias("start"), (start + chunk_bytes).alias("end")
    )
    non_final_range = F.when(F.col("piece") < last_chunk_index, chunk_range)
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Each range either resets the quote state to a fixed value, preserves it, or toggles it.
    toggle_count = F.coalesce(
        F.sum(F.expr("int(ends[0] > ends[1])")).over(preceding_window), F.lit(0)
    )
    last_reset = F.last(
        F.expr("if(ends[0] = ends[1], ends[0] + flips, NULL)"), True
    ).over(preceding_window)
    quote_states_df = (
        repartition_for_io(chunks_df, "path", "piece")
        .withColumn(
            "ends",
            _map_byte_ranges(_end_quote_states, pa.list_(pa.int32()), non_final_range),
        )
        .withColumn("flips", toggle_count)
        .withColumn(
            "quoted", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
        )
    )

    def read_range(byte_range: Column) -> Column:
        return _map_byte_ranges(
            _read_chunk, pa.binary(), byte_range.withField("quoted", F.col("quoted"))
        )

    record_counts_df = (
        repartition_for_io(quote_states_df, "path", "piece")
        .withColumn(
            "records", F.size(data_records(read_range(non_final_range).cast("string")))
        )
        .withColumn(
            "records_before",
            F.coalesce(F.sum("records").over(preceding_window), F.lit(0)),
        )
    )
    # Wrap the read in a generator so that downstream filters cannot cause it to be re-evaluated.
    chunk_text = F.explode(F.array(read_range(chunk_range).cast("string"))).alias(
        text_col
    )
    return repartition_for_io(record_counts_df, "path", "piece").select(
        *chunks_df.columns, "records_before", chunk_text
    )


def read_by_position(files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Read the listed CSV files as string columns named by position, skipping their header rows."""
    records_df = read_chunks(files_df, "text").select(
        F.explode(data_records(F.col("text")))
    )
    return records_df.select(split_fields(F.col("col")).alias("fields")).selectExpr(
        *[
            f"nullif(get(fields, {index}), '') AS {name}"
            for index, name in enumerate(column_names)
        ]
    )


def read_uploads(
    spark: SparkSession, sales_dir: str | None = None, changes_dir: str | None = None
) -> DataFrame:
    """Read CSV folders as upload chunks, in the layout of ``plans.uploads.uploads_to_chunks``.

    An upload's ``received_at`` is the modification time of its sales file. Each changes file is
    paired with the sales file at the same relative path. An unmatched changes file produces an
    upload with an empty sales file, so that it is rejected rather than silently ignored.
    """
    dirs_by_kind = {"sales": sales_dir, "changes": changes_dir}
    if not any(dirs_by_kind.values()):
        raise ValueError(
            "Name a folder of sales files, a folder of changes files, or both"
        )
    files_df = union_by_name(
        *[
            list_files(spark, path).withColumn("kind", F.lit(kind))
            for kind, path in dirs_by_kind.items()
            if path
        ]
    )
    file_struct = "struct(location, size_bytes, modified_at)"
    paired_df = files_df.groupBy("path", "name").agg(
        *[
            F.expr(f"max(if(kind = '{kind}', {file_struct}, NULL)) AS {kind}")
            for kind in dirs_by_kind
        ]
    )
    uploads_df = materialize(
        repartition_for_io(paired_df, "name", "path").select(
            F.xxhash64("path").alias("upload_id"),
            F.col("name").alias("source_name"),
            F.expr(
                "coalesce(sales.modified_at, TIMESTAMP_NTZ '1970-01-01') AS received_at"
            ),
            sha256_of("sales.location", "changes.location").alias("batch_hash"),
            "path",
            *dirs_by_kind,
        )
    )
    chunk_dfs = [
        read_chunks(uploads_df.select("*", f"{kind}.*"), f"{kind}_csv")
        for kind in dirs_by_kind
    ]
    return union_by_name(*chunk_dfs).drop(
        *dirs_by_kind, "location", "size_bytes", "modified_at"
    )


def _map_byte_ranges(read_fn, return_type: pa.DataType, byte_range: Column) -> Column:
    """Call ``read_fn`` with each ``byte_range``'s fields, holding one result in memory at a time."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for fields in batch.to_pylist():
                yield pa.array([fields and read_fn(**fields)], return_type)

    return F.arrow_udf(
        map_batches, "binary" if return_type == pa.binary() else "array<int>"
    )(byte_range)


def _ends_inside_quotes(lines: bytes, quoted: bool) -> bool:
    return not _CLOSED_QUOTES_PATTERN.fullmatch(b'"' * quoted + lines)


def _read_lines(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline(end - start + 1)
    lines = file.read(end - file.tell())
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines


def _read_rest_of_record(file: io.BufferedIOBase, location: str) -> bytes:
    """Read to the end of the current record, starting from a line that begins inside quotes."""
    remainder = bytearray()
    for line in iter(file.readline, b""):
        remainder += line
        if not _ends_inside_quotes(line, True):
            break
        if len(remainder) > MAX_QUOTED_BYTES:
            raise ValueError(f"A quote in {location} is never closed")
    return bytes(remainder)


def _end_quote_states(location: str, start: int, end: int) -> list[int]:
    """Return whether a range's lines end inside quotes, for an unquoted and a quoted start."""
    with io.BufferedReader(open_file(location)) as file:
        lines = _read_lines(file, start, end)
    return [int(_ends_inside_quotes(lines, quoted)) for quoted in (False, True)]


def _read_chunk(location: str | None, start: int, end: int, quoted: bool) -> bytes:
    if location is None:
        return b""

    def read_records(start: int, end: int, quoted: bool) -> bytes:
        lines = _read_lines(file, start, end)
        if quoted:
            lines = lines[len(_read_rest_of_record(io.BytesIO(lines), location)) :]
        return (
            lines + _read_rest_of_record(file, location)
            if _ends_inside_quotes(lines, False)
            else lines
        )

    with io.BufferedReader(open_file(location)) as file:
        records = read_records(start, end, quoted)
        return read_records(0, 1, False) + records if start and records else records
