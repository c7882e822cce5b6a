"""Test that CSV parsing is independent of chunk size and that no input file is skipped."""

import hashlib
import os
import random

import pytest

from starloom.plans.uploads import change_records, sales_records
from starloom.queries import intake
from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from starloom.sources.csv_files import read_chunks, read_uploads
from starloom.sources.folders import list_files
from starloom.warehouse import csv_batch
from tests import brute_force
from tests.awkward import HEADER
from tests.support import to_multiset, get_executed_plan, create_dataframe


@pytest.fixture(params=[7, 150, 8 << 20], ids="pieces of {} bytes".format)
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.starloom.csvPieceBytes", request.param)
    return session


def write_landing_files(landing_dir, texts: dict):
    for name, text in texts.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return landing_dir


def make_sale_line(order_id: str, quantity=1) -> str:
    return f"{order_id},2030-01-05,K1,G1,T1,{quantity},100,2030-02-01"


def get_expected_errors(upload):
    def format_record(record):
        return "|".join(value or "" for value in record)

    seen_sales = []
    has_valid_header = brute_force.parse_header(upload.sales_csv) == SALES_FIELDS
    if not has_valid_header:
        yield "sales", 1, "bad_header", None, None
    records = (
        brute_force.parse_records(upload.sales_csv, SALES_FIELDS)
        if has_valid_header
        else []
    )
    for line_no, record in enumerate(records, 2):
        raw_sale, sale = brute_force.Sale(*record), brute_force.to_sale(record)
        conflicting_lines = [
            n
            for n, other in seen_sales
            if sale and brute_force.has_conflicting_versions([other, sale])
        ]
        amounts = [
            brute_force.to_integer(n, -float("inf"), float("inf")) for n in record[5:7]
        ]
        reasons = {
            "missing_field": None in record,
            "bad_date": not brute_force.to_date(raw_sale.order_date),
            "bad_timestamp": not brute_force.to_timestamp(raw_sale.updated_at),
            "bad_integer": None in amounts,
            "out_of_range": not sale,
            "batch_conflict": conflicting_lines,
        }
        for reason in [name for name, applies in reasons.items() if applies][:1]:
            yield "sales", line_no, reason, min(
                conflicting_lines, default=None
            ), format_record(record)
        seen_sales += [(line_no, sale)] * bool(sale)
    for line_no, record in enumerate(
        brute_force.parse_records(upload.changes_csv, CHANGE_FIELDS), 2
    ):
        if not brute_force.to_change(record):
            reason = "empty_attribute" if None in record[:2] else "bad_date"
            yield "changes", line_no, reason, None, format_record(record)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_refusal_report_lists_every_validation_error(
    spark, request, tables, either_size
):
    data_dir = request.getfixturevalue(tables)
    assert to_multiset(intake.upload_refusal_report(spark, data_dir)) == to_multiset(
        (*upload[:2], *error)
        for upload in brute_force.read_uploads_in_order(data_dir)
        for error in get_expected_errors(upload)
    )


def test_edge_case_upload_files_match_reference_rows_errors_and_hashes(
    session, awkward_tables, tmp_path
):
    uploads = {
        f"_{u.upload_id}/.a.csv": u
        for u in brute_force.read_uploads_in_order(awkward_tables)
    }
    sales_dir = write_landing_files(
        tmp_path / "s", {path: u.sales_csv for path, u in uploads.items()}
    )
    changes_dir = write_landing_files(
        tmp_path / "c", {p: u.changes_csv for p, u in uploads.items() if u.changes_csv}
    )
    chunks_df = read_uploads(session, sales_dir, changes_dir)
    record_types = [
        (sales_records, 3, SALES_FIELDS),
        (change_records, 4, CHANGE_FIELDS),
    ]
    for parse_chunks, csv_idx, fields in record_types:
        assert to_multiset(
            parse_chunks(chunks_df, "path", "batch_hash", "line_no")
        ) == to_multiset(
            (path, brute_force.upload_hash(*upload[3:]), line_no, *record)
            for path, upload in uploads.items()
            if fields == CHANGE_FIELDS
            or brute_force.parse_header(upload.sales_csv) == fields
            for line_no, record in enumerate(
                brute_force.parse_records(upload[csv_idx], fields), 2
            )
        )
    report_df = intake.upload_refusal_report(
        session, "", sales_dir=sales_dir, changes_dir=changes_dir
    )
    assert to_multiset(report_df.drop("upload_id")) == to_multiset(
        (path, *error)
        for path, upload in uploads.items()
        for error in get_expected_errors(upload)
    )


def test_chunked_read_matches_whole_file_with_malformed_quoting(session, tmp_path):
    rng = random.Random(0)
    # Build random strings covering every character that is significant in CSV syntax.
    fuzz_inputs = [
        "".join(rng.choices('"""",,\n\n\rab', k=rng.randint(0, 80))) for _ in range(400)
    ]
    texts = {
        str(n): f"region,customer_id,valid_from,{text}"
        for n, text in enumerate(fuzz_inputs)
    }
    chunks_df = read_chunks(
        list_files(session, write_landing_files(tmp_path, texts)), "changes_csv"
    )
    whole_files_df = create_dataframe(
        session, "path string, changes_csv string", texts.items()
    )
    assert to_multiset(change_records(chunks_df, "path")) == to_multiset(
        change_records(whole_files_df, "path")
    )


BATCHES = {
    "line ends in ids": f"{HEADER}\n"
    + make_sale_line('"A\nx"', 1)
    + "\n"
    + make_sale_line('"B\nx"', 9),
    "the same lines reordered": f"{HEADER}\n"
    + make_sale_line('"A\nx"', 9)
    + "\n"
    + make_sale_line('"B\nx"', 1),
    "a record of spaces": f"{HEADER}\n{make_sale_line('A')}\n   \n",
    "a quoted CRLF": f"{HEADER}\r\n" + make_sale_line('"A\r\nx"') + "\r\n",
    "mixed line ends": f"{HEADER}\n"
    + make_sale_line('"A\nx"')
    + f"\r\n{make_sale_line('B')}\r\n",
}


@pytest.mark.parametrize("case", BATCHES)
def test_batch_depends_only_on_file_content(session, tmp_path, case):
    text = BATCHES[case]
    batch = csv_batch(
        session, write_landing_files(tmp_path, {"sales.csv": text}) / "sales.csv"
    )
    sales = [
        brute_force.to_sale(record)
        for record in brute_force.parse_records(text, SALES_FIELDS)
    ]
    assert batch.batch_hash == brute_force.upload_hash(text, None)
    assert batch.fault == brute_force.first_validation_error(SALES_FIELDS, sales, [])
    assert batch.fault or to_multiset(batch.sales) == to_multiset(sales)


def test_batch_skips_only_marker_files_and_hash_ignores_file_names(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv"]
    texts = [f"{HEADER}\n{make_sale_line(name)}\n" for name in names]
    marker_files = {"_SUCCESS": "", ".a.csv.crc": "?"}
    batch = csv_batch(
        spark,
        write_landing_files(tmp_path / "one", dict(zip(names, texts)) | marker_files),
    )
    assert (batch.fault, batch.sales_rows) == (None, 4)
    renamed_batch = csv_batch(
        spark, write_landing_files(tmp_path / "two", dict(zip("zyxw", texts)))
    )
    assert renamed_batch.batch_hash == batch.batch_hash


def test_manifest_includes_hidden_files_and_does_not_open_excluded_files(
    spark, tmp_path
):
    texts = {"pkg/__init__.py": "", "_b.csv": "b", ".deep/.c.sql": "c"}
    write_landing_files(tmp_path, texts | {"gone.parquet": "x"})
    manifest_df = intake.input_manifest(spark, "", folder=str(tmp_path))
    os.remove(tmp_path / "gone.parquet")
    assert to_multiset(manifest_df) == to_multiset(
        (path, len(text), hashlib.sha256(text.encode()).hexdigest())
        for path, text in texts.items()
    )
    assert "LocalTableScan" not in get_executed_plan(manifest_df)


def test_reads_directory_through_viewfs_mount_table(spark, tmp_path):
    texts = {"a b.csv": "x\n1\n", "_late/d.csv": "x\n2\n"}
    write_landing_files(tmp_path / "sales", texts)
    mount_key = "fs.viewfs.mounttable.landing.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    try:
        files = list_files(spark, "viewfs://landing/in/sales")
        assert (
            dict(read_chunks(files, "text").select("path", "text").collect()) == texts
        )
        with pytest.raises(FileNotFoundError):
            list_files(spark, "viewfs://landing/in/changes")
    finally:
        spark._jsc.hadoopConfiguration().unset(mount_key)
