"""Tests for whole-file CSV ingestion, using Python's CSV reader as the reference."""

import hashlib
from itertools import zip_longest

import pytest

from starloom.plans.uploads import change_records, build_manifest, sales_records
from starloom.queries import checks, intake
from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from starloom.sources.csv_files import read_uploads
from starloom.sources.folders import list_files, with_sha256
from starloom.warehouse.intake import CHANGES, LEDGER, SALES, UploadLandingZone
from tests import brute_force
from tests.awkward import HEADER
from tests.support import to_multiset


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sales_records(spark, data_dir):
    assert to_multiset(intake.sales_csv_scan(spark, data_dir)) == to_multiset(
        (upload.upload_id, *record, brute_force.to_sale(record) is not None)
        for upload in brute_force.read_uploads_in_order(data_dir)
        if brute_force.parse_header(upload.sales_csv) == SALES_FIELDS
        for record in brute_force.parse_records(upload.sales_csv, SALES_FIELDS)
    )


def test_change_records(spark, data_dir):
    assert to_multiset(intake.change_csv_scan(spark, data_dir)) == to_multiset(
        (upload.upload_id, *record, brute_force.to_change(record) is not None)
        for upload in brute_force.read_uploads_in_order(data_dir)
        for record in brute_force.parse_records(upload.changes_csv, CHANGE_FIELDS)
    )


def test_header_validation(spark, data_dir):
    def validate_header(header):
        conditions = {
            "no_header": not header,
            "ok": header == SALES_FIELDS,
            "missing_names": not set(SALES_FIELDS) <= set(header),
            "extra_fields": len(header) > len(SALES_FIELDS),
            "wrong_order": True,
        }
        field_pairs = enumerate(zip_longest(header, SALES_FIELDS), 1)
        first_mismatch = next(
            (pos for pos, (actual, expected) in field_pairs if actual != expected), None
        )
        return (
            next(status for status, applies in conditions.items() if applies),
            len(header),
            first_mismatch,
        )

    assert to_multiset(intake.header_contract(spark, data_dir)) == to_multiset(
        (upload.upload_id, *validate_header(brute_force.parse_header(upload.sales_csv)))
        for upload in brute_force.read_uploads_in_order(data_dir)
    )


def test_intake_stages_valid_uploads_once_per_content_hash(
    spark, data_dir, either_size, tmp_path
):
    outcomes = []
    ledger = {}
    all_sales = []
    all_changes = []
    for upload in brute_force.read_uploads_in_order(data_dir):
        header, sales, changes = brute_force.parse_upload(upload)
        digest = brute_force.upload_hash(upload.sales_csv, upload.changes_csv)
        rejection_reason = brute_force.first_validation_error(
            header, sales, changes
        ) or (digest in ledger and "replayed")
        if rejection_reason:
            outcomes.append((*upload[:2], digest, rejection_reason, 0, 0))
            continue
        outcomes.append((*upload[:2], digest, "staged", len(sales), len(changes)))
        ledger[digest] = (digest, upload.source_name, len(sales))
        all_sales += [(*sale, digest) for sale in sales]
        all_changes += [(*change, digest) for change in changes]

    assert to_multiset(
        intake.csv_upload_intake(spark, data_dir, str(tmp_path))
    ) == to_multiset(outcomes)
    landing_zone = UploadLandingZone(spark, tmp_path)
    assert to_multiset(landing_zone.read(SALES)) == to_multiset(all_sales)
    assert to_multiset(landing_zone.read(CHANGES)) == to_multiset(all_changes)
    assert to_multiset(landing_zone.read(LEDGER)) == to_multiset(ledger.values())


def test_conflict_admission_matches_sequential_load(spark, data_dir, either_size):
    accepted, expected = {}, []
    for upload in brute_force.read_uploads_in_order(data_dir):
        header, sales, _ = brute_force.parse_upload(upload)
        if brute_force.first_validation_error(header, sales, []):
            continue
        conflicting_ids = (
            upload_id
            for upload_id, accepted_sales in accepted.items()
            if brute_force.has_conflicting_versions(accepted_sales + sales)
        )
        blocked_by = next(conflicting_ids, None)
        expected.append((upload.upload_id, blocked_by is None, blocked_by))
        if blocked_by is None:
            accepted[upload.upload_id] = sales
    assert to_multiset(
        checks.upload_conflict_admission(spark, data_dir)
    ) == to_multiset(expected)


SALE_LINE = "A,2030-01-05,K1,G1,T1,2,100,2030-02-01"
FILES = {
    "sales/mon.csv": f"{HEADER}\n{SALE_LINE}\n",
    "sales/deep/er/tue [süd] 100%25+.csv": f"{HEADER}\r\n{SALE_LINE}",
    "sales/empty.csv": "",
    "sales/wed_probe.csv": f"{HEADER.upper()}\n{SALE_LINE}\n",
    "changes/mon.csv": "valid_from,customer_id,region\n20300110,K1,Delta\n",
    "changes/stray.txt": "customer_id,region,valid_from\nK2,Beta,2030-01-11\n",
}


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing [1]"
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return root


def test_manifest_includes_nested_and_empty_files(spark, landing):
    assert to_multiset(
        build_manifest(with_sha256(list_files(spark, f"{landing}/")))
    ) == to_multiset(
        (name, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for name, text in FILES.items()
        if name.endswith(".csv") and "probe" not in name
    )


def test_sales_and_changes_dirs_can_be_scanned_independently(spark, landing):
    sales = sales_records(read_uploads(spark, sales_dir=landing / "sales"))
    assert to_multiset(sales) == to_multiset([SALE_LINE.split(",")] * 2)
    changes = change_records(read_uploads(spark, changes_dir=landing / "changes"))
    assert to_multiset(changes) == to_multiset(
        [("K1", "Delta", "20300110"), ("K2", "Beta", "2030-01-11")]
    )


def test_reingesting_same_dirs_is_idempotent(spark, landing, tmp_path):
    landing_zone = UploadLandingZone(spark, tmp_path / "intake")
    for valid_upload_outcome in ("staged", "replayed"):
        outcomes = landing_zone.take_in(
            read_uploads(spark, landing / "sales", landing / "changes")
        )
        assert to_multiset(outcomes.select("outcome")) == {
            (valid_upload_outcome,): 2,
            ("bad_header",): 3,
        }
        assert [
            landing_zone.read(name).count() for name in (SALES, CHANGES, LEDGER)
        ] == [2, 1, 2]
    pair_digest = brute_force.upload_hash(
        FILES["sales/mon.csv"], FILES["changes/mon.csv"]
    )
    assert (pair_digest, "mon.csv", 1) in to_multiset(landing_zone.read(LEDGER))
