import json

import pytest

from starloom import cli
from tests.support import assert_matches_named_sql
from tests.test_loader import (
    FIRST_SALES_BATCH,
    REGION_CHANGES,
    EXPECTED_RANKING,
    SECOND_SALES_BATCH,
    files,
    write_seed_files,
)


def test_load_check_query_and_compact(spark, tmp_path, capsys):
    def run_cli(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    root = tmp_path / "warehouse"
    first_sales_path, _ = files(tmp_path / "first", FIRST_SALES_BATCH)
    second_batch_args = [
        "--batch",
        *files(tmp_path / "second", SECOND_SALES_BATCH, REGION_CHANGES),
    ]
    exit_code, stdout = run_cli(
        "load",
        root,
        "--seed",
        *write_seed_files(tmp_path),
        "--batch",
        first_sales_path,
        *second_batch_args * 2
    )
    report = json.loads(stdout)
    assert exit_code == 0
    statuses = [(batch["status"], batch["rows"]) for batch in report["batches"]]
    assert statuses == [("loaded", 4), ("loaded", 4), ("replayed", 0)]
    assert [tuple(row.values()) for row in report["regional_sales"]] == EXPECTED_RANKING

    assert (
        run_cli("load", root, "--batch", files(tmp_path / "bad", ["too,short"])[0])[0]
        == 1
    )
    assert run_cli("compact", root, "raw.sales", "marts.fact_sales")[0] == 0
    assert (
        run_cli(
            "check", root, "--expect", "fact_rows=5", "--expect", "raw_sales_rows=8"
        )[0]
        == 0
    )
    assert run_cli("check", root, "--expect", "fact_rows=6")[0] == 1
    lookup_sql = "SELECT revenue_cents FROM marts.fact_sales WHERE order_id = ?"
    assert "|300 " in run_cli("sql", root, lookup_sql, "N3")[1]
    assert "|intact|" in run_cli("inputs", root, tmp_path / "first")[1]
    assert "|missing_field|" in run_cli("faults", tmp_path / "bad")[1]
    assert (
        "|reverted " in run_cli("withdraw", root, report["batches"][1]["batch_hash"])[1]
    )


def test_capture_writes_a_changes_file(spark, tmp_path):
    snapshot_sql = "SELECT DATE '2030-01-01' AS snapshot_date, 'K1' AS customer_id, 'Alpha' AS region"
    spark.sql(snapshot_sql).write.parquet(str(tmp_path / "snapshots"))
    assert (
        cli.main(["capture", str(tmp_path / "snapshots"), str(tmp_path / "changes")])
        == 0
    )
    (changes_file,) = (tmp_path / "changes").glob("*.csv")
    assert changes_file.read_text().splitlines()[1:] == ['"K1","Alpha","2030-01-01"']


def test_stage_and_manifest(spark, tmp_path, capsys):
    files(tmp_path / "landing", FIRST_SALES_BATCH)
    assert cli.main(["stage", str(tmp_path / "area"), str(tmp_path / "landing")]) == 0
    assert "|staged " in capsys.readouterr().out
    assert cli.main(["manifest", str(tmp_path / "landing")]) == 0
    assert "|sales.csv|" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "regional_report", sample_tables, "--output", output_path])
        == 0
    )
    assert_matches_named_sql(
        spark.read.parquet(output_path), "regional_report", sample_tables
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.QUERIES)
