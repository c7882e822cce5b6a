"""Load, check and query a retail star schema on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import quality, refusals, snapshots, uploads
from starloom.queries import (
    checks,
    estimates,
    intake,
    late_data,
    loads,
    model,
    revenue,
    streams,
)
from starloom.schemas import TEXT, schema
from starloom.session import build_session
from starloom.sources.csv_files import read_uploads
from starloom.sources.folders import list_files, with_sha256
from starloom.sources.literals import literal_frame
from starloom.sources.scratch import default_result_scratch
from starloom.sources.tables import read_tables
from starloom.warehouse import (
    Loader,
    Warehouse,
    csv_batch,
    delivery_batches,
    layers,
    run_reports,
)
from starloom.warehouse.backout import roll_back_batches
from starloom.warehouse.evidence import audit_input_files
from starloom.warehouse.intake import UploadLandingZone
from starloom.warehouse.loader import LOADED, REPLAYED

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (loads, model, intake, checks, late_data, revenue, streams, estimates)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}


def _write_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Set the warehouse up if it is new, offer batches in order, and write the run's report."""
    warehouse = Warehouse(spark, options.warehouse)
    batches = []
    if options.seed:
        warehouse.seed_from_csv(*options.seed)
    if options.tables:
        warehouse.seed(*read_tables(spark, options.tables, *loads.SEED_TABLES))
        batches += delivery_batches(
            *read_tables(spark, options.tables, *loads.DELIVERY_TABLES)
        )
    batches += [csv_batch(spark, *paths) for paths in options.batch]

    loader = Loader(warehouse, audit_all=options.audit == "all")
    if options.verify:
        report = run_reports.load_and_verify(loader, batches, dict(options.expect))
    else:
        results = loader.offer_all(batches)
        report = run_reports.build_report(warehouse.snapshot(), results)
    run_reports.write_report(warehouse, report)
    print(json.dumps(report, indent=2))
    return int(
        any(batch["status"] not in (LOADED, REPLAYED) for batch in report["batches"])
    )


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Hold the stored tables to the six checks and to any expected totals."""
    state = Warehouse(spark, options.warehouse).snapshot()
    entries = layers.read_audit_entries(state)
    totals = layers.totals(state)
    results = quality.expectation_report(
        entries, totals, dict(options.expect)
    ).collect()
    print(json.dumps([row.asDict() for row in results], indent=2))
    return int(not all(row.passed for row in results))


def sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a SQL query over the warehouse's tables and views."""
    return _write_result(
        Warehouse(spark, options.warehouse).sql(options.text, options.values), options
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite tables that lie in many small folders, and list the folders no longer needed."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.draft() as draft:
        for name in options.tables:
            draft.compact(name)
    print(*warehouse.unused_folders(), sep="\n")
    return 0


def stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take in a folder of many sales files at once, and give each one's outcome."""
    files = read_uploads(spark, options.sales, options.changes)
    return _write_result(UploadLandingZone(spark, options.area).take_in(files), options)


def manifest(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the size and SHA-256 of the input files below a folder."""
    return _write_result(
        uploads.build_manifest(with_sha256(list_files(spark, options.folder))), options
    )


def faults(spark: SparkSession, options: argparse.Namespace) -> int:
    """List every faulty header and record in a folder of sales files, and in one of changes."""
    files = read_uploads(spark, options.sales, options.changes)
    return _write_result(
        refusals.find_record_errors(files, default_result_scratch), options
    )


def inputs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Say which of the files that the warehouse has read are still unchanged below a folder."""
    return _write_result(
        audit_input_files(Warehouse(spark, options.warehouse), options.folder), options
    )


def withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take batches back out of the warehouse, and list the orders that lose rows."""
    batches = literal_frame(spark, zip(options.hashes), schema(batch_hash=TEXT))
    return _write_result(
        roll_back_batches(Warehouse(spark, options.warehouse), batches), options
    )


def capture(spark: SparkSession, options: argparse.Namespace) -> int:
    """Turn a table of full customer snapshots into a new folder of changes files."""
    changes = snapshots.capture_changes(spark.read.parquet(options.snapshots))
    snapshots.write_changes(changes, options.changes)
    return 0


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the ready-made queries over a folder of input tables."""
    stored_in = {"root": options.root} if getattr(options, "root", None) else {}
    return _write_result(
        QUERIES[options.name](spark, options.tables, **stored_in), options
    )


def _expectation(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    if name not in quality.TOTALS or not value.isdecimal():
        raise argparse.ArgumentTypeError(
            f"use TOTAL=NUMBER, with one of {quality.TOTALS}"
        )
    return name, int(value)


def _build_parser() -> argparse.ArgumentParser:
    located, expecting, showing = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    located.add_argument("warehouse", help="the warehouse's folder, as a path or URI")
    expecting.add_argument(
        "--expect",
        type=_expectation,
        action="append",
        default=[],
        metavar="TOTAL=NUMBER",
    )
    showing.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    showing.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        own.set_defaults(run=run)
        return own

    own = command(load, located, expecting)
    own.add_argument("--seed", nargs=3, metavar=("PRODUCTS", "STORES", "CUSTOMERS"))
    own.add_argument(
        "--batch",
        nargs="+",
        action="append",
        default=[],
        metavar=("SALES", "CHANGES"),
        help="a sales CSV file or folder, and optionally its changes; may be repeated",
    )
    own.add_argument(
        "--tables", help="a folder of input tables, with seeds and deliveries"
    )
    own.add_argument("--audit", choices=["all", "affected"], default="all")
    own.add_argument(
        "--verify", action="store_true", help="replay the run and keep the evidence"
    )

    command(check, located, expecting)

    own = command(sql, located, showing)
    own.add_argument("text")
    own.add_argument("values", nargs="*", help="values for the query's ? markers")

    own = command(compact, located)
    own.add_argument(
        "tables", nargs="+", choices=[*layers.MODEL_TABLES, *layers.SIDE_TABLES]
    )

    own = command(stage, showing)
    own.add_argument("area", help="the folder of the staged tables")
    own.add_argument("sales")
    own.add_argument("changes", nargs="?")

    command(manifest, showing).add_argument("folder")

    own = command(faults, showing)
    own.add_argument("sales")
    own.add_argument("changes", nargs="?")

    command(inputs, located, showing).add_argument("folder")
    command(withdraw, located, showing).add_argument(
        "hashes", nargs="+", metavar="BATCH_HASH"
    )

    own = command(capture)
    own.add_argument(
        "snapshots", help="Parquet with snapshot_date, customer_id and region"
    )
    own.add_argument("changes")

    names = command(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in QUERIES.items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        own = names.add_parser(name, help=summary, parents=[showing])
        own.add_argument("tables", help="the folder of input tables")
        if "root" in inspect.signature(function).parameters:
            own.add_argument("--root", help="where the query keeps its stored tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a batch was refused or a check failed."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if any(len(paths) > 2 for paths in getattr(options, "batch", [])):
        parser.error("--batch takes a sales path and at most one changes path")
    if options.run is load and options.expect and not options.verify:
        parser.error("--expect needs --verify")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    with default_result_scratch:
        return options.run(build_session(), options)
