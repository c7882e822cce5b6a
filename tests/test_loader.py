"""Test the batch loading rules on a dataset small enough to verify by hand."""

import hashlib
import re
import shutil
from datetime import date

import pytest

from starloom.plans import quality, snapshots, star
from starloom.plans.reports import regional_ranking
from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from starloom.sources.published import Draft
from starloom.warehouse import (
    BatchRefused,
    Loader,
    Warehouse,
    csv_batch,
    layers,
    run_reports,
)
from starloom.warehouse.backout import roll_back_batches
from starloom.warehouse.batches import delivery_batches
from starloom.warehouse.comparison import compare_snapshots
from starloom.warehouse.evidence import audit_input_files
from starloom.warehouse.recovery import load_until_interrupted
from tests.awkward import HEADER
from tests.brute_force import upload_hash
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_dataframe,
    list_scratch_dirs,
)

CHANGES_HEADER = "customer_id,region,valid_from"


def make_sale_line(
    order_id,
    day,
    customer,
    quantity,
    price,
    updated_at="2030-02-02",
    product="G1",
    store="T1",
):
    day = f"2030-01-{day:02}" if isinstance(day, int) else day
    return (
        f"{order_id},{day},{customer},{product},{store},{quantity},{price},{updated_at}"
    )


SEED_CSV_LINES = {
    "products": ["product_id,category", "G1,Tools", "G2,"],
    "stores": ["id,name", 'T1,"Depot, ""North""\nside"'],
    "customers": [
        CHANGES_HEADER,
        "K1,Alpha,2030-01-01",
        "K2,Beta,20300101",
        "K3,Gamma,2030-01-01",
    ],
}
FIRST_SALES_BATCH = [
    make_sale_line("N1", 5, "K1", 2, 100, "2030-02-01"),
    make_sale_line("N2", 10, "K1", 1, 300, "2030-02-01"),
    make_sale_line("N3", 7, "K2", 1, 100, "2030-02-01"),
    make_sale_line("N4", 1, "K3", 1, 0, "2030-02-01"),
]
# A correction, a stale version, and a duplicated late-arriving order. The region change restates N2.
SECOND_SALES_BATCH = [
    make_sale_line("N3", 8, "K2", 3, 100),
    make_sale_line("N1", 5, "K1", 9, 100, "2030-01-31"),
    make_sale_line("N5", 9, "K1", 2, 150),
    make_sale_line("N5", 9, "K1", 2, 150),
]
REGION_CHANGES = ["K1,Delta,2030-01-10"]
EXPECTED_RANKING = [
    ("Alpha", 2, 500, 1),
    ("Beta", 1, 300, 2),
    ("Delta", 1, 300, 2),
    ("Gamma", 1, 0, 3),
]


def write(path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def files(directory, sales, changes=None):
    return (
        write(directory / "sales.csv", [HEADER, *sales]),
        changes and write(directory / "changes.csv", [CHANGES_HEADER, *changes]),
    )


def write_seed_files(directory):
    return [
        write(directory / f"{name}.csv", lines)
        for name, lines in SEED_CSV_LINES.items()
    ]


def totals(warehouse):
    return tuple(layers.totals(warehouse.snapshot()).first())


def collect_regional_ranking(snapshot):
    return [
        tuple(row)
        for row in regional_ranking(layers.regional_sales(snapshot)).collect()
    ]


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("scenario")
    warehouse = Warehouse(spark, directory / "warehouse")
    assert warehouse.seed_from_csv(*write_seed_files(directory))
    Loader(warehouse).load_csv(*files(directory / "first", FIRST_SALES_BATCH))
    Loader(warehouse).load_csv(
        *files(directory / "second", SECOND_SALES_BATCH, REGION_CHANGES)
    )
    return directory / "warehouse"


@pytest.fixture
def warehouse(spark, loaded_once, tmp_path):
    """Return an isolated copy of the warehouse with both batches loaded."""
    return Warehouse(spark, shutil.copytree(loaded_once, tmp_path / "warehouse"))


def test_warehouse_state_after_each_batch(warehouse):
    expected_first_ranking = [
        ("Alpha", 2, 500, 1),
        ("Beta", 1, 100, 2),
        ("Gamma", 1, 0, 3),
    ]
    assert collect_regional_ranking(warehouse.snapshot(2)) == expected_first_ranking
    assert collect_regional_ranking(warehouse.snapshot()) == EXPECTED_RANKING
    assert totals(warehouse) == (8, 4, 2, 5, 1100)
    days = warehouse.sql("SELECT day_of_month FROM marts.dim_date")
    assert to_multiset(days) == to_multiset([(1,), (5,), (8,), (9,), (10,)])


def test_sql_resolves_relations_and_binds_parameters(warehouse):
    lookup_sql = """
        SELECT quantity, region, customer_key, 'raw.sales' FROM MARTS.FACT_SALES f
        JOIN marts.dim_customer c USING (customer_key) WHERE order_id = :id"""
    customer_key = hashlib.md5(b"K1|2030-01-10").hexdigest()
    assert to_multiset(warehouse.sql(lookup_sql, {"id": "N2"})) == to_multiset(
        [(1, "Delta", customer_key, "raw.sales")]
    )
    assert warehouse.sql(lookup_sql, {"id": "N2' OR '1' = '1"}).isEmpty()
    stores = warehouse.sql("SELECT * FROM marts.dim_store WHERE store_id = ?", ["T1"])
    assert to_multiset(stores) == to_multiset([("T1", 'Depot, "North"\nside')])
    assert "EqualTo(store_id,T1)" in get_executed_plan(stores) and not stores.isLocal()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT fact_sales.order_id FROM marts.fact_sales",
        "SELECT order_id FROM `marts`.`fact_sales`",
        "SELECT raw.sales FROM (SELECT order_id AS sales FROM staging.sales) raw",
    ],
)
def test_sql_resolves_qualified_and_quoted_identifiers(warehouse, statement):
    assert to_multiset(warehouse.sql(statement)) == to_multiset(
        (f"N{n}",) for n in range(1, 6)
    )


def test_sql_relations_match_dataframe_model(warehouse):
    orders = star.current_orders(warehouse.read(layers.RAW_SALES))
    expected = {
        layers.STAGING: orders,
        layers.DATES: star.date_dimension(orders),
        layers.CUSTOMERS: star.customer_dimension(warehouse.read(layers.HISTORY)),
        layers.FACTS: warehouse.read(layers.FACTS),
    }
    with warehouse.sql_names():
        actual = {name: warehouse.spark.table(name) for name in expected}
    for name, df in expected.items():
        assert (actual[name].dtypes, to_multiset(actual[name])) == (
            df.dtypes,
            to_multiset(df),
        )
    assert not warehouse.spark.catalog.databaseExists("marts")


def test_audit_avoids_shuffle_on_order_id(warehouse):
    plan = get_executed_plan(
        quality.quality_report(layers.read_audit_entries(warehouse.snapshot()))
    )
    assert "Bucketed: true" in plan and not re.search(
        r"Exchange hashpartitioning\(order_id", plan
    )


def test_sql_binds_many_positional_parameters_in_order(warehouse):
    result = warehouse.sql("SELECT /* isn't it? */ '?'" + ", ?" * 12, list(range(12)))
    assert tuple(result.first()) == ("?", *range(12))


def test_seeding_is_idempotent(spark, tmp_path):
    for is_first_run in (True, False):
        warehouse = Warehouse(spark, tmp_path / "warehouse")
        assert warehouse.seed_from_csv(*write_seed_files(tmp_path)) is is_first_run
    assert to_multiset(warehouse.inventory().filter("row_count > 0")) == to_multiset(
        [
            ("marts.dim_product", "table", 2),
            ("marts.dim_store", "table", 1),
            ("raw.customer_history", "table", 3),
            ("marts.dim_customer", "view", 3),
        ]
    )
    assert warehouse.inventory().count() == 9


@pytest.mark.parametrize("extra", ["K1,Beta,20300101", "K9,Beta,2030-1-1"])
def test_invalid_seed_publishes_no_dimensions(spark, tmp_path, extra):
    products, stores, _ = write_seed_files(tmp_path)
    customers = write(tmp_path / "bad.csv", [*SEED_CSV_LINES["customers"], extra])
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with pytest.raises(ValueError, match="raw.customer_history"):
        warehouse.seed_from_csv(products, stores, customers)
    assert warehouse.snapshot().number == 0


def test_identical_content_at_new_path_is_detected_as_replay(warehouse, tmp_path):
    result = Loader(warehouse).load_csv(
        *files(tmp_path, SECOND_SALES_BATCH, REGION_CHANGES)
    )
    contents = [(tmp_path / name).read_text() for name in ("sales.csv", "changes.csv")]
    assert (result.status, result.rows, result.batch_hash) == (
        "replayed",
        0,
        upload_hash(*contents),
    )
    assert warehouse.snapshot().number == 3


def test_reordered_rows_load_again_without_double_counting(warehouse, tmp_path):
    before = warehouse.snapshot()
    assert (
        Loader(warehouse).load_csv(*files(tmp_path, SECOND_SALES_BATCH[::-1])).rows == 4
    )
    diff = compare_snapshots(before, warehouse.snapshot())
    assert diff.facts.isEmpty() and not diff.equal()
    assert diff.counts["raw_sales_rows"] == (8, 12)


def test_changes_only_batch_restates_only_affected_customers(
    warehouse, tmp_path, either_size
):
    before = warehouse.snapshot()
    result = Loader(warehouse).load_csv(*files(tmp_path, [], ["K2,Delta,2030-01-08"]))
    after = warehouse.snapshot()
    assert (result.status, result.rows) == ("loaded", 0)
    assert collect_regional_ranking(after)[0] == ("Delta", 2, 600, 1)
    changed = compare_snapshots(before, after).facts.select("side", "order_id")
    assert to_multiset(changed) == to_multiset([("before", "N3"), ("after", "N3")])
    written = warehouse.spark.read.parquet(
        f"{warehouse.root}/{after.folders[layers.FACTS][-1]}"
    )
    assert written.count() == 1


def test_equivalent_integer_formats_match_and_max_amounts_are_exact(
    warehouse, tmp_path
):
    rows = [
        make_sale_line("N6", 2, "K3", quantity, 10**9)
        for quantity in ("1000000", " +01000000 ")
    ]
    Loader(warehouse, audit_all=False).load_csv(*files(tmp_path, rows))
    assert totals(warehouse) == (10, 4, 3, 6, 10**15 + 1100)


# Each batch has exactly one deliberate error.
REJECTED_BATCH_CASES = {
    "no quantity": ("invalid_sales", [make_sale_line("N6", 5, "K1", 0, 1)], None),
    "no customer": ("invalid_sales", [make_sale_line("N6", 5, "", 1, 1)], None),
    "a zone": (
        "invalid_sales",
        [make_sale_line("N6", 5, "K1", 1, 1, "2030-02-02T00:00Z")],
        None,
    ),
    "two payloads": (
        "batch_conflict",
        [make_sale_line("N6", 5, "K1", n, 1) for n in (1, 2)],
        None,
    ),
    "no region": ("invalid_changes", [], ["K1,,2030-01-20"]),
    "a superseded version": (
        "stored_conflict",
        [make_sale_line("N3", 7, "K2", 5, 100, "2030-02-01")],
        REGION_CHANGES,
    ),
    "a resent change": ("duplicate_history", SECOND_SALES_BATCH[::-1], REGION_CHANGES),
    "a good change too": (
        "quality_gate",
        [make_sale_line("N6", 5, "K9", 1, 1)],
        ["K3,Beta,2030-01-02"],
    ),
}


@pytest.mark.parametrize("case", REJECTED_BATCH_CASES)
def test_rejected_batch_leaves_no_files_behind(warehouse, tmp_path, case):
    status, sales, changes = REJECTED_BATCH_CASES[case]
    paths_before = sorted((tmp_path / "warehouse").rglob("*"))
    with pytest.raises(BatchRefused) as exc_info:
        Loader(warehouse).load_csv(*files(tmp_path, sales, changes))
    assert exc_info.value.status == status
    assert sorted((tmp_path / "warehouse").rglob("*")) == paths_before


def test_rejection_reports_invalid_row_count_per_rule(spark, tmp_path):
    rows = [
        make_sale_line("N6", 5, "K1", quantity, 1) for quantity in (1, 0, -1, "", "2.0")
    ]
    assert csv_batch(spark, *files(tmp_path, rows)).fault_detail == (
        "4 of 5 sales rows are invalid: bad_integer in 1, missing_field in 1, out_of_range in 2"
    )


@pytest.mark.parametrize("audit_all", [True, False])
@pytest.mark.parametrize(
    ("row", "failures"),
    [
        (
            make_sale_line("N6", "2029-12-31", "K1", 1, 100),
            {"missing_customer": 1, "fact_count": 1, "revenue_reconciliation": 100},
        ),
        (make_sale_line("N1", 5, "K9", 2, 100), {"missing_customer": 1}),
        (
            make_sale_line("N6", 5, "K1", 1, 1, product="?", store="?"),
            {"missing_product": 1, "missing_store": 1},
        ),
    ],
)
def test_quality_gate_reports_every_failed_check(
    warehouse, tmp_path, audit_all, row, failures
):
    with pytest.raises(BatchRefused) as exc_info:
        Loader(warehouse, audit_all).load_csv(*files(tmp_path, [row]))
    assert exc_info.value.detail == str(quality.QualityGateFailed(failures))


def test_quality_gate_detects_preexisting_corruption(warehouse, tmp_path):
    with warehouse.draft() as draft:
        fact_df = draft.read(layers.FACTS).filter("order_id = 'N2'")
        draft.upsert(layers.FACTS, fact_df.union(fact_df))
    failures = {"fact_count": 1, "revenue_reconciliation": 300, "duplicate_fact": 1}
    with pytest.raises(BatchRefused) as exc_info:
        Loader(warehouse).load_csv(
            *files(tmp_path, [make_sale_line("N6", 5, "K3", 1, 1)])
        )
    assert exc_info.value.detail == str(quality.QualityGateFailed(failures))


@pytest.mark.parametrize("step", ["append", "upsert", "publish"])
def test_crash_preserves_previous_state_and_retry_succeeds(
    warehouse, tmp_path, monkeypatch, step
):
    batch = csv_batch(
        warehouse.spark,
        *files(tmp_path, [make_sale_line("N6", 5, "K4", 1, 7)], ["K4,Beta,2030-01-02"]),
    )
    original_method = getattr(Draft, step)

    def crash(*args):
        if step != "publish":
            original_method(*args)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Draft, step, crash)
        Loader(warehouse).load(batch)
    assert totals(warehouse) == (8, 4, 2, 5, 1100)
    assert Loader(warehouse).load(batch).status == "loaded"
    assert totals(warehouse) == (9, 5, 3, 6, 1107)


def test_directories_load_as_single_batch(warehouse, tmp_path, either_size):
    write(
        tmp_path / "sales" / "a [1].csv",
        [HEADER, make_sale_line('"N""6,\n"', 5, "K4", 1, 7), ""],
    )
    line_with_extra_field = make_sale_line("N7", 5, "K5", 1, 9) + ",x"
    write(
        tmp_path / "sales" / "more" / "b.csv",
        [f"{HEADER}\r", f"{line_with_extra_field}\r"],
    )
    write(tmp_path / "changes" / "a.csv", [CHANGES_HEADER, "K4,Beta,2030-01-02"])
    long_header = f"valid_from,{'note' * 5000},region,customer_id"
    write(tmp_path / "changes" / "b.csv", [long_header, "20300102,,Beta,K5"])
    loader = Loader(warehouse)
    for status in ("loaded", "replayed"):
        assert (
            loader.load_csv(tmp_path / "sales", tmp_path / "changes").status == status
        )
    added = (
        warehouse.read(layers.FACTS)
        .filter("revenue_cents IN (7, 9)")
        .select("order_id")
    )
    assert to_multiset(added) == to_multiset([('N"6,\n',), ("N7",)])


@pytest.mark.parametrize(
    "header", [[], [""], [HEADER.upper()], ["\ufeff" + HEADER], [HEADER + ",x"]]
)
def test_every_file_in_directory_requires_exact_header(
    spark, tmp_path, either_size, header
):
    write(tmp_path / "good.csv", [HEADER, *FIRST_SALES_BATCH])
    write(tmp_path / "bad.csv", header)
    assert csv_batch(spark, tmp_path).fault == "bad_header"


def test_audit_metrics_are_appended_only_when_verification_passes(warehouse):
    for _ in range(2):
        run_reports.load_and_verify(Loader(warehouse), [], {"fact_rows": 5})
    with pytest.raises(run_reports.VerificationFailed, match="expected_revenue_cents"):
        run_reports.load_and_verify(Loader(warehouse), [], {"revenue_cents": 1})
    metrics = run_reports.read_audit_metrics(warehouse).drop("verified_at")
    assert to_multiset(metrics) == {(5, 1100, 8, 4, 2, 0, True): 2}


@pytest.mark.parametrize(
    ("case", "place"),
    [
        (
            "no customer",
            "line 2 of sales.csv (missing_field): N6|2030-01-05||G1|T1|1|1|2030-02-02",
        ),
        (
            "two payloads",
            "line 3 of sales.csv (batch_conflict): N6|2030-01-05|K1|G1|T1|2|1|",
        ),
        ("no region", "line 2 of changes.csv (empty_attribute): K1||2030-01-20"),
    ],
)
def test_rejection_reports_error_location(warehouse, tmp_path, case, place):
    before = list_scratch_dirs(warehouse.spark)
    with pytest.raises(BatchRefused, match=re.escape(place)):
        Loader(warehouse).load_csv(*files(tmp_path, *REJECTED_BATCH_CASES[case][1:]))
    assert list_scratch_dirs(warehouse.spark) == before


def test_invalid_delivery_reports_error_location(spark):
    def create_feed(fields, delivery_lines):
        schema = ", ".join(
            ["delivery_id long, line_no long", *(f"{f} string" for f in fields)]
        )
        rows = [
            (n, *line)
            for n, lines in enumerate(delivery_lines)
            for line in enumerate(lines or [], 2)
        ]
        return create_dataframe(
            spark, schema, [(n, line_no, *text.split(",")) for n, line_no, text in rows]
        )

    cases = [
        REJECTED_BATCH_CASES[case][1:]
        for case in ("no customer", "two payloads", "no region")
    ]
    sales, changes = zip(*cases, (FIRST_SALES_BATCH, REGION_CHANGES))
    schema = "delivery_id long, source_name string, header_line string"
    deliveries = create_dataframe(
        spark, schema, [(n, f"day {n}", HEADER) for n in range(len(sales))]
    )
    batches = delivery_batches(
        deliveries,
        create_feed(SALES_FIELDS, sales),
        create_feed(CHANGE_FIELDS, changes),
    )
    assert [batch.fault_place for batch in batches] == [
        "line 2 of the sales in day 0 (missing_field): N6",
        "line 3 of the sales in day 1 (batch_conflict): N6",
        "line 2 of the changes in day 2 (empty_attribute): K1",
        "",
    ]


def test_input_file_audit_reports_status_of_every_file_read(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.seed_from_csv(*write_seed_files(landing))
    batches = [
        files(landing / "good", FIRST_SALES_BATCH, REGION_CHANGES),
        files(landing / "bad", ["too,short"]),
    ]
    Loader(warehouse).offer_all(csv_batch(spark, *paths) for paths in batches)
    shutil.copy(landing / "stores.csv", landing / "_copy.csv")
    for name in ("stores.csv", "good/changes.csv"):
        write(landing / name, ["overwritten"])
    audit = audit_input_files(warehouse, str(landing)).collect()
    assert {row.path.partition("landing/")[2]: row.status for row in audit} == {
        "products.csv": "intact",
        "stores.csv": "elsewhere",
        "customers.csv": "intact",
        "good/sales.csv": "intact",
        "good/changes.csv": "lost",
        "bad/sales.csv": "intact",
    }


def test_rolled_back_batch_can_be_reloaded(warehouse, tmp_path):
    loader = Loader(warehouse)
    before = warehouse.snapshot()
    paths = files(
        tmp_path,
        [
            make_sale_line("N1", 5, "K2", 7, 100, "2030-03-01"),
            make_sale_line("N6", 5, "K1", 1, 1),
        ],
    )
    batches = create_dataframe(
        warehouse.spark, "batch_hash string", [(loader.load_csv(*paths).batch_hash,)]
    )
    rolled_back = roll_back_batches(warehouse, batches).select("order_id", "action")
    assert to_multiset(rolled_back) == to_multiset(
        [("N1", "reverted"), ("N6", "deleted")]
    )
    assert compare_snapshots(before, after := warehouse.snapshot()).equal()
    assert roll_back_batches(warehouse, batches).isEmpty()
    assert warehouse.snapshot().number == after.number
    assert loader.load_csv(*paths).status == "loaded"


def test_loads_changes_captured_from_snapshots(warehouse, tmp_path):
    monthly_records = [
        (1, "K8", 'A, "b"'),
        (2, "K8", 'A, "b"'),
        (2, "K9", "C"),
        (4, "K8", " C"),
    ]
    rows = [(date(2030, month, 1), *rest) for month, *rest in monthly_records]
    df = create_dataframe(
        warehouse.spark, "snapshot_date date, customer_id string, region string", rows
    )
    snapshots.write_changes(snapshots.capture_changes(df), tmp_path / "changes")
    Loader(warehouse).load_csv(files(tmp_path, [])[0], tmp_path / "changes")
    history = warehouse.read(layers.HISTORY).filter("customer_id > 'K7'")
    assert to_multiset(
        history.select("valid_from", "customer_id", "region")
    ) == to_multiset([rows[0], *rows[2:]])
    with pytest.raises(ValueError, match="'K9' twice"):
        snapshots.capture_changes(df.union(df.filter("customer_id = 'K9'")))


@pytest.mark.parametrize("commits", [0, 1])
def test_recovery_drill_interrupts_once_even_with_single_valid_batch(
    warehouse, tmp_path, commits
):
    sales = [[make_sale_line(f"M{n}", 5, "K1", 1, 1)] for n in range(commits + 1)]
    batches = [csv_batch(warehouse.spark, *files(tmp_path, rows)) for rows in sales]
    interrupted = load_until_interrupted(Loader(warehouse), batches)
    assert (
        interrupted.batch_hash == batches[-1].batch_hash
        and totals(warehouse)[2] == 2 + commits
    )
    resumed = Loader(warehouse).offer_all(batches)
    assert [result.status for result in resumed] == ["replayed"] * commits + ["loaded"]
