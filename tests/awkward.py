"""Small synthetic tables with ties, boundary values, skewed keys and malformed text.

Values are sampled from small pools, so rows collide in every way the rules distinguish.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS

HEADER = ",".join(SALES_FIELDS)

PRODUCTS = [
    ("P1", "Tools"),
    ("P2", None),
    ("p-2", ""),
    ("P3", 'Tea, "fine"'),
    ("P 4", "Tools"),
]
STORES = [("S1", "Depot"), ("S2", "Depot"), ("S3", None), ("S4", " two\nlines\\ ")]
REGIONS = [
    "North",
    "north",
    "North ",
    "Süd",
    "Su\u0308d",
    'A "B", C',
    "\U0001f30d",
    "\uff21",
]
DAYS = [
    date(2025, 3, 1) + timedelta(n) for n in (0, 1, 2, 8, 9, 30, 31, 61, 190, 213, 214)
]
EXTREME_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2014, 2, 28),
    date(9999, 12, 31),
]
TIMESTAMPS = [
    datetime(2025, 3, 2, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30, 0, 500_000),
]
ARRIVALS = [
    datetime(2023, 5, 5),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 9, 30, 23, 59, 59, 999_999),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
]
INVALID_VALUES = {
    1: [
        "2025",
        "2025-3-1",
        "2025-02-30",
        " 2025-03-01",
        "2025-03-01\n",
        "0000-01-01",
        "2025-0301",
    ],
    5: [
        "0",
        "-1",
        "1000001",
        "2.0",
        "1_0",
        "\t2",
        " ",
        "+",
        "\u0662",
        "9" * 40,
        "NULL",
    ],
    6: ["-1", "1000000001", "4294967297", "1e3", "€5", "- 1"],
    7: [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30+99",
        "20250309T023000.5-0800",
        "2025-02-30T02:30:00Z",
        "2025-03-09Z",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:60",
        "2025-03-09T0230",
        "2025-03-09T02:3000",
        "2025-03-09T02:30.5",
        "2025-03-09T02:30:00.",
        "2025-03-09T",
    ],
}


def csv_text(header, records, line_terminator="\n", quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    versions = _generate_versions(rng)
    deliveries, order_feed, region_feed = _generate_deliveries(rng, versions)
    batch_ids = [row[8] for row in versions]
    return {
        "products": PRODUCTS,
        "stores": STORES,
        "customer_history": _generate_history(rng),
        "order_versions": versions,
        "batch_ledger": [
            (f"b{n}", "f.csv", batch_ids.count(f"b{n}") + n % 2) for n in range(2, 9)
        ],
        "deliveries": deliveries,
        "order_feed": order_feed,
        "region_feed": region_feed,
        "store_uploads": _generate_uploads(rng),
        "order_reversals": _generate_reversals(rng, versions),
        "lineitem": _generate_lines(rng),
    }


def _generate_history(rng) -> list[tuple]:
    dates_by_customer = {
        "WALK-IN": [DAYS[0] + timedelta(3 * n) for n in range(70)] + [date(1, 1, 1)]
    }
    dates_by_customer |= {
        f"C{n}": rng.sample(DAYS + EXTREME_DATES, rng.randint(1, 5)) for n in range(30)
    }
    dates_by_customer |= {"c-1": [DAYS[0]], "STEADY": [DAYS[0]]}
    return [
        (customer, rng.choice(REGIONS[:2] + REGIONS), valid_from, rng.choice(ARRIVALS))
        for customer, dates in dates_by_customer.items()
        for valid_from in dates
    ]


def _generate_sale(rng, order_id: str) -> tuple:
    return (
        order_id,
        rng.choice(DAYS * 3 + EXTREME_DATES),
        rng.choice(
            ["WALK-IN", f"C{rng.randrange(34)}", f"C{rng.randrange(34)}", "c 1"]
        ),
        rng.choice(["P1", "P1", "P1", "P2", "P3", "p1", "P-2", "é"]),
        rng.choice(["S1", "S1", "S2", "S3", "S4", "s 1", "S9"]),
        rng.choice([1, 1, 2, 2, 7, 1_000_000]),
        rng.choice([0, 10, 100, 100, 100, 101, 1000, 1_000_000_000]),
        rng.choice(TIMESTAMPS),
    )


def _generate_versions(rng) -> list[tuple]:
    sales = [
        _generate_sale(rng, f"{rng.choice('OOo')}{rng.randrange(120)}")
        for _ in range(330)
    ]
    sales += [
        _generate_sale(rng, order_id) for order_id in ("O1 ", "\U0001f30d", "\uff21")
    ]
    for step in range(160):
        sale = _generate_sale(rng, "HOT")
        updated_at = TIMESTAMPS[1] + timedelta(microseconds=step // 2)
        sales.append((*sale[:2], "STEADY", *sale[3:7], updated_at))
    rows = {}
    for sale in sales + rng.sample(sales, 60):
        batch_id = f"b{rng.randrange(6)}"
        rows.setdefault(
            (sale[0], sale[7], batch_id), (*sale, batch_id, rng.choice(ARRIVALS))
        )
    rows = list(rows.values())
    return rows + rng.sample(rows, 40) + rows[:1] * 50


def _format_sale_randomly(rng, sale: tuple) -> list:
    """Serialize a sale's fields to strings, choosing randomly among equivalent formats."""
    order_id, order_date, customer, product, store, quantity, price, updated_at = sale
    iso_ts = updated_at.isoformat(timespec="microseconds")
    ts_variants = [
        updated_at.isoformat(),
        iso_ts + "999",
        iso_ts.replace("T", " "),
        iso_ts.replace(":", ""),
    ]
    ts_variants.append(iso_ts.replace("-", ""))
    if not updated_at.microsecond:
        ts_variants.append(iso_ts[:16] if updated_at.hour else iso_ts[:10])
    return [
        order_id,
        rng.choice([order_date.isoformat(), order_date.isoformat().replace("-", "")]),
        customer,
        product,
        store,
        rng.choice(["{}", "+{}", " {} ", "0" * 30 + "{}"]).format(quantity),
        rng.choice(["{}", "0{}", "{}" if price else "-{}"]).format(price),
        rng.choice(ts_variants),
    ]


def _generate_valid_sale(
    rng, order_id: str, updated_at: datetime, customer: str | None = None
) -> tuple:
    customer = customer or rng.choice(["WALK-IN", "STEADY", "c-1"])
    return (
        order_id,
        rng.choice(DAYS),
        customer,
        "P1",
        "S3",
        rng.randint(1, 9),
        250,
        updated_at,
    )


def _generate_deliveries(rng, versions: list[tuple]) -> tuple[list, list, list]:
    def format_sales(sales) -> list[list]:
        return [_format_sale_randomly(rng, sale) for sale in sales]

    initial_sales = [
        _generate_valid_sale(rng, f"N{n}", TIMESTAMPS[1]) for n in range(40)
    ]
    amended_sales = format_sales(
        _generate_valid_sale(rng, f"N{n}", TIMESTAMPS[n % 2 * 2]) for n in range(30, 50)
    )
    amended_sales += amended_sales[:1] * 30
    region_changes = [["STEADY", "Süd", "20250309"], ["NEW", "  ", "2025-03-01"]]
    unmatched_sales = format_sales(
        [_generate_valid_sale(rng, "N1", TIMESTAMPS[4], "LATER")]
    )
    superseded_sales = format_sales(
        [_generate_valid_sale(rng, "N2", TIMESTAMPS[0], "NOBODY")]
    )
    dirty_sales = format_sales(
        _generate_sale(rng, f"O{rng.randrange(160)}") for _ in range(220)
    )
    dirty_sales += format_sales(
        row[:8] for row in rng.sample(versions, 90) + versions[:1] * 40
    )
    for index in range(len(SALES_FIELDS)):
        for value in [None, "", *INVALID_VALUES.get(index, [])]:
            dirty_sales.append(_format_sale_randomly(rng, _generate_sale(rng, "O5")))
            dirty_sales[-1][index] = value
    dirty_changes = [
        [
            rng.choice(["WALK-IN", "C33", "C1", "", None]),
            rng.choice([*REGIONS, ""]),
            valid_from,
        ]
        for valid_from in [
            "2025-03-01",
            "20250301",
            "2025-03-02",
            "0001-01-01",
            *INVALID_VALUES[1],
            None,
        ]
        * 6
    ]
    payloads = [
        (HEADER, format_sales(initial_sales), []),
        (HEADER, amended_sales, region_changes),
        (HEADER, amended_sales, region_changes),
        (HEADER, amended_sales[::-1], region_changes),
        (HEADER, amended_sales[::-1], []),
        (HEADER.upper(), amended_sales, []),
        (None, [], []),
        (HEADER, dirty_sales, dirty_changes),
        (
            HEADER,
            format_sales([initial_sales[0], (*initial_sales[0][:6], 1, TIMESTAMPS[1])]),
            dirty_changes[:9],
        ),
        (HEADER, [], dirty_changes[:12]),
        (
            HEADER,
            format_sales([(*initial_sales[31][:6], 1, TIMESTAMPS[1])]),
            region_changes,
        ),
        (HEADER, unmatched_sales, [["c-1", "North", "2025-03-03"]]),
        (HEADER, superseded_sales, [["LATER", "north", "2025-01-01"]]),
        (HEADER, unmatched_sales, [["c-1", "North", "2025-03-03"]]),
        (HEADER, [], [["WALK-IN", "Süd", "2025-03-02"]]),
    ]
    deliveries, order_feed, region_feed = [], [], []
    for i, (header, sales, changes) in enumerate(payloads):
        deliveries.append((i * 2, f"file {i % 9}.csv", header, ARRIVALS[-1]))
        order_feed += [(i * 2, 2 * line, *row) for line, row in enumerate(sales)]
        region_feed += [(i * 2, 2 * line, *row) for line, row in enumerate(changes)]
    order_feed.append((99, 1, *unmatched_sales[0]))
    return deliveries[::-1], rng.sample(order_feed, len(order_feed)), region_feed


def _generate_uploads(rng) -> list[tuple]:
    def make_sale(order_id: str, quantity: int) -> list:
        customer = 'a,"b"\r\nc\\'
        return _format_sale_randomly(
            rng, (order_id, DAYS[0], customer, "P1", "NULL", quantity, 5, TIMESTAMPS[2])
        )

    def make_csv(records, header=SALES_FIELDS) -> str:
        csv_options = rng.choice(["\n", "\r\n"]), rng.choice(
            [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        )
        return csv_text(header, records, *csv_options)

    sale = make_sale("U", 1)
    chained_conflicts = [
        make_csv([make_sale(f"K{n}", 1), make_sale(f"K{n + 1}", 2)]) for n in range(15)
    ]
    hot_key_files = [
        make_csv([make_sale(f"R{rng.randrange(4)}", rng.randint(1, 3))] * 2)
        for _ in range(20)
    ]
    sales_files = chained_conflicts + hot_key_files + [make_csv([sale])] * 15
    sales_files += ["", "\n" + HEADER, HEADER, HEADER + "\r\n\r\n\n"]
    sales_files += ["\ufeff" + HEADER, HEADER + " "]
    sales_files += [
        HEADER + "\n \n",
        HEADER + '\n""',
        HEADER + ",",
        '""\n',
        make_csv([sale]).rstrip(),
    ]
    invalid_headers = [SALES_FIELDS[::-1], SALES_FIELDS[:7], SALES_FIELDS * 2]
    sales_files += [make_csv([sale], header) for header in invalid_headers]
    sales_files += [
        make_csv([sale[:5], [], sale]),
        make_csv([sale + ["x" * 100_000, '"' * 20_001]]),
    ]
    sales_files += [
        make_csv([sale, make_sale("U", 2)]),
        make_csv([[*sale[:5], "0", *sale[6:]]]),
    ]
    change = ["C1", 'Old "Fen",\nUpper', "2025-03-01"]
    changes_files = [
        "",
        csv_text(CHANGE_FIELDS, []),
        csv_text(CHANGE_FIELDS, [change, [], change], "\r\n"),
        csv_text(["note\nmore", *CHANGE_FIELDS[::-1]], [["x,\\", *change[::-1]]]),
        csv_text(["region", *CHANGE_FIELDS], [["first", *change, "surplus"]]),
        csv_text([*CHANGE_FIELDS, "region"], [change]),
        csv_text(["Customer_id", "region", "valid_from"], [change]),
        csv_text(CHANGE_FIELDS, [["C1", " ", "2025-3-1"], ["", "x", "20250301"]]),
        "\n" + csv_text(CHANGE_FIELDS, [change]),
    ]
    payloads = [(text, None) for text in sales_files] + [
        (HEADER, text) for text in changes_files
    ]
    return [
        (
            1000 - i,
            rng.choice(
                [
                    "a.csv",
                    "b (süd).csv",
                    "c.CSV",
                    "probe.csv",
                    "Probe.py",
                    "rollback.sql",
                ]
            ),
            ARRIVALS[0] + timedelta(min(i, 15) + i // 4),
            *payload,
        )
        for i, payload in enumerate(payloads)
    ]


def _generate_reversals(rng, versions: list[tuple]) -> list[tuple]:
    events = [
        (
            event_id,
            rng.choice([rng.choice(versions)[0]] * 6 + ["unknown", None]),
            rng.choice(["return", "return", "delete", "Delete", None]),
            rng.choice([None, -3, 0, 1, 1, 2**31 - 1]),
            rng.choice([*TIMESTAMPS, None]),
        )
        for event_id in range(250)
    ]
    return events + rng.sample(events, 80)


def _generate_lines(rng) -> list[tuple]:
    return [
        (
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            rng.choice([1, 1, 2, None]),
            rng.choice([*TIMESTAMPS[:3], None]),
            rng.choice([5, 5, 5, None]),
            7,
            rng.choice([float("nan"), float("nan"), 2.5, None]),
        )
        for _ in range(400)
    ]
