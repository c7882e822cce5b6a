"""Brute-force, in-memory reference implementations of the rules that SQL cannot express."""

import csv
import hashlib
import io
import re
from collections import Counter, defaultdict, namedtuple
from dataclasses import dataclass
from datetime import date, datetime

from starloom.schemas import CHANGE_FIELDS, SALES_FIELDS
from tests.support import read_table_rows

Sale = namedtuple("Sale", SALES_FIELDS)
Change = namedtuple("Change", CHANGE_FIELDS)
Upload = namedtuple("Upload", "upload_id source_name received_at sales_csv changes_csv")

DATE_FORMATS = ["9999-99-99", "99999999"]
TIME_FORMATS = ["99:99", "99:99:99", "999999", "99:99:99.9", "999999.9"]
TIMESTAMP_FORMATS = DATE_FORMATS + [
    d + sep + t for d in DATE_FORMATS for sep in "T " for t in TIME_FORMATS
]

csv.field_size_limit(1 << 30)


def _parse_iso(text, allowed_formats, target_type):
    text_format = re.sub(r"\.9+", ".9", re.sub("[0-9]", "9", text or ""))
    try:
        return (
            target_type.fromisoformat(text) if text_format in allowed_formats else None
        )
    except ValueError:
        return None


def to_date(text):
    return _parse_iso(text, DATE_FORMATS, date)


def to_timestamp(text):
    return (
        None
        if re.search("[T ]24", text or "")
        else _parse_iso(text, TIMESTAMP_FORMATS, datetime)
    )


def to_integer(text, min_value=-(2**31), max_value=2**31 - 1):
    match = re.fullmatch(" *[+-]?[0-9]+ *", text or "")
    return int(text) if match and min_value <= int(text) <= max_value else None


def to_sale(fields) -> Sale | None:
    raw = Sale(*fields)
    sale = raw._replace(
        order_date=to_date(raw.order_date),
        quantity=to_integer(raw.quantity, 1, 10**6),
        unit_price_cents=to_integer(raw.unit_price_cents, 0, 10**9),
        updated_at=to_timestamp(raw.updated_at),
    )
    return None if {None, ""} & set(sale) else sale


def to_change(fields) -> Change | None:
    change = Change(fields[0], fields[1], to_date(fields[2]))
    return change if all(change) else None


def has_conflicting_versions(sales) -> bool:
    return len(set(sales)) > len({(sale.order_id, sale.updated_at) for sale in sales})


def first_validation_error(header, sales, changes) -> str | None:
    if header != SALES_FIELDS:
        return "bad_header"
    if None in sales:
        return "invalid_sales"
    if has_conflicting_versions(sales):
        return "batch_conflict"
    return "invalid_changes" if None in changes else None


def parse_header(text) -> list[str]:
    return next(csv.reader(io.StringIO(text or "", newline="")), [])


def parse_records(text, columns) -> list[tuple]:
    header, *lines = list(csv.reader(io.StringIO(text or "", newline=""))) or [[]]
    padded = [dict(zip(header, line + [""] * len(header))) for line in lines if line]
    return [
        tuple(record.get(column) or None for column in columns) for record in padded
    ]


def read_uploads_in_order(data_dir: str) -> list[Upload]:
    uploads = [Upload(*row) for row in read_table_rows(data_dir, "store_uploads")]
    return sorted(uploads, key=lambda upload: (upload.received_at, upload.upload_id))


def parse_upload(upload: Upload) -> tuple[list, list, list]:
    return (
        parse_header(upload.sales_csv),
        [to_sale(record) for record in parse_records(upload.sales_csv, SALES_FIELDS)],
        [
            to_change(record)
            for record in parse_records(upload.changes_csv, CHANGE_FIELDS)
        ],
    )


def upload_hash(sales_csv: str, changes_csv: str | None) -> str:
    return hashlib.sha256(f"{sales_csv}\0{changes_csv or ''}".encode()).hexdigest()


def find_connected_components(edges) -> set[frozenset]:
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [c for c in components if c not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return set(map(frozenset, components))


@dataclass(frozen=True)
class InMemoryWarehouse:
    """In-memory reference warehouse that recomputes its fact rows on every access."""

    history: tuple = ()
    sales: tuple = ()
    contents: tuple = ()

    def orders(self) -> list[tuple[Sale, Change | None]]:
        history_by_customer = defaultdict(list)
        for record in sorted(self.history, key=lambda r: r.valid_from, reverse=True):
            history_by_customer[record.customer_id].append(record)
        latest_sales = {
            s.order_id: s for s in sorted(self.sales, key=lambda s: s.updated_at)
        }

        def find_effective_record(sale):
            records = history_by_customer[sale.customer_id]
            return next(
                (r for r in records if r.valid_from <= sale.order_date < date.max), None
            )

        return [(sale, find_effective_record(sale)) for sale in latest_sales.values()]

    def facts(self) -> list[tuple]:
        return [
            (
                *sale[:2],
                hashlib.md5(
                    f"{record.customer_id}|{record.valid_from}".encode()
                ).hexdigest(),
                *sale[3:7],
                sale.quantity * sale.unit_price_cents,
                sale.updated_at,
            )
            for sale, record in self.orders()
        ]

    def totals(self) -> tuple:
        facts = self.facts()
        counts = map(len, (self.sales, self.history, self.contents, facts))
        return (*counts, sum(fact[7] for fact in facts))

    def revenue_by(self, key_fn) -> list[tuple]:
        order_counts, revenue_cents = Counter(), Counter()
        for sale, record in self.orders():
            order_counts[key_fn(sale, record)] += 1
            revenue_cents[key_fn(sale, record)] += sale.quantity * sale.unit_price_cents
        return [
            (*group, order_counts[group], revenue_cents[group])
            for group in order_counts
        ]


Step = namedtuple("Step", "delivery_id source_name outcome sales changes state")


def load_deliveries(data_dir: str) -> list[Step]:
    """Load deliveries in order, returning each outcome and the resulting warehouse state."""
    products, stores = (
        dict(read_table_rows(data_dir, name)) for name in ("products", "stores")
    )
    feeds = [read_table_rows(data_dir, name) for name in ("order_feed", "region_feed")]
    state = InMemoryWarehouse(
        tuple(Change(*row[:3]) for row in read_table_rows(data_dir, "customer_history"))
    )
    steps = []
    for delivery_id, source_name, header, _ in sorted(
        read_table_rows(data_dir, "deliveries")
    ):
        content = [
            {row[1]: row[2:] for row in feed if row[0] == delivery_id} for feed in feeds
        ]
        sales = tuple(map(to_sale, content[0].values()))
        changes = tuple(map(to_change, content[1].values()))
        outcome = first_validation_error((header or "").split(","), sales, changes)
        if not outcome:
            next_state = InMemoryWarehouse(
                state.history + changes, state.sales + sales, (*state.contents, content)
            )
            history_keys = {
                (record.customer_id, record.valid_from) for record in next_state.history
            }
            outcome_conditions = {
                "replayed": content in state.contents,
                "stored_conflict": has_conflicting_versions(next_state.sales),
                "duplicate_history": len(history_keys) < len(next_state.history),
                "quality_gate": not all(
                    record and sale.product_id in products and sale.store_id in stores
                    for sale, record in next_state.orders()
                ),
                "loaded": True,
            }
            outcome = next(
                candidate
                for candidate, applies in outcome_conditions.items()
                if applies
            )
            state = next_state if outcome == "loaded" else state
        steps.append(Step(delivery_id, source_name, outcome, sales, changes, state))
    return steps
