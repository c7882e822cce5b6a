"""Column lists and declared schemas. Nothing in the library infers a schema from data.

Timestamps are timezone-naive UTC, and monetary amounts are integer cents.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SALES = schema(
    order_id=TEXT,
    order_date=DATE,
    customer_id=TEXT,
    product_id=TEXT,
    store_id=TEXT,
    quantity=INT,
    unit_price_cents=INT,
    updated_at=TIMESTAMP_NTZ,
)
RAW_SALES = schema(SALES, batch_hash=TEXT)
HISTORY = schema(customer_id=TEXT, region=TEXT, valid_from=DATE)
CUSTOMER_DIMENSION = schema(schema(customer_key=TEXT), HISTORY, valid_to=DATE)
DATE_DIMENSION = schema(
    date_key=DATE, calendar_year=INT, calendar_month=INT, day_of_month=INT
)
PRODUCTS = schema(product_id=TEXT, category=TEXT)
STORES = schema(store_id=TEXT, store_name=TEXT)
LEDGER = schema(batch_hash=TEXT, source_name=TEXT, row_count=LONG)
FACTS = schema(
    order_id=TEXT,
    date_key=DATE,
    customer_key=TEXT,
    product_id=TEXT,
    store_id=TEXT,
    quantity=INT,
    unit_price_cents=INT,
    revenue_cents=LONG,
    updated_at=TIMESTAMP_NTZ,
)

SALES_FIELDS = SALES.fieldNames()
CHANGE_FIELDS = HISTORY.fieldNames()
FACT_FIELDS = FACTS.fieldNames()

# VERSION_KEY identifies an order version; PAYLOAD_FIELDS are its non-key columns.
VERSION_KEY = ["order_id", "updated_at"]
PAYLOAD_FIELDS = [name for name in SALES_FIELDS if name not in VERSION_KEY]
# An order's current version is the stored row that sorts highest by these columns.
VERSION_ORDER = ["updated_at", "batch_hash"]

SALES_TEXT = schema(**dict.fromkeys(SALES_FIELDS, TEXT))
CHANGES_TEXT = schema(**dict.fromkeys(CHANGE_FIELDS, TEXT))
FEED_POSITION = schema(delivery_id=LONG, line_no=LONG)

INPUT_TABLES = {
    "products": PRODUCTS,
    "stores": STORES,
    "order_versions": schema(RAW_SALES, loaded_at=TIMESTAMP_NTZ),
    "customer_history": schema(HISTORY, loaded_at=TIMESTAMP_NTZ),
    "batch_ledger": LEDGER,
    "deliveries": schema(
        delivery_id=LONG, source_name=TEXT, header_line=TEXT, received_at=TIMESTAMP_NTZ
    ),
    "order_feed": schema(FEED_POSITION, SALES_TEXT),
    "region_feed": schema(FEED_POSITION, CHANGES_TEXT),
    "store_uploads": schema(
        upload_id=LONG,
        source_name=TEXT,
        received_at=TIMESTAMP_NTZ,
        sales_csv=TEXT,
        changes_csv=TEXT,
    ),
    "order_reversals": schema(
        event_id=LONG, order_id=TEXT, kind=TEXT, quantity=INT, occurred_at=TIMESTAMP_NTZ
    ),
    "lineitem": schema(
        l_orderkey=LONG,
        l_linenumber=INT,
        l_shipdate=TIMESTAMP_NTZ,
        l_partkey=LONG,
        l_suppkey=LONG,
        l_quantity=DOUBLE,
    ),
}
