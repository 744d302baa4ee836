"""The twelve raw tables. The sources enforce nothing, so every column may be null."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

INTEGER = "an integer"
NUMBER = "a number"
TEXT = "a text"
TIME_TEXT = "a time as ISO text"
EPOCH_NANOS = "a time within epoch nanoseconds"

_STORED_AS = {
    INTEGER: LongType(),
    NUMBER: DoubleType(),
    TEXT: StringType(),
    TIME_TEXT: StringType(),
    EPOCH_NANOS: LongType(),
}

_COLUMNS = {
    "orders": {
        "order_id": INTEGER,
        "customer_id": INTEGER,
        "order_date": TIME_TEXT,
        "order_status": TEXT,
    },
    "order_items": {
        "order_id": INTEGER,
        "product_id": INTEGER,
        "order_date": TIME_TEXT,
        "quantity": INTEGER,
        "price_each": NUMBER,
        "discount_percent": NUMBER,
    },
    "products": {
        "product_id": INTEGER,
        "name": TEXT,
        "category": TEXT,
        "brand": TEXT,
        "price": NUMBER,
        "rating": NUMBER,
        "created_at": TIME_TEXT,
    },
    "customers": {
        "customer_id": INTEGER,
        "name": TEXT,
        "gender": TEXT,
        "date_of_birth": TIME_TEXT,
        "email": TEXT,
        "location": TEXT,
        "signup_date": TIME_TEXT,
    },
    "inventory_logs": {
        "product_id": INTEGER,
        "warehouse": TEXT,
        "stock_quantity": INTEGER,
        "last_updated": TIME_TEXT,
    },
    "returns": {
        "return_id": INTEGER,
        "order_id": INTEGER,
        "product_id": INTEGER,
        "return_date": TIME_TEXT,
        "reason": TEXT,
        "refund_amount": NUMBER,
    },
    "shipments": {
        "shipment_id": INTEGER,
        "order_id": INTEGER,
        "shipment_date": TIME_TEXT,
        "delivery_date": TIME_TEXT,
        "carrier": TEXT,
        "shipment_status": TEXT,
    },
    "ad_clicks": {
        "click_id": INTEGER,
        "customer_id": INTEGER,
        "campaign_id": INTEGER,
        "click_time": EPOCH_NANOS,
        "ad_platform": TEXT,
    },
    "reviews": {
        "review_id": INTEGER,
        "customer_id": INTEGER,
        "product_id": INTEGER,
        "review_date": EPOCH_NANOS,
        "rating": INTEGER,
        "review_text": TEXT,
        "sentiment": TEXT,
    },
    "web_sessions": {
        "session_id": INTEGER,
        "customer_id": INTEGER,
        "session_start": EPOCH_NANOS,
        "session_end": EPOCH_NANOS,
        "device_type": TEXT,
        "browser": TEXT,
    },
    "campaigns": {
        "campaign_id": INTEGER,
        "product_id": INTEGER,
        "campaign_start_date": TIME_TEXT,
        "campaign_end_date": TIME_TEXT,
        "discount_percent": INTEGER,
    },
    "cart_activity": {
        "activity_id": INTEGER,
        "customer_id": INTEGER,
        "product_id": INTEGER,
        "activity_type": TEXT,
        "activity_time": EPOCH_NANOS,
    },
}

RAW_SCHEMAS = {
    table: StructType(
        [StructField(name, _STORED_AS[kind]) for name, kind in columns.items()]
    )
    for table, columns in _COLUMNS.items()
}


def raw_columns(table: str, kind: str | None = None) -> list[str]:
    """The table's column names, or only those of one kind, such as `EPOCH_NANOS`."""
    if table not in _COLUMNS:
        raise ValueError(f"{table} is none of the raw tables: {', '.join(_COLUMNS)}")
    return [
        name for name, declared in _COLUMNS[table].items() if kind in (None, declared)
    ]
