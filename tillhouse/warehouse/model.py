"""Star schema definition: fourteen warehouse tables and two staging tables.

Key constraints are declared but not enforced; `tillhouse.quality` reports violations. VARCHAR
limits are measured in Unicode code points.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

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
    TimestampType,
    VarcharType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TEXT = StringType()
VARCHAR = VarcharType


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse or staging table.

    Attributes:
        columns: ordered mapping of column names to data types.
        source: the transformed table that this table is loaded from.
        derived_from: the upstream warehouse or staging tables, used instead of `source`.
        primary_key: the column expected to uniquely identify a row.
        foreign_keys: columns that reference the table whose primary key has the same name.
        staging: whether the table belongs to the staging schema.
    """

    columns: Mapping[str, DataType]
    source: str | None = None
    derived_from: tuple[str, ...] = ()
    primary_key: str | None = None
    foreign_keys: tuple[str, ...] = ()
    staging: bool = False

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column."""
        columns = self.columns.items()
        return {
            name: dtype.length
            for name, dtype in columns
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The storage schema. VARCHAR becomes STRING so an oversized value can't fail an insert."""
        storage_types = {**self.columns, **dict.fromkeys(self.text_limits, TEXT)}
        return StructType(
            [StructField(name, dtype) for name, dtype in storage_types.items()]
        )


TABLES = {
    "dim_date": TableSpec(
        source="dim_date",
        primary_key="date_key",
        columns={
            "date_key": INT,
            "date": DATE,
            "day": INT,
            "day_name": VARCHAR(20),
            "month": INT,
            "month_name": VARCHAR(20),
            "year": INT,
            "week_of_year": INT,
            "day_of_week": INT,
            "is_weekend": BOOLEAN,
        },
    ),
    "dim_customers": TableSpec(
        source="customers",
        primary_key="customer_id",
        foreign_keys=("date_key",),
        columns={
            "customer_id": BIGINT,
            "name": VARCHAR(255),
            "gender": VARCHAR(10),
            "date_of_birth": TIMESTAMP,
            "email": VARCHAR(255),
            "location": VARCHAR(255),
            "signup_date": TIMESTAMP,
            "age": INT,
            "age_group": VARCHAR(50),
            "date_key": INT,
        },
    ),
    "dim_products": TableSpec(
        source="products",
        primary_key="product_id",
        columns={
            "product_id": BIGINT,
            "name": VARCHAR(255),
            "category": VARCHAR(100),
            "brand": VARCHAR(100),
            "price": DOUBLE,
            "rating": DOUBLE,
            "created_at": TIMESTAMP,
        },
    ),
    "dim_campaigns": TableSpec(
        source="campaigns",
        primary_key="campaign_id",
        foreign_keys=("product_id", "date_key"),
        columns={
            "campaign_id": BIGINT,
            "product_id": BIGINT,
            "campaign_start_date": TIMESTAMP,
            "campaign_end_date": TIMESTAMP,
            "discount_percent": BIGINT,
            "date_key": INT,
        },
    ),
    "dim_shipments": TableSpec(
        source="shipments",
        primary_key="shipment_id",
        foreign_keys=("order_id",),
        columns={
            "shipment_id": BIGINT,
            "order_id": BIGINT,
            "shipment_date": TIMESTAMP,
            "delivery_date": TIMESTAMP,
            "carrier": TEXT,
            "shipment_status": TEXT,
            "shipping_duration": INT,
            "is_delayed_delivery": INT,
        },
    ),
    "dim_reviews": TableSpec(
        source="reviews",
        primary_key="review_id",
        foreign_keys=("product_id",),
        columns={
            "review_id": BIGINT,
            "customer_id": BIGINT,
            "product_id": BIGINT,
            "review_date": TIMESTAMP,
            "rating": BIGINT,
            "review_text": TEXT,
            "sentiment": VARCHAR(255),
        },
    ),
    "dim_warehouse": TableSpec(
        derived_from=("inventory",),
        primary_key="warehouse_id",
        columns={"warehouse_id": INT, "warehouse_location": VARCHAR(255)},
    ),
    "fact_orders": TableSpec(
        source="orders",
        primary_key="order_id",
        foreign_keys=("customer_id", "date_key"),
        columns={
            "order_id": BIGINT,
            "customer_id": BIGINT,
            "order_date": TIMESTAMP,
            "order_status": VARCHAR(50),
            "total_amount": DOUBLE,
            "net_amount": DOUBLE,
            "date_key": INT,
        },
    ),
    "fact_order_items": TableSpec(
        source="order_items",
        foreign_keys=("order_id", "product_id", "date_key"),
        columns={
            "order_id": BIGINT,
            "product_id": BIGINT,
            "order_date": TIMESTAMP,
            "quantity": BIGINT,
            "price_each": DOUBLE,
            "discount_percent": DOUBLE,
            "total_amount": DOUBLE,
            "net_amount": DOUBLE,
            "date_key": INT,
        },
    ),
    "fact_returns": TableSpec(
        source="returns",
        primary_key="return_id",
        foreign_keys=("order_id", "product_id", "date_key"),
        columns={
            "order_id": BIGINT,
            "product_id": BIGINT,
            "return_id": BIGINT,
            "return_date": TIMESTAMP,
            "reason": VARCHAR(255),
            "refund_amount": DOUBLE,
            "date_key": INT,
        },
    ),
    "fact_web_sessions": TableSpec(
        source="web_sessions",
        primary_key="session_id",
        foreign_keys=("customer_id", "date_key"),
        columns={
            "session_id": BIGINT,
            "customer_id": BIGINT,
            "session_start": TIMESTAMP,
            "session_end": TIMESTAMP,
            "device_type": VARCHAR(255),
            "browser": VARCHAR(255),
            "date_key": INT,
        },
    ),
    "fact_cart_activity": TableSpec(
        source="cart_activity",
        primary_key="activity_id",
        foreign_keys=("customer_id", "product_id", "date_key"),
        columns={
            "activity_id": BIGINT,
            "customer_id": BIGINT,
            "product_id": BIGINT,
            "activity_type": VARCHAR(20),
            "activity_time": TIMESTAMP,
            "date_key": INT,
        },
    ),
    "fact_ad_clicks": TableSpec(
        derived_from=("temp_fact_ad_clicks",),
        primary_key="click_id",
        foreign_keys=("campaign_id", "customer_id", "product_id", "date_key"),
        columns={
            "click_id": BIGINT,
            "campaign_id": BIGINT,
            "customer_id": BIGINT,
            "product_id": BIGINT,
            "ad_platform": VARCHAR(255),
            "click_timestamp": TIMESTAMP,
            "discount_percent": BIGINT,
            "date_key": INT,
        },
    ),
    "fact_inventory": TableSpec(
        derived_from=("inventory", "dim_warehouse", "dim_products"),
        foreign_keys=("product_id", "warehouse_id"),
        columns={
            "product_id": BIGINT,
            "warehouse_id": INT,
            "stock_quantity": BIGINT,
            "last_updated": TIMESTAMP,
        },
    ),
    "temp_fact_ad_clicks": TableSpec(
        source="ad_clicks",
        staging=True,
        columns={
            "campaign_id": BIGINT,
            "click_id": BIGINT,
            "customer_id": BIGINT,
            "click_time": BIGINT,
            "ad_platform": VARCHAR(255),
            "click_timestamp": TIMESTAMP,
            "product_id": BIGINT,
            "discount_percent": BIGINT,
            "date_key": INT,
        },
    ),
    "inventory": TableSpec(
        source="inventory_logs",
        staging=True,
        columns={
            "product_id": BIGINT,
            "warehouse": VARCHAR(255),
            "stock_quantity": BIGINT,
            "last_updated": TIMESTAMP,
        },
    ),
}

TABLE_BY_PRIMARY_KEY = {
    spec.primary_key: name for name, spec in TABLES.items() if spec.primary_key
}

# Load dependencies: the tables that each table references or is derived from must be loaded first.
PARENT_TABLES = {
    name: {
        *(TABLE_BY_PRIMARY_KEY[key] for key in spec.foreign_keys),
        *spec.derived_from,
    }
    for name, spec in TABLES.items()
}

# The non-staging tables, and the column to sum for each table with monetary amounts.
STAR_TABLES = [name for name, spec in TABLES.items() if not spec.staging]
AMOUNT_COLUMNS = {
    "fact_orders": "net_amount",
    "fact_order_items": "net_amount",
    "fact_returns": "refund_amount",
}
