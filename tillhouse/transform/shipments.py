"""Shipment cleaning and transit time calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from tillhouse.functions.columns import is_true
from tillhouse.functions.times import parse_time, utc_day
from tillhouse.operators.screen import RowFilter

# Shipment statuses, the sentinel value for an unknown transit time, and the maximum number of
# transit days for an on-time delivery.
PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
UNKNOWN_TRANSIT_DAYS = -1
DELIVERY_SLA_DAYS = 4

SHIPMENT_QUALITY_RULE = RowFilter(required=("shipment_id", "order_id"))


def clean_shipments(
    raw: DataFrame, promised_days: int = DELIVERY_SLA_DAYS
) -> DataFrame:
    """Drop duplicate and null-key rows, then add calendar days in transit and a delay flag."""
    shipped_at = col("shipment_date")
    delivered_at = col("delivery_date")
    status = col("shipment_status")
    transit_days = when(
        (status == PENDING) | (delivered_at < shipped_at), UNKNOWN_TRANSIT_DAYS
    ).otherwise(datediff(utc_day(delivered_at), utc_day(shipped_at)))
    is_delayed = is_true((status == DELIVERED) & (transit_days > promised_days))
    return (
        SHIPMENT_QUALITY_RULE.kept(raw)
        .withColumns(
            {name: parse_time(name) for name in ("shipment_date", "delivery_date")}
        )
        .withColumns(
            {
                "shipping_duration": transit_days,
                "is_delayed_delivery": is_delayed.cast("int"),
            }
        )
    )
