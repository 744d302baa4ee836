"""SCD Type 2 stock history built from the inventory log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null

from tillhouse.operators.ordered import (
    lead_value,
    ordered_window,
    lag_value,
    row_position,
)


def build_stock_history(inventory_logs: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per product and warehouse, with a version per change in quantity.

    `valid_from` is inclusive; `valid_to` is exclusive and null for the current version. Readings
    with the same timestamp resolve to the maximum quantity, and readings with nulls are dropped.
    """
    key_cols = ["product_id", "warehouse"]
    readings = (
        inventory_logs.dropna()
        .groupBy(*key_cols, col("last_updated").alias("valid_from"))
        .agg(F.max("stock_quantity").alias("stock_quantity"))
    )
    with_previous = ordered_window(
        readings, key_cols, ["valid_from"], before=lag_value("stock_quantity")
    )
    changes = with_previous.filter(~equal_null("stock_quantity", "before")).drop(
        "before"
    )
    periods = ordered_window(
        changes,
        key_cols,
        ["valid_from"],
        version=row_position(),
        valid_to=lead_value("valid_from"),
    )
    return periods.select(
        *key_cols,
        col("version").cast("int"),
        "stock_quantity",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
