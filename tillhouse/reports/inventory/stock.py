"""Stock metrics from the cleaned inventory logs, whose readings are snapshots, not deltas."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    months_between,
    sequence,
    trunc,
)

from tillhouse.functions.columns import safe_divide
from tillhouse.functions.times import start_of_day, utc_month
from tillhouse.operators.dedup import deduplicate_by_max

STOCK_KEY_COLUMNS = ("product_id", "warehouse")


def get_latest_readings(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest reading per product, warehouse and `extra_keys`.

    Timestamp ties are broken by the highest stock quantity.
    """
    return deduplicate_by_max(
        readings, [*STOCK_KEY_COLUMNS, *extra_keys], ["last_updated", "stock_quantity"]
    )


def compute_month_end_stock(
    inventory_logs: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end product, out-of-stock and unit counts per warehouse.

    A stock level is valid until the next reading. To avoid forward-filling every product into each
    later month, product deltas are summed per warehouse and only those totals are carried forward.
    """
    start_month, end_month = (
        trunc(lit(day.isoformat()), "month") for day in (first_month, last_month)
    )
    readings = inventory_logs.dropna().withColumn(
        "month", greatest(utc_month("last_updated"), start_month)
    )
    monthly_levels = get_latest_readings(
        readings.filter(col("month") <= end_month), "month"
    )

    metrics = {
        "product_count": lit(1),
        "out_of_stock": (col("stock_quantity") <= 0).cast("int"),
        "units": col("stock_quantity"),
    }
    # Each window partition has at most one row per month.
    month_window = Window.partitionBy(*STOCK_KEY_COLUMNS).orderBy("month")
    deltas = monthly_levels.withColumns(
        {
            name: value - lag(value, 1, 0).over(month_window)
            for name, value in metrics.items()
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    month_offsets = sequence(lit(0), months_between(end_month, "month").cast("int"))
    return (
        deltas.groupBy("warehouse", "month")
        .agg(*sum_exprs)
        .withColumn("later", explode(month_offsets))
        .groupBy(last_day(add_months("month", "later")).alias("month_end"), "warehouse")
        .agg(*sum_exprs)
    )


def compute_days_of_cover(
    inventory_logs: DataFrame, order_items: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's opening stock on `as_of` and days of cover at its 90-day sales rate."""
    lookback_days = 90
    window_end = start_of_day(as_of)
    window_start = start_of_day(as_of - timedelta(lookback_days))
    stock = (
        get_latest_readings(
            inventory_logs.dropna().filter(col("last_updated") < window_end)
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("warehouse_count"), F.sum("stock_quantity").alias("stock")
        )
    )
    in_window = (col("order_date") >= window_start) & (col("order_date") < window_end)
    recent_sales = (
        order_items.filter(in_window & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_90_days"))
    )
    return (
        stock.join(recent_sales, "product_id", "left")
        .fillna(0, ["units_90_days"])
        .withColumn(
            "days_of_cover",
            safe_divide(greatest("stock", lit(0.0)) * lookback_days, "units_90_days"),
        )
    )
