"""Point-in-time stock availability for ordered products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordered import ordered_window, lag_value, running_sum
from tillhouse.reports.inventory.stock import STOCK_KEY_COLUMNS


def count_out_of_stock_orders(
    inventory_logs: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Count each product's order lines, in total and while out of stock in every warehouse.

    A stock reading is valid from its timestamp (inclusive) until that warehouse's next reading.
    Only lines with a positive quantity placed at or after the product's first reading are counted.
    """
    order_events = order_items.filter(col("quantity") > 0).select(
        "product_id",
        col("order_date").alias("at"),
        lit(1).alias("lines"),
        "quantity",
        to_cents("net_amount").alias("cents"),
    )
    metric_cols = ("readings", "change", "lines", "quantity", "cents")
    totals_by_timestamp = (
        union_by_name(
            [
                _compute_availability_changes(inventory_logs),
                order_events.dropna(subset=["product_id", "at"]),
            ]
        )
        .groupBy("product_id", "at")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    running_totals = {
        "known": running_sum("readings"),
        "stocked_sites": running_sum("change"),
    }
    timeline = ordered_window(
        totals_by_timestamp, ["product_id"], ["at"], **running_totals
    )

    is_out_of_stock = col("stocked_sites") == 0
    return (
        timeline.filter((col("lines") > 0) & (col("known") > 0))
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero(when(is_out_of_stock, col("lines"))).alias("sold_out_lines"),
            sum_or_zero(when(is_out_of_stock, col("quantity"))).alias("sold_out_units"),
            from_cents(sum_or_zero(when(is_out_of_stock, col("cents")))).alias(
                "sold_out_amount"
            ),
        )
    )


def _compute_availability_changes(inventory_logs: DataFrame) -> DataFrame:
    """Compute each reading's `change` (-1, 0 or 1) to its product's in-stock warehouse count."""
    readings = (
        inventory_logs.dropna()
        .groupBy(*STOCK_KEY_COLUMNS, col("last_updated").alias("at"))
        .agg((F.max("stock_quantity") > 0).cast("int").alias("stocked"))
    )
    with_previous = ordered_window(
        readings, STOCK_KEY_COLUMNS, ["at"], before=lag_value("stocked")
    )
    change = col("stocked") - coalesce("before", lit(0))
    return with_previous.select(
        "product_id", "at", lit(1).alias("readings"), change.alias("change")
    )
