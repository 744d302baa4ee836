"""Attribute orders to the ad clicks that preceded them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import SECONDS_PER_HOUR, plus_seconds
from tillhouse.operators.temporal import as_of_join, sum_events_in_range

LOOKBACK_SECONDS = 168 * SECONDS_PER_HOUR

# Credits are differences of running totals. Use decimals because doubles would lose small credits
# to rounding once the totals grow large.
_CREDIT_TYPE = "decimal(36,20)"


def attribute_last_click(
    orders: DataFrame, clicks: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Join each order to its customer's latest click within the lookback window, if any."""
    click_cols = ["click_id", "campaign_id", "ad_platform", "click_timestamp"]
    attributed_orders = as_of_join(
        orders.select("order_id", "customer_id", "net_amount", "order_date"),
        clicks.select("customer_id", *click_cols),
        ["customer_id"],
        row_time="order_date",
        event_time="click_timestamp",
        within_seconds=lookback_seconds,
    )
    return attributed_orders.drop("order_date")


def attribute_linear(
    orders: DataFrame, clicks: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Split each order's credit equally among its clicks and aggregate by campaign and platform.

    Avoids generating click-order pairs by first counting the clicks preceding each order, then
    summing each click's shares of subsequent orders.
    """
    orders_with_clicks = sum_events_in_range(
        orders.select("order_id", "customer_id", "order_date", "net_amount"),
        clicks,
        ["customer_id"],
        start=plus_seconds("order_date", -lookback_seconds),
        end="order_date",
        event_time="click_timestamp",
        sums={"click_count": lit(1)},
    ).filter(col("click_count") > 0)
    click_credits = sum_events_in_range(
        clicks,
        orders_with_clicks,
        ["customer_id"],
        start="click_timestamp",
        end=plus_seconds("click_timestamp", lookback_seconds),
        event_time="order_date",
        sums={
            "touches": lit(1),
            "orders": (1 / col("click_count")).cast(_CREDIT_TYPE),
            "revenue": (col("net_amount") / col("click_count")).cast(_CREDIT_TYPE),
        },
    )
    return (
        click_credits.filter(col("touches") > 0)
        .groupBy("campaign_id", "ad_platform")
        .agg(
            F.sum("touches").alias("touches"),
            F.sum("orders").cast("double").alias("credited_orders"),
            F.sum("revenue").cast("double").alias("credited_revenue"),
        )
    )
