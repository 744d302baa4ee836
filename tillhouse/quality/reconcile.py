"""Reconciliation checks across the sales fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, when

from tillhouse.functions.columns import is_true, sum_or_zero
from tillhouse.functions.money import to_decimal, sum_money
from tillhouse.functions.times import utc_day
from tillhouse.transform.sales import LINE_KEY


def find_order_discrepancies(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return order IDs that do not reconcile between the order and order line fact tables.

    Only the first matching issue is reported, checked in this order: `no_order`, `repeated_order`,
    `no_lines`, `day_mismatch`.
    """
    day = utc_day("order_date")
    order_totals = orders.groupBy("order_id").agg(
        count("*").alias("order_rows"),
        sum_money("net_amount").alias("order_net"),
        F.min(day).alias("order_day"),
    )
    all_same_day = (count(day) == count("*")) & (F.min(day) == F.max(day))
    line_totals = order_items.groupBy("order_id").agg(
        count("*").alias("line_rows"),
        sum_money("net_amount").alias("line_net"),
        when(all_same_day, F.min(day)).alias("line_day"),
    )
    issue = (
        when(col("order_rows") == 0, "no_order")
        .when(col("order_rows") > 1, "repeated_order")
        .when(col("line_rows") == 0, "no_lines")
        .when(~equal_null("line_day", "order_day"), "day_mismatch")
    )
    metric_cols = ["order_rows", "line_rows", "order_net", "line_net"]
    return (
        order_totals.join(line_totals, "order_id", "full")
        .fillna(0, metric_cols)
        .select("order_id", issue.alias("issue"), *metric_cols)
        .dropna(subset=["order_id", "issue"])
    )


def find_suspicious_returns(returns: DataFrame, order_items: DataFrame) -> DataFrame:
    """Find returns that have no order line, predate the order or refund more than was paid."""
    return_totals = returns.groupBy(*LINE_KEY).agg(
        count("*").alias("return_rows"),
        sum_or_zero(to_decimal("refund_amount")).alias("refunded"),
        F.min("return_date").alias("first_return"),
    )
    sales = order_items.select(
        *LINE_KEY, "order_date", "net_amount", lit(True).alias("was_sold")
    )
    flagged = return_totals.join(sales, list(LINE_KEY), "left").select(
        *LINE_KEY,
        "return_rows",
        col("refunded").cast("double"),
        col("net_amount").alias("paid"),
        col("was_sold").isNull().alias("no_line"),
        is_true(col("first_return") < col("order_date")).alias("before_order"),
        is_true(col("refunded") > to_decimal("net_amount")).alias("over_refunded"),
    )
    return flagged.filter(col("no_line") | col("before_order") | col("over_refunded"))
