"""Cleaning transformations for order lines, orders and returns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.columns import nan_to_null
from tillhouse.functions.money import (
    discounted_amount,
    gross_amount,
    prorate_amount,
    sum_money,
)
from tillhouse.functions.times import parse_time
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.screen import RowFilter
from tillhouse.sources.schemas import raw_columns

# Fraction of a line's net amount used to impute a missing refund amount.
DEFAULT_REFUND_SHARE = Decimal("0.95")

CANCELLED = "Cancelled"
LINE_KEY = ("order_id", "product_id")


def _normalize_lines(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "order_date": parse_time("order_date"),
            "price_each": nan_to_null("price_each"),
            "discount_percent": coalesce(nan_to_null("discount_percent"), lit(0.0)),
        }
    )


def _normalize_orders(raw: DataFrame) -> DataFrame:
    return raw.withColumn("order_date", parse_time("order_date"))


LINE_QUALITY_RULE = RowFilter(
    prepare=_normalize_lines,
    key=LINE_KEY,
    prefer=("order_date", "quantity", "price_each", "discount_percent"),
)
# Parse timestamps before filtering, so orders with unparseable timestamps are dropped and rows
# that differ only in timestamp format are deduplicated.
ORDER_QUALITY_RULE = RowFilter(
    prepare=_normalize_orders, required=raw_columns("orders")
)
RETURN_QUALITY_RULE = RowFilter(required=("return_id", *LINE_KEY))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Deduplicate order lines by order and product, and add gross and net amounts."""
    return with_line_amounts(LINE_QUALITY_RULE.kept(raw))


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add `total_amount` and `net_amount`, each computed at full precision and rounded once."""
    return lines.withColumns(
        {
            "total_amount": gross_amount("quantity", "price_each"),
            "net_amount": discounted_amount(
                "quantity", "price_each", "discount_percent"
            ),
        }
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return the line count and the gross and net totals for each non-null `order_id`."""
    return (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            sum_money("total_amount").alias("total_amount"),
            sum_money("net_amount").alias("net_amount"),
        )
    )


def clean_orders(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate order rows and add totals (0 for orders with no lines)."""
    return with_order_totals(ORDER_QUALITY_RULE.kept(raw), lines)


def with_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's gross and net totals, defaulting to 0 for orders with no lines."""
    totals = order_totals(lines).drop("line_count")
    return join_dimension(orders, totals, ["order_id"]).fillna(
        0.0, ["total_amount", "net_amount"]
    )


def clean_returns(
    raw: DataFrame, lines: DataFrame, refund_share: Decimal = DEFAULT_REFUND_SHARE
) -> DataFrame:
    """Drop duplicate and null-key returns, and impute missing refunds from the order line."""
    returns = join_dimension(
        RETURN_QUALITY_RULE.kept(raw), lines.select(*LINE_KEY, "net_amount"), LINE_KEY
    )
    refund = coalesce(
        nan_to_null("refund_amount"), prorate_amount("net_amount", refund_share)
    )
    return returns.select(
        *LINE_KEY,
        "return_id",
        parse_time("return_date").alias("return_date"),
        "reason",
        refund.alias("refund_amount"),
    )
