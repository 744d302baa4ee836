"""Inventory report jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.inventory import availability, stock
from tillhouse.shop import Shop
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE


def inventory_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Compute month-end stock per warehouse, forward-filling the latest readings."""
    inventory_logs = Shop(spark, data_dir).cleaned("inventory_logs")
    return stock.compute_month_end_stock(inventory_logs, first_month, last_month)


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute each product's days of cover from its current stock and recent sales rate."""
    shop = Shop(spark, data_dir)
    return stock.compute_days_of_cover(
        shop.cleaned("inventory_logs"), shop.cleaned("order_items"), as_of
    )


def orders_while_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's order lines placed while it was out of stock in every warehouse."""
    shop = Shop(spark, data_dir)
    return availability.count_out_of_stock_orders(
        shop.cleaned("inventory_logs"), shop.cleaned("order_items")
    )
