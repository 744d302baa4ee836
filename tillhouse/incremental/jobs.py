"""Jobs that maintain a table in `output_dir`, which defaults to a new path in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.dimensions import CustomerKeyMap
from tillhouse.incremental.history import build_stock_history
from tillhouse.shop import Shop
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import new_run_folder


def customer_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign dense keys to new customers, then add placeholders for IDs found only in facts."""
    shop = Shop(spark, data_dir)
    key_map = CustomerKeyMap(
        spark, output_dir or new_run_folder(spark, "customer_keys")
    )
    key_map.add_customers(shop.raw("customers"))
    key_map.add_placeholders(
        map(shop.raw, ("orders", "web_sessions", "ad_clicks", "cart_activity"))
    )
    return key_map.read()


def inventory_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 stock history per product and warehouse for point-in-time lookups."""
    history = build_stock_history(Shop(spark, data_dir).cleaned("inventory_logs"))
    return replace_folder(
        history, output_dir or new_run_folder(spark, "inventory_history")
    )
