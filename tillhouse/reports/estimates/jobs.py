"""Approximate reports that trade a small, known error for shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import nanos_to_whole_seconds
from tillhouse.operators.frames import union_by_name
from tillhouse.reports.estimates import sketches
from tillhouse.shop import Shop
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.marketing import CLICK_QUALITY_RULE

_ACTIVITY_TIME_COLUMNS = {
    "web_sessions": "session_start",
    "ad_clicks": "click_time",
    "cart_activity": "activity_time",
}


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per campaign and platform, then estimate reach from the stored sketches."""
    clicks = CLICK_QUALITY_RULE.complete(Shop(spark, data_dir).raw("ad_clicks"))
    reach_sketches = sketches.build_reach_sketches(clicks)
    stored_sketches = replace_folder(
        reach_sketches, output_dir or new_run_folder(spark, "reach_sketches")
    )
    return sketches.estimate_reach(stored_sketches)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from sessions, clicks and cart events."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_active_customers(
        union_by_name(
            shop.raw(table).select(
                "customer_id", nanos_to_whole_seconds(time_col).alias("at")
            )
            for table, time_col in _ACTIVITY_TIME_COLUMNS.items()
        )
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of web session duration by device type."""
    return sketches.estimate_session_quantiles(
        Shop(spark, data_dir).cleaned("web_sessions")
    )


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each quarter's heavy-hitter products by add-to-cart count."""
    return sketches.find_heavy_hitter_products(
        Shop(spark, data_dir).cleaned("cart_activity")
    )
