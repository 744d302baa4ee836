"""Web analytics reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.web import carts, sessions
from tillhouse.shop import Shop
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE


def session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, visitors, mean duration and bounce rate by month, device and browser."""
    return sessions.compute_engagement_metrics(
        Shop(spark, data_dir).keyed("web_sessions")
    )


def session_cart_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cart events that occurred during each web session."""
    shop = Shop(spark, data_dir)
    return sessions.count_session_cart_events(
        shop.cleaned("web_sessions"), shop.cleaned("cart_activity")
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent web sessions per day."""
    return sessions.compute_daily_peak_concurrency(
        Shop(spark, data_dir).cleaned("web_sessions")
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find products that customers left in their carts without ordering, for sending reminders."""
    shop = Shop(spark, data_dir)
    return carts.find_abandoned_items(
        shop.cleaned("cart_activity"), shop.purchases(), as_of
    )
