"""Marketing report jobs. The shared guest account is treated like any other customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.marketing import (
    attribution,
    campaigns,
    invalid_traffic,
    journeys,
)
from tillhouse.shop import Shop
from tillhouse.transform.sales import ORDER_QUALITY_RULE


def marketing_clicks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct customers by month, campaign and platform."""
    shop = Shop(spark, data_dir)
    return campaigns.aggregate_monthly_clicks(shop.clicks(), shop.cleaned("campaigns"))


def campaign_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promoted product sales during each campaign with the prior period of equal length."""
    shop = Shop(spark, data_dir)
    return campaigns.compute_sales_lift(
        shop.cleaned("campaigns"), shop.cleaned("order_items")
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first click, add-to-cart and purchase funnel for each campaign's product."""
    shop = Shop(spark, data_dir)
    return campaigns.build_conversion_funnel(
        shop.clicks(),
        shop.cleaned("campaigns"),
        shop.cleaned("cart_activity"),
        shop.purchases(),
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its customer's last ad click in the preceding week."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_last_click(shop.orders(), shop.clicks())


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's revenue equally among its customer's ad clicks in the preceding week."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_linear(shop.orders(), shop.clicks())


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad platform's removal effect: the drop in conversion probability without it."""
    shop = Shop(spark, data_dir)
    return journeys.compute_removal_effects(
        shop.clicks(), ORDER_QUALITY_RULE.complete(shop.raw("orders"))
    )


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who clicked one campaign at least five times within a minute."""
    return invalid_traffic.detect_click_bursts(Shop(spark, data_dir).clicks())
