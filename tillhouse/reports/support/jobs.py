"""Reports for customer support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import parse_time
from tillhouse.reports.support import fulfilment, reviews
from tillhouse.shop import Shop
from tillhouse.transform.sales import RETURN_QUALITY_RULE


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per order with its purchase, shipment, delivery and return milestones."""
    shop = Shop(spark, data_dir)
    # Refunds aren't needed here, and fully cleaning the returns would scan all order lines.
    returns = RETURN_QUALITY_RULE.complete(shop.raw("returns"))
    returns = returns.withColumn("return_date", parse_time("return_date"))
    return fulfilment.build_order_milestones(
        shop.order_headers(), shop.cleaned("shipments"), returns
    )


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed, dispatched and awaiting dispatch per day."""
    shop = Shop(spark, data_dir)
    return fulfilment.compute_daily_backlog(
        shop.order_headers(), shop.cleaned("shipments")
    )


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transit times and late deliveries by carrier and month."""
    return fulfilment.summarize_carriers_by_month(
        Shop(spark, data_dir).cleaned("shipments")
    )


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns and refunds by product category and return reason."""
    shop = Shop(spark, data_dir)
    return fulfilment.summarize_return_reasons(
        shop.cleaned("returns"), shop.categories()
    )


def product_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's review scores for comparison with its catalogue rating."""
    shop = Shop(spark, data_dir)
    return reviews.aggregate_review_scores(
        shop.raw("reviews"), shop.cleaned("products")
    )


def verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews from customers who had already ordered the product."""
    shop = Shop(spark, data_dir)
    return reviews.flag_verified_purchases(shop.cleaned("reviews"), shop.purchases())


def review_complaint_terms(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find the terms most associated with negative reviews in each product category."""
    shop = Shop(spark, data_dir)
    return reviews.find_complaint_terms(shop.raw("reviews"), shop.categories(), count)
