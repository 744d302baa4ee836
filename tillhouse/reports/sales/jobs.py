"""Sales reports. Order lines are included regardless of order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.sales import cross_selling, products, revenue
from tillhouse.shop import Shop
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.sales import ORDER_QUALITY_RULE


def dashboard_sales_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized dashboard table, which has one row per order line."""
    shop = Shop(spark, data_dir)
    extract = revenue.denormalize_sales(
        shop.keyed("order_items"),
        shop.order_headers(),
        shop.cleaned("products"),
        shop.cleaned("customers"),
        shop.calendar,
    )
    return replace_folder(extract, output_dir or new_run_folder(spark, "sales_extract"))


def sales_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month and product category."""
    shop = Shop(spark, data_dir)
    return revenue.aggregate_monthly_sales(shop.keyed("order_items"), shop.categories())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct orders over year, category and order status."""
    shop = Shop(spark, data_dir)
    orders = ORDER_QUALITY_RULE.complete(shop.raw("orders"))
    return revenue.build_revenue_cube(
        shop.keyed("order_items"), orders, shop.categories()
    )


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with 7-day average, year-to-date and prior-year values."""
    return revenue.compute_daily_trend(Shop(spark, data_dir).keyed("order_items"))


def order_values_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by customer location and status, with exact median and p90 order values."""
    shop = Shop(spark, data_dir)
    return revenue.summarize_orders_by_location(
        shop.orders(), shop.cleaned("customers")
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each category and year."""
    shop = Shop(spark, data_dir)
    return products.rank_bestsellers(
        shop.keyed("order_items"), shop.categories(), count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product an ABC class based on cumulative revenue share."""
    shop = Shop(spark, data_dir)
    return products.assign_abc_classes(
        shop.cleaned("order_items"), shop.cleaned("products")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on ordered quantity, and their cost, per category."""
    shop = Shop(spark, data_dir)
    return products.estimate_discount_effect(
        shop.cleaned("order_items"), shop.categories()
    )


def revenue_bridge(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Break down each category's year-over-year revenue change by volume, price and assortment."""
    shop = Shop(spark, data_dir)
    return products.compute_revenue_bridge(
        shop.cleaned("order_items"), shop.categories(), year
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and revenue net of refunds."""
    shop = Shop(spark, data_dir)
    return products.compute_return_rates(
        shop.pin("order_items"), shop.cleaned("returns")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that are frequently ordered together, for cross-selling."""
    return cross_selling.find_product_pairs(
        Shop(spark, data_dir).order_products(), min_orders
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return cross_selling.find_product_bundles(Shop(spark, data_dir).order_products())


def product_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return cross_selling.compute_product_centrality(
        Shop(spark, data_dir).order_products()
    )
