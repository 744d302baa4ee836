"""Market basket analysis. All orders are included, regardless of basket size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, lit, size

from tillhouse.functions.columns import safe_divide
from tillhouse.operators import baskets
from tillhouse.operators.graph import basket_page_rank
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import materialize


def find_product_pairs(order_products: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    basket_items = _to_basket_items(order_products)
    pairs = baskets.find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "together"
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        product_col = f"product_{side}"
        pairs = join_dimension(
            pairs, item_counts.toDF(product_col, f"orders_{side}"), [product_col]
        )
    total_orders = basket_items.select(count_distinct("basket")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "together",
        safe_divide("together", "orders_a").alias("confidence_ab"),
        safe_divide("together", "orders_b").alias("confidence_ba"),
        (
            safe_divide("together", "orders_a") * safe_divide(total_orders, "orders_b")
        ).alias("lift"),
    )


def find_product_bundles(
    order_products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products that meet both `min_orders` and `min_support`."""
    basket_items = _to_basket_items(order_products)
    total_orders = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(min_support * total_orders))
    return baskets.find_frequent_itemsets(basket_items, min_count, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("together").alias("basket_count"),
        safe_divide("together", lit(total_orders)).alias("support"),
    )


def compute_product_centrality(order_products: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    multi_item_baskets = materialize(
        baskets.filter_multi_item_baskets(_to_basket_items(order_products))
    )
    ranked = baskets.count_cooccurring_items(multi_item_baskets).join(
        basket_page_rank(multi_item_baskets), "item"
    )
    return ranked.toDF("product_id", "neighbour_count", "score")


def _to_basket_items(order_products: DataFrame) -> DataFrame:
    pairs = order_products.select("order_id", "product_id").dropna()
    return materialize(pairs.toDF("basket", "item").distinct())
