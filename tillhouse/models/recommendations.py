"""Item-to-item product recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.times import start_of_day
from tillhouse.operators.frames import replicate_rows, union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import ordered_window, row_position
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage.scratch import materialize

# Link each purchase to this many of the customer's next purchases, so links grow linearly.
PURCHASE_LINK_WINDOW = 8
# A product pair needs this many linking customers and this much uplift in purchase probability.
# The pseudocount shrinks the uplift contributed by rarely purchased products.
MIN_SHARED_BUYERS = 3
MIN_UPLIFT = 0.02
BUYER_PSEUDOCOUNT = 10
# Target number of links or candidates generated or aggregated per task. Skewed keys (large
# accounts and bestsellers) are salted, with one slice per `PURCHASES_PER_SLICE` purchases.
ROWS_PER_TASK = 500_000
PURCHASES_PER_SLICE = 500


def recommend(purchases: DataFrame, before: date, count: int = 10) -> DataFrame:
    """Return each buyer's top `count` products among those not purchased prior to `before`.

    A product's score is the share of all buyers who bought it, plus the uplift from each product
    the customer owns. The ranking is exact even though only a few candidates are scored: a product
    without uplift can only qualify by popularity, and a customer's `count` most popular unpurchased
    products are always within the overall top `count` + (number of products owned).
    """
    history = purchases.filter(col("order_date") < start_of_day(before))
    first_purchases = history.groupBy("customer_id", "product_id").agg(
        F.min("order_date")
    )
    first_purchases = materialize(first_purchases.toDF("basket", "item", "bought_at"))
    customers = materialize(first_purchases.groupBy("basket").count())
    owned_count = first_purchases.count()
    customer_count = customers.count()
    products = materialize(_rank_by_popularity(first_purchases, customer_count))
    uplifts = materialize(_compute_uplifts(first_purchases, products))
    uplift_candidate_count = uplifts.agg(sum_or_zero("buyers")).first()[0]

    owned_items = join_dimension(
        first_purchases.drop("bought_at"),
        customers,
        ["basket"],
        "inner",
        match_nulls=True,
    )
    uplift_candidates = _generate_uplift_candidates(
        owned_items, products, uplifts, uplift_candidate_count
    )
    popular_candidate_count = owned_count + count * customer_count
    num_partitions = _estimate_num_partitions(
        purchases.sparkSession, popular_candidate_count
    )
    ranks = replicate_rows(
        customers, col("count") + count, "popularity_rank", num_partitions
    )
    popular_candidates = join_dimension(
        ranks, products, ["popularity_rank"], "inner"
    ).select("basket", "count", "item", "share")
    candidates = union_by_name(
        [
            uplift_candidates,
            popular_candidates,
            owned_items.withColumn("is_owned", lit(True)),
        ]
    )
    salted_candidates = candidates.withColumn(
        "slice", pmod(xxhash64("item"), _slice_count("count"))
    )
    candidate_count = uplift_candidate_count + popular_candidate_count + owned_count
    scores = (
        _spread(salted_candidates.drop("count"), candidate_count, "basket", "slice")
        .groupBy("basket", "slice", "item")
        .agg(
            (F.max("share") + coalesce(F.sum("uplift"), lit(0))).alias("score"),
            F.count("is_owned").alias("times_owned"),
        )
        .filter(col("times_owned") == 0)
    )
    top_items = top_n_per_group(
        scores, ["basket"], [desc("score"), "item"], count, "list_rank"
    )
    return top_items.select("basket", "list_rank", "item", "score").toDF(
        "customer_id", "list_rank", "product_id", "score"
    )


def _estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to generate or aggregate `row_count` rows.

    Spark sizes tasks by their input, ignoring join fan-out, and never creates more tasks than
    there are shuffle partitions.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // ROWS_PER_TASK + 1,
    )


def _spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    return df.repartition(_estimate_num_partitions(df.sparkSession, row_count), *keys)


def _slice_count(purchase_count_col: str) -> Column:
    return ceil(col(purchase_count_col) / PURCHASES_PER_SLICE)


def _generate_uplift_candidates(
    owned_items: DataFrame, products: DataFrame, uplifts: DataFrame, row_count: int
) -> DataFrame:
    """Return one candidate per purchase and partner product, with the partner as `item`."""
    with_buyer_counts = join_dimension(
        owned_items, products.select("item", "buyers"), ["item"], "inner"
    )
    salted_items = with_buyer_counts.withColumn(
        "slice", pmod(xxhash64("basket"), _slice_count("buyers"))
    )
    replicated_uplifts = uplifts.withColumn(
        "slice", explode(sequence(lit(0), _slice_count("buyers") - 1))
    )
    join_keys = ["item", "slice"]
    joined_df = _spread(salted_items, row_count, *join_keys).join(
        _spread(replicated_uplifts, row_count, *join_keys), join_keys
    )
    return joined_df.select(
        "basket", "count", col("partner").alias("item"), "share", "uplift"
    )


def _rank_by_popularity(first_purchases: DataFrame, customer_count: int) -> DataFrame:
    buyer_counts = first_purchases.groupBy("item").agg(F.count("*").alias("buyers"))
    ranked_df = ordered_window(
        buyer_counts.withColumn("descending", -col("buyers")),
        keys=[],
        order_by=["descending", "item"],
        popularity_rank=row_position(),
    )
    return ranked_df.drop("descending").withColumn(
        "share", col("buyers") / max(customer_count, 1)
    )


def _find_linked_pairs(first_purchases: DataFrame) -> DataFrame:
    """Return pairs (`item` < `partner`) that enough customers bought within the link window."""
    timeline = ordered_window(
        first_purchases, ["basket"], ["bought_at", "item"], place=row_position()
    )
    timeline = materialize(timeline.select("basket", "place", "item"))
    next_positions = explode(
        sequence(col("place") + 1, col("place") + PURCHASE_LINK_WINDOW)
    )
    link_count = timeline.count() * PURCHASE_LINK_WINDOW
    join_keys = ["basket", "place"]
    timeline = _spread(timeline, link_count, *join_keys)
    links = _spread(
        timeline.withColumn("place", next_positions), link_count, *join_keys
    ).join(timeline.withColumnRenamed("item", "next"), join_keys)
    pair_counts = links.groupBy(least("item", "next"), greatest("item", "next")).count()
    return pair_counts.filter(col("count") >= MIN_SHARED_BUYERS).toDF(
        "item", "partner", "together"
    )


def _compute_uplifts(first_purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the uplift in probability that `buyers` of `item` own `partner`, with its `share`.

    A buyer adds at most 2 * `PURCHASE_LINK_WINDOW` links to an item, and a partner needs
    `MIN_UPLIFT` links per buyer, so partners per item are bounded without an explicit cap.
    """
    pairs = materialize(_find_linked_pairs(first_purchases))
    symmetric_pairs = pairs.union(pairs.select("partner", "item", "together"))
    pair_stats = join_dimension(
        symmetric_pairs, products.select("item", "buyers"), ["item"]
    )
    pair_stats = join_dimension(
        pair_stats, products.select(col("item").alias("partner"), "share"), ["partner"]
    )
    # The baseline is the count expected from the partner's popularity, plus one standard error.
    baseline = col("buyers") * col("share") + sqrt("together")
    uplift = (col("together") - baseline) / (col("buyers") + BUYER_PSEUDOCOUNT)
    # Cast to decimal so sums are independent of row order and ties break deterministically.
    return pair_stats.filter(uplift >= MIN_UPLIFT).select(
        "item",
        "buyers",
        "partner",
        "share",
        uplift.cast("decimal(8,7)").alias("uplift"),
    )
