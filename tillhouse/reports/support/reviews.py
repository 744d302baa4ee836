"""Product review analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    when,
)

from tillhouse.functions.columns import is_true, safe_divide
from tillhouse.functions.text import normalize_label, extract_words
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import top_n_per_group

SENTIMENTS = ("positive", "neutral", "negative")


def aggregate_review_scores(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate review ratings and sentiments per product and join its catalogue rating.

    Only the latest version of each review is included.
    """
    versions = reviews.select(
        "review_id", "review_date", "product_id", "rating", "sentiment"
    )
    valid_rating = when(col("rating").between(1, 5), col("rating"))
    catalogue_ratings = products.groupBy("product_id").agg(
        F.max("rating").alias("catalogue_rating")
    )
    return (
        deduplicate_by_max(
            versions.dropna(subset=["review_id", "product_id"]), ["review_id"]
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            count(valid_rating).alias("rated_count"),
            avg(valid_rating).alias("mean_rating"),
            *[
                count_if(normalize_label("sentiment") == label).alias(label)
                for label in SENTIMENTS
            ],
        )
        .join(catalogue_ratings, "product_id", "left")
    )


def flag_verified_purchases(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Flag whether each cleaned review's author had ordered the product by the review date.

    Only the latest version of each review is returned.
    """
    join_keys = ["customer_id", "product_id"]
    versions = reviews.select("review_id", *join_keys, "review_date", "rating")
    latest_reviews = deduplicate_by_max(
        versions.dropna(subset=["review_id"]), ["review_id"], ["review_date"]
    )
    first_purchases = purchases.groupBy(*join_keys).agg(
        F.min("order_date").alias("first_ordered")
    )
    is_verified = is_true(col("first_ordered") <= col("review_date"))
    return join_dimension(latest_reviews, first_purchases, join_keys).withColumn(
        "is_verified", is_verified
    )


def find_complaint_terms(
    reviews: DataFrame, categories: DataFrame, top_n: int = 20, min_negative: int = 3
) -> DataFrame:
    """Return the `top_n` terms per category by negative share of distinct, labelled reviews."""
    labelled = reviews.dropna(subset=["review_text", "sentiment"]).distinct()
    terms = (
        join_dimension(labelled, categories, ["product_id"])
        .withColumn("is_negative", normalize_label("sentiment") == "negative")
        .withColumn("term", explode(array_distinct(extract_words("review_text"))))
        .groupBy("category", "term")
        .agg(
            count("*").alias("review_count"),
            count_if("is_negative").alias("negative_count"),
        )
        .filter(col("negative_count") >= min_negative)
        .withColumn("negative_share", safe_divide("negative_count", "review_count"))
    )
    order_by = [desc("negative_share"), desc("negative_count"), "term"]
    return top_n_per_group(terms, ["category"], order_by, top_n, "term_rank").select(
        "category",
        "term_rank",
        "term",
        "review_count",
        "negative_count",
        "negative_share",
    )
