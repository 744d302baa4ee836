"""Approximate distinct counts, quantiles and heavy hitters using mergeable per-task sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
)

from tillhouse.functions.times import utc_day
from tillhouse.reports.web.sessions import session_duration_seconds
from tillhouse.transform.activity import ADD

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8 percent.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters keeps each product's count error below 0.1 percent of all add-to-cart events.
MAX_TRACKED_PRODUCTS = 4_096


def build_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Build a mergeable `customers` HLL sketch per campaign and platform.

    Duplicate clicks do not affect the result.
    """
    return clicks.groupBy("campaign_id", "ad_platform").agg(
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers reached by campaign, by platform, by both and overall.

    The input may combine sketches from multiple loads.
    """
    reach = hll_sketch_estimate(hll_union_agg("customers"))
    return sketches.cube("campaign_id", "ad_platform").agg(reach.alias("reach"))


def estimate_active_customers(
    activity: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day with activity.

    `activity` must have a `customer_id` column and an `at` timestamp. Only the daily sketches are
    replicated across the windows, not the input rows.
    """
    daily_sketches = (
        activity.dropna(subset=["customer_id", "at"])
        .groupBy(utc_day("at").alias("day"))
        .agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"))
    )
    window_sketches = {
        f"active_{days}": hll_union_agg(when(col("age") < days, col("customers")))
        for days in window_days
    }
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", "age").alias("active_day"))
        .agg(
            F.min("age").alias("youngest"),
            *[
                hll_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            ],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count sessions with a known duration and estimate duration percentiles by device type."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        sessions.select("device_type", session_duration_seconds().alias("seconds"))
        .dropna(subset=["seconds"])
        .groupBy("device_type")
        .agg(
            count("*").alias("session_count"),
            percentile_approx("seconds", probabilities, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns(
            {f"p{p}_seconds": col("found")[i] for i, p in enumerate(percentiles)}
        )
        .drop("found")
    )


def find_heavy_hitter_products(
    cart_events: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all products with at least `min_share` of a quarter's add-to-cart events.

    Counts are approximate, so the result may include false positives, but none with less than half
    of `min_share`.
    """
    threshold = 0.75 * min_share
    max_candidates = int(2 / min_share)
    num_counters = max(MAX_TRACKED_PRODUCTS, 20 * max_candidates)
    top_products = call_function(
        "approx_top_k", "product_id", lit(max_candidates), lit(num_counters)
    )
    return (
        cart_events.filter(col("activity_type") == ADD)
        .dropna(subset=["product_id", "activity_time"])
        .groupBy(trunc(utc_day("activity_time"), "quarter").alias("quarter_start"))
        .agg(top_products.alias("leaders"), count("*").alias("quarter_adds"))
        .select(
            "quarter_start",
            inline("leaders").alias("product_id", "estimated_adds"),
            "quarter_adds",
        )
        .filter(col("estimated_adds") >= threshold * col("quarter_adds"))
    )
