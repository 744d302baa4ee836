"""Invalid traffic detection for ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillhouse.functions.times import MICROS_PER_SECOND, plus_micros
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import ordered_window, running_sum


def detect_click_bursts(
    clicks: DataFrame, window_seconds: int = 60, min_clicks: int = 5
) -> DataFrame:
    """Find customers who clicked one campaign at least `min_clicks` times within `window_seconds`.

    `load` is the click count per customer and campaign in the sliding window ending at each click,
    inclusive of both bounds. Each click increments a running total at its timestamp and decrements
    it on leaving the window, so the cost per click does not depend on burst density.
    """
    group_keys = ["customer_id", "campaign_id"]
    # Most customer-campaign pairs have too few clicks for a burst, so drop them before sorting.
    candidate_keys = (
        clicks.groupBy(*group_keys).count().filter(col("count") >= min_clicks)
    )
    is_click = col("step") > 0
    expiry = plus_micros("click_timestamp", window_seconds * MICROS_PER_SECOND + 1)
    deltas = (
        join_dimension(clicks, candidate_keys, group_keys, "left_semi")
        .withColumn("step", explode(lit([1, -1])))
        .groupBy(
            *group_keys,
            when(is_click, col("click_timestamp")).otherwise(expiry).alias("at"),
        )
        .agg(F.sum("step").alias("change"), count_if(is_click).alias("clicks"))
    )
    window_counts = ordered_window(
        deltas, group_keys, ["at"], load=running_sum("change")
    )
    in_burst = col("load") >= min_clicks
    return (
        window_counts.filter(col("clicks") > 0)
        .groupBy(*group_keys)
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(when(in_burst, col("clicks"))).alias("burst_clicks"),
            F.max("load").alias("peak_load"),
            F.min(when(in_burst, col("at"))).alias("first_burst_at"),
        )
        .filter(col("peak_load") >= min_clicks)
    )
