"""Customer journeys as a Markov chain over ad platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.columns import sum_or_zero
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.matrices import geometric_series
from tillhouse.operators.ordered import add_row_numbers, ordered_window, lag_value
from tillhouse.storage.scratch import materialize

# Reserved state IDs. Platform states are numbered after these; non-conversion needs no state.
_START, _PURCHASE = 0, 1


def compute_removal_effects(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the conversion probability of a journey with and without each platform.

    A journey is a customer's clicks up to their next order timestamp. Clicks with no later order
    form a non-converting journey. Removing a platform makes every journey that reaches it
    non-converting.

    A single solve covers all platforms. If N[i, j] is the expected number of visits to j from i,
    a journey reaches k with probability N[start, k] / N[k, k] and converts from there with
    probability N[k, purchase]. Their product is the conversion probability lost by removing k.
    """
    transition_counts = materialize(transitions(clicks, orders))
    by_platform = transition_counts.dropna(subset=["target"]).groupBy(
        col("target").alias("ad_platform")
    )
    click_counts = by_platform.agg(F.sum("count").alias("click_count"))
    numbered = add_row_numbers(click_counts, ["ad_platform"], "state")
    platforms = materialize(numbered.withColumn("state", col("state") + _PURCHASE))
    visits, tolerance = geometric_series(
        _build_transition_matrix(transition_counts, platforms)
    )

    row, column, value = map(col, visits.columns)
    purchases = visits.filter((row == _START) & (column == _PURCHASE))
    (base_prob,) = purchases.agg(sum_or_zero(value)).first()
    terms = union_by_name(
        [
            visits.filter(row == _START).select(
                column.alias("state"), value.alias("into")
            ),
            visits.filter(row == column).select(
                row.alias("state"), value.alias("again")
            ),
            visits.filter(column == _PURCHASE).select(
                row.alias("state"), value.alias("on")
            ),
        ]
    )
    lost_prob = sum_or_zero("into") / (1 + sum_or_zero("again")) * sum_or_zero("on")
    # If every purchase passes through a platform, the difference is only rounding error.
    prob_without = when(
        base_prob - lost_prob > base_prob * tolerance, base_prob - lost_prob
    ).otherwise(0.0)
    probabilities = terms.groupBy("state").agg(
        lit(float(base_prob)).alias("purchase_chance"),
        prob_without.alias("chance_without"),
    )
    return platforms.join(probabilities, "state").drop("state")


def transitions(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions from `source` (null for the start) to `target` (null for a purchase).

    Every click has one incoming and one outgoing transition, so transitions to non-conversion are
    the implied remainder. Journeys are never collected into arrays: a transition is a pair of
    consecutive rows in a customer's timeline of clicks and orders.
    """
    tiebreakers = ["click_id", "campaign_id", "ad_platform"]
    click_events = clicks.select(
        "customer_id", col("click_timestamp").alias("at"), *tiebreakers
    )
    order_events = orders.select(
        "customer_id", col("order_date").alias("at")
    ).distinct()
    timeline = union_by_name([click_events, order_events]).withColumn(
        "is_order", col("ad_platform").isNull()
    )
    lagged = ordered_window(
        timeline,
        ["customer_id"],
        ["at", "is_order", *tiebreakers],
        source=lag_value("ad_platform"),
    )
    edges = lagged.select("source", col("ad_platform").alias("target")).dropna(
        how="all"
    )
    return edges.groupBy("source", "target").count()


def _build_transition_matrix(
    transition_counts: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Build the transition probability matrix as (row, column, value) entries."""
    journey_count = (
        transition_counts.filter(col("source").isNull()).agg(F.sum("count")).first()[0]
    )
    sources = platforms.select("ad_platform", "state", "click_count").toDF(
        "source", "row", "left"
    )
    targets = platforms.select("ad_platform", "state").toDF("target", "column")
    return join_dimension(
        join_dimension(transition_counts, sources, ["source"]), targets, ["target"]
    ).select(
        coalesce("row", lit(_START)).alias("row"),
        coalesce("column", lit(_PURCHASE)).alias("column"),
        (col("count") / coalesce("left", lit(journey_count))).alias("value"),
    )
