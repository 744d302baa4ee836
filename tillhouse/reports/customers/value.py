"""Customer value metrics. `orders` must have one row per order ID."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, lit, months_between, when

from tillhouse.functions.columns import safe_divide, truncating_div
from tillhouse.functions.money import from_cents, sum_cents, sum_money, to_cents
from tillhouse.functions.times import days_before, start_of_day, utc_month
from tillhouse.operators.ranking import ranked_histogram
from tillhouse.storage.scratch import materialize

MAX_RFM_SCORE = 5


def buying_summary(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency, order count and spend from orders placed before `as_of`."""
    return (
        orders.filter(col("order_date") < start_of_day(as_of))
        .groupBy("customer_id")
        .agg(
            days_before(as_of, F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            sum_money("net_amount").alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Extend `buying_summary` with 1-5 scores by the share of buyers ranked strictly lower."""
    rfm_metrics = materialize(buying_summary(orders, as_of))
    ranking_exprs = {
        "r_score": -col("recency_days").cast("long"),
        "f_score": col("order_count"),
        "m_score": to_cents("spend"),
    }
    unpivoted = rfm_metrics.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "name", "merit"
    )
    histogram = ranked_histogram(unpivoted, ["name"], "merit")
    count_below = col("rows_up_to") - col("frequency")
    score_expr = 1 + truncating_div(count_below * MAX_RFM_SCORE, col("group_rows"))
    # Scores are monotonic in `merit`, so only each score's lower bound is needed (at most 15 rows).
    thresholds = histogram.groupBy("name", score_expr).min("merit").collect()

    scores = dict.fromkeys(ranking_exprs, lit(1))
    for name, score, threshold in thresholds:
        scores[name] = greatest(
            scores[name], when(ranking_exprs[name] >= threshold, score)
        )
    return rfm_metrics.withColumns(scores)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and spend by first-order month and months since the first order."""
    monthly_spend = orders.groupBy(
        "customer_id", utc_month("order_date").alias("month")
    ).agg(sum_cents("net_amount").alias("cents"))
    # In both windows, each partition has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        monthly_spend.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            from_cents("cents").alias("spend"),
            safe_divide(
                from_cents(F.sum("cents").over(cohort_window)), cohort_size
            ).alias("value_per_customer"),
        )
    )
