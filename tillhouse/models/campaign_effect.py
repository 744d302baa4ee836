"""Estimate incremental campaign revenue using difference-in-differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tillhouse.functions.columns import safe_divide, sum_or_zero
from tillhouse.functions.times import utc_day
from tillhouse.operators.joins import join_dimension
from tillhouse.reports.marketing.campaigns import get_campaign_runs
from tillhouse.storage.scratch import materialize
from tillhouse.transform.sales import CANCELLED


def estimate_campaign_effects(
    campaigns: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compare each campaign's product revenue during its run with a counterfactual baseline.

    The control group is the category's never-promoted products. The baseline is the control's
    revenue during the run, scaled by the product-to-control revenue ratio on non-campaign days, so
    it tracks seasonality and trend. Overlapping campaigns split each day's revenue in proportion to
    their clicks per day. Lines of cancelled orders are excluded, as are lines without a `date_key`,
    since one bad timestamp could extend the comparison period by years.

    The estimate is null for a product that is promoted every day or a category without a control
    group. The method assumes that campaigns don't cannibalize sales from the control group.
    """
    cancelled_orders = orders.filter(col("order_status") == CANCELLED).select(
        "order_id"
    )
    valid_lines = order_lines.dropna(subset=["date_key", "net_amount"])
    daily_sales = materialize(
        join_dimension(valid_lines, cancelled_orders, ["order_id"], "left_anti")
        .groupBy("product_id", utc_day("order_date").alias("day"))
        .agg(
            F.sum("net_amount").alias("revenue"),
            F.sum(col("net_amount") ** 2).alias("squares"),
        )
    )
    click_counts = clicks.groupBy("campaign_id").agg(count("*").alias("clicks"))
    campaign_runs = materialize(
        join_dimension(get_campaign_runs(campaigns), categories, ["product_id"])
        .join(click_counts, "campaign_id", "left")
        .fillna(0, ["clicks"])
    )
    never_promoted_sales = join_dimension(
        daily_sales, _get_distinct_products(campaign_runs), ["product_id"], "left_anti"
    )
    control_sales = materialize(
        join_dimension(never_promoted_sales, categories, ["product_id"])
        .groupBy("category", "day")
        .agg(F.sum("revenue").alias("control"))
    )

    campaign_days = _explode_campaign_days(campaign_runs, daily_sales)
    promoted_days = campaign_days.groupBy("product_id", "category", "day").agg(
        F.sum("push").alias("all_push")
    )
    promoted_days = join_dimension(
        promoted_days, control_sales, ["category", "day"], match_nulls=True
    )
    promoted_days = materialize(
        promoted_days.join(daily_sales, ["product_id", "day"], "left").drop("category")
    )

    attribution_share = col("push") / col("all_push")
    campaign_totals = (
        join_dimension(campaign_days, promoted_days, ["product_id", "day"])
        .groupBy("campaign_id", "product_id", "run_days", "clicks")
        .agg(
            sum_or_zero(attribution_share * col("revenue")).alias("actual_revenue"),
            sum_or_zero(attribution_share * attribution_share * col("squares")).alias(
                "squares"
            ),
            sum_or_zero(attribution_share * col("control")).alias("control"),
        )
    )
    scale = when(col("quiet_control") > 0, safe_divide("control", "quiet_control"))
    baseline = scale * col("quiet_revenue")
    # Order lines arrive independently, so revenue variance is the sum of squared line amounts.
    standard_error = sqrt(col("squares") + scale * scale * col("quiet_squares"))
    return join_dimension(
        campaign_totals,
        _compute_baseline_totals(
            campaign_runs, daily_sales, control_sales, promoted_days
        ),
        ["product_id"],
    ).select(
        *("campaign_id", "product_id", "run_days", "clicks", "actual_revenue"),
        baseline.alias("baseline_revenue"),
        (col("actual_revenue") - baseline).alias("extra_revenue"),
        standard_error.alias("standard_error"),
    )


def _get_distinct_products(campaign_runs: DataFrame) -> DataFrame:
    return campaign_runs.select("product_id", "category").distinct()


def _explode_campaign_days(
    campaign_runs: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Explode each campaign into its days within the sales date range, or one null day if it has none."""
    min_sales_day, max_sales_day = daily_sales.agg(F.min("day"), F.max("day")).first()
    start_day = greatest("first_day", lit(min_sales_day).cast("date"))
    end_day = least("last_day", lit(max_sales_day).cast("date"))
    days = when(
        lit(min_sales_day is not None) & (start_day <= end_day),
        sequence(start_day, end_day),
    )
    attribution_weight = (col("clicks") + 1) / col("run_days")
    return campaign_runs.withColumn("push", attribution_weight).withColumn(
        "day", explode_outer(days)
    )


def _compute_baseline_totals(
    campaign_runs: DataFrame,
    daily_sales: DataFrame,
    control_sales: DataFrame,
    promoted_days: DataFrame,
) -> DataFrame:
    """Compute totals over non-campaign days for each promoted product and its control group."""
    metrics = ("revenue", "squares", "control")

    def sum_metrics(df: DataFrame, group_key: str, prefix: str) -> DataFrame:
        sums = [
            F.sum(name).alias(prefix + name) for name in metrics if name in df.columns
        ]
        return df.groupBy(group_key).agg(*sums)

    product_totals = (
        join_dimension(
            _get_distinct_products(campaign_runs),
            sum_metrics(control_sales, "category", "all_"),
            ["category"],
            match_nulls=True,
        )
        .join(sum_metrics(daily_sales, "product_id", "all_"), "product_id", "left")
        .join(
            sum_metrics(promoted_days, "product_id", "promoted_"), "product_id", "left"
        )
        .fillna(0.0)
    )
    # Round off floating-point error from the subtraction so it isn't mistaken for non-campaign revenue.
    baseline_cols = {
        name: F.round(col(f"all_{name}") - col(f"promoted_{name}"), 2)
        for name in metrics
    }
    baseline_cols["squares"] = greatest(baseline_cols["squares"], lit(0.0))
    return product_totals.select(
        "product_id",
        *[column.alias(f"quiet_{name}") for name, column in baseline_cols.items()],
    )
