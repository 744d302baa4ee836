"""Campaign performance metrics. `clicks` must be deduplicated, with no campaign join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    exists,
    explode,
    lit,
    struct,
    trunc,
    when,
)

from tillhouse.functions.columns import safe_divide
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.functions.times import plus_seconds, start_of_day, utc_day
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.frames import union_with_source
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.temporal import as_of_join, sum_events_in_range
from tillhouse.reports.marketing.attribution import LOOKBACK_SECONDS
from tillhouse.storage.scratch import materialize
from tillhouse.transform.activity import ADD


def get_promoted_products(campaigns: DataFrame) -> DataFrame:
    """Return one product per campaign, using the minimum product ID when rows conflict."""
    return campaigns.groupBy("campaign_id").agg(F.min("product_id").alias("product_id"))


def get_campaign_runs(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's earliest valid run, with its product, `first_day` and `last_day`."""
    runs = campaigns.select(
        "campaign_id",
        utc_day("campaign_start_date").alias("first_day"),
        utc_day("campaign_end_date").alias("last_day"),
        "product_id",
    )
    valid_runs = runs.dropna().filter(col("first_day") <= col("last_day"))
    run_days = datediff("last_day", "first_day") + 1
    return deduplicate_by_min(valid_runs, ["campaign_id"]).withColumn(
        "run_days", run_days
    )


def aggregate_monthly_clicks(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count clicks, distinct customers and clicks during a run by month, campaign and platform."""
    # Collapse duplicate campaign rows to one date range per start date.
    date_ranges = (
        campaigns.groupBy("campaign_id", utc_day("campaign_start_date").alias("first"))
        .agg(F.max(utc_day("campaign_end_date")).alias("last"))
        .groupBy("campaign_id")
        .agg(collect_list(struct("first", "last")).alias("spans"))
    )
    in_run = exists(
        "spans",
        lambda date_range: col("day").between(date_range["first"], date_range["last"]),
    )
    return (
        join_dimension(
            clicks.withColumn("day", utc_day("click_timestamp")),
            date_ranges,
            ["campaign_id"],
        )
        .withColumns({"in_run": in_run, "is_known": col("spans").isNotNull()})
        .groupBy(
            trunc("day", "month").alias("month_start"), "campaign_id", "ad_platform"
        )
        .agg(
            count("*").alias("click_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.max("is_known").alias("known_campaign"),
            count_if("in_run").alias("clicks_in_run"),
        )
    )


def compute_sales_lift(campaigns: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compare promoted product sales during each campaign with the prior period of equal length."""
    daily_sales = order_items.groupBy(
        "product_id", utc_day("order_date").alias("day")
    ).agg(
        F.sum("quantity").alias("quantity"), sum_cents("net_amount").alias("net_cents")
    )
    periods = get_campaign_runs(campaigns).withColumn("runs_back", explode(lit([0, 1])))
    offset_days = col("runs_back") * col("run_days")
    period_sales = sum_events_in_range(
        periods,
        daily_sales,
        ["product_id"],
        start=start_of_day(date_sub("first_day", offset_days)),
        end=start_of_day(date_sub("last_day", offset_days)),
        event_time=start_of_day("day"),
        sums={"units": "quantity", "cents": "net_cents"},
    )
    agg_exprs = []
    for period_offset, period in enumerate(("during", "before")):
        in_period = col("runs_back") == period_offset
        agg_exprs += [
            F.sum(when(in_period, col("units"))).alias(f"units_{period}"),
            from_cents(F.sum(when(in_period, col("cents")))).alias(f"net_{period}"),
        ]
    lift = when(col("units_before") > 0, safe_divide("units_during", "units_before"))
    campaign_sales = period_sales.groupBy("campaign_id", "product_id", "run_days").agg(
        *agg_exprs
    )
    return campaign_sales.withColumn("lift", lift)


def build_conversion_funnel(
    clicks: DataFrame,
    campaigns: DataFrame,
    cart_events: DataFrame,
    purchases: DataFrame,
    window_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Count customers per campaign who clicked, added its product to the cart, then ordered it.

    The add-to-cart and purchase must both occur within `window_seconds` of the customer's first
    click.
    """
    join_keys = ["customer_id", "product_id"]
    first_clicks = clicks.groupBy("campaign_id", "customer_id").agg(
        F.min("click_timestamp").alias("clicked_at")
    )
    clicked = materialize(
        join_dimension(first_clicks, get_promoted_products(campaigns), ["campaign_id"])
    )

    def match_next_step(
        previous_step: DataFrame,
        events: DataFrame,
        previous_time_col: str,
        event_time_col: str,
    ) -> DataFrame:
        """Return the rows of `previous_step` whose next event is within the conversion window.

        A semi join filters the events first to avoid sorting those with no matching join key.
        """
        candidate_events = join_dimension(
            events, previous_step.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        candidate_events = candidate_events.select(
            *join_keys, event_time_col
        ).distinct()
        with_next_event = as_of_join(
            previous_step,
            candidate_events,
            join_keys,
            previous_time_col,
            event_time_col,
            forward=True,
        )
        return with_next_event.filter(
            col(event_time_col) <= plus_seconds("clicked_at", window_seconds)
        )

    cart_adds = cart_events.filter(col("activity_type") == ADD)
    added_to_cart = match_next_step(clicked, cart_adds, "clicked_at", "activity_time")
    purchased = match_next_step(added_to_cart, purchases, "activity_time", "order_date")
    steps = {"clicked": clicked, "carted": added_to_cart, "bought": purchased}
    return (
        union_with_source(steps, "step")
        .groupBy("campaign_id", "product_id")
        .agg(*[count_if(col("step") == step).alias(step) for step in steps])
    )
