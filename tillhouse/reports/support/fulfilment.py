"""Order fulfilment and return metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    nullif,
    when,
)

from tillhouse.functions.columns import safe_divide
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import utc_day, utc_month
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import materialize
from tillhouse.transform.sales import CANCELLED
from tillhouse.transform.shipments import DELIVERED, SHIPPED


def completed_deliveries(shipments: DataFrame) -> DataFrame:
    """Return the latest delivered record with a valid transit time for each shipment."""
    is_completed = (col("shipment_status") == DELIVERED) & (
        col("shipping_duration") >= 0
    )
    order_by = ["delivery_date", "shipment_date", "carrier"]
    return deduplicate_by_max(shipments.filter(is_completed), ["shipment_id"], order_by)


def build_order_milestones(
    orders: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Derive each order's stage and its first shipment, last delivery and first return dates."""
    status = col("shipment_status")
    is_dispatched = status.isin(SHIPPED, DELIVERED)
    shipment_summary = shipments.groupBy("order_id").agg(
        count_distinct("shipment_id").alias("parcel_count"),
        F.min(when(is_dispatched, col("shipment_date"))).alias("first_shipped"),
        F.max(when(status == DELIVERED, col("delivery_date"))).alias("last_delivered"),
    )
    first_returns = returns.groupBy("order_id").agg(
        F.min("return_date").alias("first_returned")
    )
    stage = (
        when(col("first_returned").isNotNull(), "returned")
        .when(col("last_delivered").isNotNull(), "delivered")
        .when(col("first_shipped").isNotNull(), "shipped")
        .otherwise("ordered")
    )
    days_to_deliver = datediff(utc_day("last_delivered"), utc_day("order_date"))
    return (
        orders.select("order_id", "order_date")
        .join(shipment_summary, "order_id", "left")
        .join(first_returns, "order_id", "left")
        .fillna(0, ["parcel_count"])
        .withColumns({"stage": stage, "days_to_deliver": days_to_deliver})
    )


def compute_daily_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog for each day on which orders were placed or first dispatched.

    Cancelled orders are excluded. A dispatch dated before its order is clamped to the order date.
    """
    dispatches = (
        shipments.filter(col("shipment_status").isin(SHIPPED, DELIVERED))
        .groupBy("order_id")
        .agg(F.min(utc_day("shipment_date")).alias("sent"))
    )
    placed_on = utc_day("order_date")
    dispatched_on = when(col("sent").isNotNull(), greatest("sent", placed_on))
    daily_counts = (
        orders.filter(col("order_status") != CANCELLED)
        .join(dispatches, "order_id", "left")
        .select(placed_on.alias("placed"), dispatched_on.alias("dispatched"))
        .unpivot([], ["placed", "dispatched"], "step", "backlog_day")
        .dropna()
        .groupBy("backlog_day")
        .agg(
            *[
                count_if(col("step") == step).alias(step)
                for step in ("placed", "dispatched")
            ]
        )
    )
    # An unpartitioned window is safe here: there is one row per day regardless of order volume.
    day_window = Window.orderBy("backlog_day")
    return daily_counts.withColumn(
        "waiting", F.sum(col("placed") - col("dispatched")).over(day_window)
    )


def summarize_carriers_by_month(shipments: DataFrame) -> DataFrame:
    """Aggregate deliveries, delays and transit days by carrier and dispatch month."""
    # The exact percentile is cheap: it keeps one counter per distinct duration, in whole days.
    p90 = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY shipping_duration)")
    return (
        completed_deliveries(shipments)
        .groupBy("carrier", utc_month("shipment_date").alias("month_start"))
        .agg(
            count("*").alias("delivered"),
            F.sum("is_delayed_delivery").alias("delayed"),
            avg("is_delayed_delivery").alias("delayed_rate"),
            avg("shipping_duration").alias("mean_days"),
            p90.cast("int").alias("p90_days"),
        )
    )


def summarize_return_reasons(returns: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate return count, refunds and share of returns by category and reason.

    Reasons are normalized for case and surrounding whitespace.
    """
    reason = coalesce(nullif(normalize_label("reason"), lit("")), lit("unknown"))
    by_product = returns.groupBy("product_id", reason.alias("reason")).agg(
        count("*").alias("returns"), sum_cents("refund_amount").alias("cents")
    )
    reasons = materialize(
        join_dimension(by_product, categories, ["product_id"])
        .groupBy("category", "reason")
        .agg(
            F.sum("returns").alias("return_count"),
            from_cents(F.sum("cents")).alias("refunded"),
        )
    )
    # Reasons may be high-cardinality free text, so a per-category window could be too large.
    totals = reasons.groupBy("category").agg(F.sum("return_count").alias("all_returns"))
    return join_dimension(reasons, totals, ["category"], match_nulls=True).select(
        *reasons.columns, safe_divide("return_count", "all_returns").alias("share")
    )
