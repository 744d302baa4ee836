"""Customer profiles enriched with metrics from other tables.

Each table is reduced to one row per join key before joining. This prevents fan-out from inflating
the metrics and leaves the guest account as a single row, like any other customer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.columns import safe_divide, sum_or_zero
from tillhouse.functions.money import from_cents, sum_cents, sum_money
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.transform.shipments import DELIVERED


def summarize_segments(
    customers: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Aggregate customers, buyers, orders, spend and late deliveries by age group and gender."""
    deliveries = (
        shipments.filter(col("shipment_status") == DELIVERED)
        .groupBy("order_id")
        .agg(F.max("is_delayed_delivery").alias("was_late"))
    )
    buyer_metrics = (
        orders.join(deliveries, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            sum_cents("net_amount").alias("cents"),
            count("was_late").alias("delivered"),
            F.sum("was_late").alias("delayed"),
        )
    )
    return (
        deduplicate_by_min(
            customers.select("customer_id", "age_group", "gender"), ["customer_id"]
        )
        .join(buyer_metrics, "customer_id", "left")
        .groupBy("age_group", "gender")
        .agg(
            count("*").alias("customer_count"),
            count("orders").alias("buyer_count"),
            sum_or_zero("orders").alias("order_count"),
            from_cents(sum_or_zero("cents")).alias("spend"),
            sum_or_zero("delivered").alias("delivered_orders"),
            sum_or_zero("delayed").alias("delayed_orders"),
        )
        .withColumn("delayed_rate", safe_divide("delayed_orders", "delivered_orders"))
    )


def build_customer_overview(
    customers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    events_by_metric: Mapping[str, DataFrame],
) -> DataFrame:
    """Build one row per customer with order metrics, refunds and distinct event counts.

    `events_by_metric` maps each output column name to a DataFrame with two columns: `customer_id`
    and the event ID to count.
    """
    refunds = returns.groupBy("order_id").agg(
        sum_cents("refund_amount").alias("refund_cents")
    )
    order_metrics = (
        orders.join(refunds, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_money("net_amount").alias("spend"),
            F.max("order_date").alias("last_order"),
            from_cents(sum_or_zero("refund_cents")).alias("refunded"),
        )
    )
    profile = (
        customers.select("customer_id")
        .distinct()
        .join(order_metrics, "customer_id", "left")
    )
    for name, events in events_by_metric.items():
        (event_id_col,) = events.drop("customer_id").columns
        counts = events.groupBy("customer_id").agg(
            count_distinct(event_id_col).alias(name)
        )
        profile = profile.join(counts, "customer_id", "left")
    return profile.fillna(0, ["order_count", "spend", "refunded", *events_by_metric])
