"""Cart abandonment analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillhouse.functions.columns import is_true
from tillhouse.functions.times import days_before, start_of_day
from tillhouse.operators.frames import union_by_name
from tillhouse.transform.activity import ADD, REMOVE


def find_abandoned_items(
    cart_events: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Find cart items not removed or ordered between their latest add and the start of `as_of`."""
    group_cols = ["customer_id", "product_id"]
    cutoff = start_of_day(as_of)
    event_time = col("activity_time")
    event_type = col("activity_type")
    cart_changes = cart_events.filter(
        event_type.isin(ADD, REMOVE) & (event_time < cutoff)
    ).select(
        *group_cols,
        when(event_type == ADD, event_time).alias("added"),
        when(event_type == REMOVE, event_time).alias("left"),
    )
    order_events = purchases.filter(col("order_date") < cutoff).withColumnRenamed(
        "order_date", "left"
    )
    return (
        union_by_name([cart_changes, order_events])
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("added").alias("last_added"),
            count_distinct("added").alias("add_count"),
            F.max("left").alias("last_left"),
        )
        .filter(
            (col("add_count") > 0) & ~is_true(col("last_left") >= col("last_added"))
        )
        .select(
            *group_cols,
            "last_added",
            "add_count",
            days_before(as_of, "last_added").alias("idle_days"),
        )
    )
