"""Sessionization of streaming cart events into shopping visits."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from tillhouse.functions.times import seconds_between, time_bucket
from tillhouse.storage.changelog import ChangeLog, merge_latest_by_key
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.transform.activity import ADD, CHECKOUT, clean_cart_activity

_COUNT_COLUMNS = ("event_count", "add_count", "checkout_count")


@dataclass(eq=False)
class CartVisitsJob(StreamingJob):
    """Tracks each customer's visits, which end after more than `gap_seconds` of inactivity.

    Time buckets (`slot`) are as long as the gap. A customer's events in one bucket always belong to
    the same visit, so an event updates a single stored row regardless of lateness or visit length.
    Buckets are merged into visits at read time.
    """

    gap_seconds: int = field(default=1_800, kw_only=True)

    pinned = ("gap_seconds",)

    @property
    def log(self) -> ChangeLog:
        base_schema = "customer_id bigint, slot bigint, visit_start timestamp, visit_end timestamp"
        schema = ", ".join(
            [base_schema, *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        return self._log("slots", schema, merge_latest_by_key("customer_id", "slot"))

    def changes(self, landing: LandingZone) -> DataFrame:
        events = clean_cart_activity(landing.stream(self.spark, "cart_activity"))
        return (
            events.dropna(subset=["customer_id", "activity_time"])
            .groupBy(
                "customer_id",
                time_bucket("activity_time", self.gap_seconds).alias("slot"),
            )
            .agg(
                F.min("activity_time").alias("visit_start"),
                F.max("activity_time").alias("visit_end"),
                count("*").alias("event_count"),
                count_if(col("activity_type") == ADD).alias("add_count"),
                count_if(col("activity_type") == CHECKOUT).alias("checkout_count"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per visit."""
        # The window holds one row per time bucket, regardless of the customer's event volume.
        customer_window = Window.partitionBy("customer_id").orderBy("slot")
        idle_seconds = seconds_between(
            lag("visit_end").over(customer_window), "visit_start"
        )
        return (
            self.log.read()
            .withColumn("is_first", idle_seconds > self.gap_seconds)
            .withColumn("visit", count_if("is_first").over(customer_window))
            .groupBy("customer_id", "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            )
            .drop("visit")
        )
