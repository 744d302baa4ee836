"""Alerts for orders that miss the dispatch SLA."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from tillhouse.functions.columns import is_true
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    parse_time,
    plus_seconds,
    time_bucket,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.changelog import ChangeLog, merge_latest_by_key
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.transform.sales import CANCELLED, ORDER_QUALITY_RULE
from tillhouse.transform.shipments import DELIVERED, SHIPPED

# Order rows populate all four key columns; dispatch summaries have a null customer and order date.
_KEY_COLUMNS = ("order_id", "slot", "customer_id", "order_date")
_STATE_SCHEMA = (
    "order_id bigint, slot bigint, customer_id bigint, order_date timestamp, "
    "last_in_slot timestamp, first_in_next timestamp"
)


@dataclass(eq=False)
class UnshippedOrdersJob(StreamingJob):
    """Tracks orders that aren't dispatched within `allowed_hours` of being placed.

    An on-time dispatch clears its order even if its row arrives late or before the order row.

    Time buckets (`slot`) are as long as the SLA window, so an order's window spans the end of one
    bucket and the start of the next. However many dispatch rows there are, only two timestamps are
    needed per order id and bucket: the last dispatch in that bucket and the first in the next.
    """

    allowed_hours: int = field(default=72, kw_only=True)

    pinned = ("allowed_hours",)

    @property
    def log(self) -> ChangeLog:
        return self._log("orders", _STATE_SCHEMA, self._without_cleared_orders)

    def changes(self, landing: LandingZone) -> DataFrame:
        orders = ORDER_QUALITY_RULE.complete(landing.stream(self.spark, "orders"))
        orders = orders.filter(col("order_status") != CANCELLED).drop("order_status")
        dispatches = (
            landing.stream(self.spark, "shipments")
            .filter(col("shipment_status").isin(SHIPPED, DELIVERED))
            .select("order_id", parse_time("shipment_date").alias("sent"))
            .dropna()
            .withColumn("back", explode(lit([0, 1])))
            .select(
                "order_id",
                (self._slot("sent") - col("back")).alias("slot"),
                when(col("back") == 0, col("sent")).alias("last_in_slot"),
                when(col("back") == 1, col("sent")).alias("first_in_next"),
            )
        )
        return (
            union_by_name(
                [orders.withColumn("slot", self._slot("order_date")), dispatches]
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.max("last_in_slot").alias("last_in_slot"),
                F.min("first_in_next").alias("first_in_next"),
            )
        )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return orders with `due_at` before `now`; if omitted, treat all deadlines as passed."""
        pending = self.log.read().filter(col("order_date").isNotNull())
        alerts = pending.select(
            "order_id", "customer_id", "order_date", self._due.alias("due_at")
        )
        return alerts.filter(col("due_at") < lit(now)) if now else alerts

    def publish(self, now: datetime | None = None) -> DataFrame:
        """Overwrite the support team's plain Parquet `alerts` folder with the result of `read`."""
        return replace_folder(self.read(now), join_path(self.folder, "alerts"))

    @property
    def _due(self) -> Column:
        return plus_seconds("order_date", self.allowed_hours * SECONDS_PER_HOUR)

    def _slot(self, time_col: str) -> Column:
        return time_bucket(time_col, self.allowed_hours * SECONDS_PER_HOUR)

    def _without_cleared_orders(self, df: DataFrame) -> DataFrame:
        """Return the latest dispatch summaries and the orders with no on-time dispatch."""
        get_latest = merge_latest_by_key(*_KEY_COLUMNS)
        is_order = col("order_date").isNotNull()
        orders = get_latest(df.filter(is_order))
        summaries = get_latest(df.filter(~is_order))
        dispatch_times = struct("last_in_slot", "first_in_next").alias("sent")
        joined_df = join_dimension(
            orders,
            summaries.select("order_id", "slot", dispatch_times),
            ["order_id", "slot"],
        )
        sent_after_order = col("sent.last_in_slot") >= col("order_date")
        is_on_time = is_true(
            sent_after_order | (col("sent.first_in_next") <= self._due)
        )
        return joined_df.filter(~is_on_time).drop("sent").union(summaries)
