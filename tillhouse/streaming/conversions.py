"""Stream-stream join of ad clicks and add-to-cart events."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    nanos_to_time,
    plus_seconds,
    time_bucket,
)
from tillhouse.reports.marketing.campaigns import get_promoted_products
from tillhouse.storage.changelog import ChangeLog
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.transform.activity import ADD

MATCH_WINDOW_SECONDS = SECONDS_PER_HOUR
GUEST_CUSTOMER_ID = 1

_MATCH_SCHEMA = (
    "click_id bigint, activity_id bigint, customer_id bigint, campaign_id bigint, "
    "product_id bigint, clicked_at timestamp, added_at timestamp"
)


@dataclass(eq=False)
class ClickToCartJob(StreamingJob):
    """Joins each click to its customer's cart adds of the promoted product in the following hour.

    Either side may arrive first or late. `campaigns` is called once, when the job starts.

    The join key includes an hourly bucket, so only events that are close in time are compared.
    `shared_account` represents many users, so its clicks are salted across `salts` keys to reduce
    skew.
    """

    campaigns: Callable[[], DataFrame] = field(kw_only=True)
    shared_account: int = field(default=GUEST_CUSTOMER_ID, kw_only=True)
    salts: int = field(default=8, kw_only=True)

    output_mode = "append"
    pinned = ("shared_account", "salts")

    @property
    def log(self) -> ChangeLog:
        return self._log("matches", _MATCH_SCHEMA)

    def changes(self, landing: LandingZone) -> DataFrame:
        num_salts = when(
            col("customer_id") == self.shared_account, self.salts
        ).otherwise(1)
        click_bucket = time_bucket("clicked_at", MATCH_WINDOW_SECONDS)
        # Materialize a snapshot so a campaign refresh can't delete files the running job reads.
        products = materialize(get_promoted_products(self.campaigns()).dropna())
        clicks = (
            landing.stream(self.spark, "ad_clicks")
            .dropna()
            .join(products, "campaign_id")
            .withColumn("clicked_at", nanos_to_time("click_time"))
            .drop("click_time", "ad_platform")
            .distinct()
            .withColumn("salt", pmod(F.hash("click_id", "clicked_at"), num_salts))
            .withColumn("slot", explode(array(click_bucket, click_bucket + 1)))
        )
        cart_adds = (
            landing.stream(self.spark, "cart_activity")
            .dropna()
            .filter(col("activity_type") == ADD)
            .withColumn("added_at", nanos_to_time("activity_time"))
            .drop("activity_time", "activity_type")
            .distinct()
            .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
            .withColumn("slot", time_bucket("added_at", MATCH_WINDOW_SECONDS))
        )
        candidates = clicks.join(
            cart_adds, ["customer_id", "product_id", "slot", "salt"]
        ).drop("slot", "salt")
        window_end = plus_seconds("clicked_at", MATCH_WINDOW_SECONDS)
        return candidates.filter(col("added_at").between(col("clicked_at"), window_end))
