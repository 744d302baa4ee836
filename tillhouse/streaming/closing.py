"""Finalized daily click counts, for invoices and reports that must not change."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, greatest, lit, percentile

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.times import start_of_day, utc_day
from tillhouse.storage.changelog import ChangeLog
from tillhouse.storage.files import (
    exists,
    join_path,
    list_names,
    publish_text,
    read_text,
)
from tillhouse.storage.scratch import TempWorkspace
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.streaming.clicks import read_deduplicated_clicks

# A day is active once it reaches both this click count and this fraction of typical daily volume.
MIN_DAY_CLICKS = 2
MIN_DAY_SHARE = 0.02

_CLICK_SCHEMA = (
    "click_id bigint, customer_id bigint, campaign_id bigint, click_time bigint, "
    "ad_platform string, click_timestamp timestamp"
)


@dataclass(eq=False)
class FinalizedDailyClicksJob(StreamingJob):
    """Counts clicks per day and platform, closing a day `delay_days` after it ends in event time.

    Late clicks for a closed day don't change its count; they are quarantined for backfill.
    Event-time progress comes from `get_latest_active_day` over all clicks so far, so it is
    independent of batch size and of the date on which the job runs.
    """

    delay_days: int = field(default=2, kw_only=True)

    output_mode = "append"

    @property
    def log(self) -> ChangeLog:
        schema = (
            "click_day date, ad_platform string, click_count bigint, late_clicks bigint"
        )
        return self._log("counts", schema, _merge_counts)

    def changes(self, landing: LandingZone) -> DataFrame:
        return read_deduplicated_clicks(self.spark, landing)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        cutoff_date = self.first_open_day(before=batch)
        is_late = col("click_timestamp") < start_of_day(cutoff_date)
        with TempWorkspace() as workspace:
            clicks = workspace.store("clicks", batch_df)
            self._log("quarantine", _CLICK_SCHEMA).append(clicks.filter(is_late), batch)
            grouped = clicks.groupBy(
                utc_day("click_timestamp").alias("click_day"), "ad_platform"
            )
            counts = grouped.agg(
                count_if(~is_late).alias("click_count"),
                count_if(is_late).alias("late_clicks"),
            )
            self.log.append(counts, batch)

        marker_path = join_path(self.folder, "open_from", str(batch))
        if not exists(self.spark, marker_path):
            if latest_active_day := get_latest_active_day(self.log.read()):
                cutoff_date = max(
                    cutoff_date, latest_active_day - timedelta(self.delay_days)
                )
            publish_text(self.spark, marker_path, cutoff_date.isoformat())

    def first_open_day(self, before: int | None = None) -> date:
        """Return the earliest day still accepting clicks, currently or before the given batch."""
        marker_dir = join_path(self.folder, "open_from")
        batches = [int(name) for name in list_names(self.spark, marker_dir)]
        prior_batches = [batch for batch in batches if before is None or batch < before]
        if not prior_batches:
            return date.min
        return date.fromisoformat(
            read_text(self.spark, join_path(marker_dir, str(max(prior_batches))))
        )

    def quarantined(self) -> DataFrame:
        """Return the clicks that arrived after their day was closed."""
        return self._log("quarantine", _CLICK_SCHEMA).read()

    def read(self) -> DataFrame:
        """Return on-time and late click counts per day and platform, with an `is_closed` flag."""
        is_closed = start_of_day("click_day") < start_of_day(self.first_open_day())
        return self.log.read().withColumn("is_closed", is_closed)


def get_latest_active_day(counts: DataFrame) -> date | None:
    """Return the latest active `click_day` whose previous day is also active.

    This guards against bad timestamps: scattered outliers are too few to make any day active, and
    stuck clocks only affect a single day.
    """
    daily_totals = counts.groupBy("click_day").agg(F.sum("click_count").alias("clicks"))
    weighted_median = daily_totals.select(
        percentile("clicks", 0.5, col("clicks"))
    ).scalar()
    active_days = daily_totals.filter(
        col("clicks") >= greatest(lit(MIN_DAY_CLICKS), MIN_DAY_SHARE * weighted_median)
    )
    next_days = active_days.select(date_add("click_day", 1).alias("click_day"))
    return (
        active_days.select("click_day")
        .intersect(next_days)
        .agg(F.max("click_day"))
        .first()[0]
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("click_count", "late_clicks")
    ]
    return counts.groupBy("click_day", "ad_platform").agg(
        *sum_exprs, F.max("batch").alias("batch")
    )
