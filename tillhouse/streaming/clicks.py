"""Click stream jobs. Identical clicks are deduplicated however far apart they arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tillhouse.storage.changelog import ChangeLog, merge_latest_by_key
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.transform.calendar import read_calendar, with_date_key
from tillhouse.transform.marketing import clean_clicks, with_promotion
from tillhouse.warehouse.derived import click_facts
from tillhouse.warehouse.model import TABLES


def read_deduplicated_clicks(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Read the click stream, dropping incomplete rows and emitting each click on first arrival."""
    return clean_clicks(landing.stream(spark, "ad_clicks"))


@dataclass(eq=False)
class ClickFactsJob(StreamingJob):
    """Appends attributed clicks to the click fact table.

    `campaigns` returns the cleaned campaigns. The campaigns and the calendar in `calendar_dir` are
    reloaded for every batch, so a running job picks up new campaigns and dates.
    """

    campaigns: Callable[[], DataFrame] = field(kw_only=True)
    calendar_dir: str | None = field(default=None, kw_only=True)

    output_mode = "append"

    @property
    def log(self) -> ChangeLog:
        return self._log("facts", TABLES["fact_ad_clicks"].schema.toDDL())

    def changes(self, landing: LandingZone) -> DataFrame:
        return read_deduplicated_clicks(self.spark, landing)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        calendar = read_calendar(self.spark, self.calendar_dir)
        enriched_df = with_date_key(
            with_promotion(batch_df, self.campaigns()), "click_timestamp", calendar
        )
        self.log.append(click_facts(enriched_df), batch)


class HourlyClicksJob(StreamingJob):
    """Counts clicks per platform in one-hour windows that slide every 15 minutes."""

    @property
    def log(self) -> ChangeLog:
        window_schema = "window_start timestamp, window_end timestamp"
        schema = f"{window_schema}, ad_platform string, click_count bigint"
        return self._log(
            "counts", schema, merge_latest_by_key("window_start", "ad_platform")
        )

    def changes(self, landing: LandingZone) -> DataFrame:
        sliding_window = window("click_timestamp", "1 hour", "15 minutes")
        counts = (
            read_deduplicated_clicks(self.spark, landing)
            .groupBy(sliding_window, "ad_platform")
            .count()
        )
        return counts.select("window.*", "ad_platform", "count").toDF(
            "window_start", "window_end", "ad_platform", "click_count"
        )
