"""Streaming ingestion of web sessions, cart events and reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import union_with_source
from tillhouse.storage.files import join_path
from tillhouse.streaming.base import LandingZone
from tillhouse.transform.calendar import read_calendar, with_date_key
from tillhouse.transform.tables import CLEAN_TABLES
from tillhouse.warehouse.model import TABLES

EVENT_TIME_COLUMNS = {
    "web_sessions": "session_start",
    "cart_activity": "activity_time",
    "reviews": "review_date",
}


@dataclass(frozen=True)
class EventTablesJob:
    """Appends to the three event tables under `folder` using stateless queries and the file sink.

    The tables receive the same rows as the batch transform produces, each exactly once. The
    calendar in `calendar_dir`, or the default calendar if unset, is read when the queries start.
    """

    spark: SparkSession
    folder: str
    calendar_dir: str | None = None

    def start(self, landing: LandingZone) -> list[StreamingQuery]:
        """Start one query per table, or resume them from their checkpoints."""
        return [self._start(landing, table) for table in EVENT_TIME_COLUMNS]

    def read(self, table: str) -> DataFrame:
        """Read a table's rows from committed batches."""
        (schema,) = (
            target.schema for target in TABLES.values() if target.source == table
        )
        return self.spark.read.schema(schema).parquet(join_path(self.folder, table))

    def daily_summary(self) -> DataFrame:
        """Return the row count, distinct customers and latest event time per table and UTC day."""
        events_by_table = {
            table: self.read(table).select("customer_id", col(time_col).alias("at"))
            for table, time_col in EVENT_TIME_COLUMNS.items()
        }
        return (
            union_with_source(events_by_table)
            .groupBy("table_name", utc_day("at").alias("event_day"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("customer_id").alias("customer_count"),
                F.max("at").alias("latest_event"),
            )
        )

    def _start(self, landing: LandingZone, table: str) -> StreamingQuery:
        table_spec = CLEAN_TABLES[table]
        df = table_spec.clean(landing.stream(self.spark, table))
        if table_spec.dated_by:
            calendar = read_calendar(self.spark, self.calendar_dir)
            df = with_date_key(df, table_spec.dated_by, calendar)
        writer = df.writeStream.format("parquet").option(
            "path", join_path(self.folder, table)
        )
        return landing.start(writer, join_path(self.folder, "checkpoints", table))
