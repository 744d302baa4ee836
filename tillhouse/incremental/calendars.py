"""Extend the stored calendar and backfill missing date keys in existing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, row_number

from tillhouse.functions.columns import sum_or_zero
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.frames import union_by_name, union_with_source
from tillhouse.plans.steps import run_concurrently
from tillhouse.storage.files import join_path
from tillhouse.storage.rewriting import RewritableTable
from tillhouse.storage.scratch import materialize
from tillhouse.transform.calendar import (
    build_calendar,
    validate_calendar,
    with_date_key,
)
from tillhouse.transform.tables import CLEAN_TABLES
from tillhouse.transform.zone import TransformedZone


def extend_calendar(
    spark: SparkSession, calendar_dir: str, zone_dir: str, first: date, last: date
) -> DataFrame:
    """Append the missing dates in a range to a stored calendar and backfill the zone's date keys.

    Existing keys and all other columns are unchanged, and no raw table is read. Returns the date,
    total row count and rows backfilled by this run, per table and date key. Idempotent: a rerun,
    even after an interruption, leaves completed work unchanged.
    """
    calendar = spark.read.parquet(calendar_dir)
    new_dates = build_missing_dates(validate_calendar(calendar), first, last)
    if not new_dates.isEmpty():
        conform_to_schema(new_dates, calendar.schema).coalesce(1).write.parquet(
            calendar_dir, "append"
        )
    zone = TransformedZone(spark, zone_dir, calendar_dir)
    zone.keep_calendar()

    dated_tables = [name for name, table in CLEAN_TABLES.items() if table.dated_by]
    counts = union_with_source(
        run_concurrently(spark, lambda table: _backfill(zone, table), dated_tables)
    )
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in ("row_count", "backfilled_rows")
    ]
    date_lookup = zone.calendar.select("date_key", col("date").alias("calendar_day"))
    counts_with_dates = counts.join(broadcast(date_lookup), "date_key", "left")
    return counts_with_dates.groupBy("table_name", "date_key", "calendar_day").agg(
        *agg_exprs
    )


def build_missing_dates(calendar: DataFrame, first: date, last: date) -> DataFrame:
    """Build the missing calendar rows in a range, with sequential keys after the current max."""
    max_key = calendar.agg(F.max("date_key")).first()[0] or 0
    missing_dates = build_calendar(calendar.sparkSession, first, last).join(
        calendar, "date", "left_anti"
    )
    # A calendar has at most `MAX_DAYS` rows, so a single-partition window is safe.
    return missing_dates.withColumn(
        "date_key", max_key + row_number().over(Window.orderBy("date"))
    )


def _backfill(zone: TransformedZone, table_name: str) -> DataFrame:
    """Backfill a table's null date keys and return total and backfilled row counts per key."""
    table = RewritableTable.of_folder(zone.spark, join_path(zone.folder, table_name))
    table.recover()
    time_col = CLEAN_TABLES[table_name].dated_by
    key_is_null = isnull("date_key")

    def resolve_missing_keys(df: DataFrame) -> DataFrame:
        return with_date_key(
            df.filter(key_is_null).drop("date_key"), time_col, zone.calendar
        )

    backfilled = (
        resolve_missing_keys(zone.read(table_name))
        .filter(~key_is_null)
        .groupBy("date_key")
    )
    backfilled = materialize(backfilled.agg(count("*").alias("backfilled_rows")))
    if not backfilled.isEmpty():
        table.rewrite(
            lambda df: df.filter(~key_is_null).unionByName(resolve_missing_keys(df))
        )
    return union_by_name(
        [
            table.read().groupBy("date_key").agg(count("*").alias("row_count")),
            backfilled,
        ]
    )
