"""The calendar dimension and date key lookup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    date_format,
    day,
    lit,
    month,
    to_date,
    weekday,
    weekofyear,
    year,
)

from tillhouse.functions.times import parse_time, utc_day

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2025, 12, 31)
MAX_DAYS = 100_000


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, keyed by yyyyMMdd. Weeks and weekdays follow ISO 8601 (Monday = 1)."""
    num_days = (end_date - start_date).days + 1
    if not 0 < num_days <= MAX_DAYS:
        raise ValueError(
            f"a calendar spans 1 to {MAX_DAYS} days, not {start_date} to {end_date}"
        )
    dates_df = spark.range(num_days, numPartitions=1).select(
        date_add(lit(start_date.isoformat()), col("id").cast("int")).alias("date")
    )
    return dates_df.select(
        (year("date") * 10_000 + month("date") * 100 + day("date")).alias("date_key"),
        "date",
        day("date").alias("day"),
        date_format("date", "EEEE").alias("day_name"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        year("date").alias("year"),
        weekofyear("date").alias("week_of_year"),
        (weekday("date") + 1).alias("day_of_week"),
        (weekday("date") >= 5).alias("is_weekend"),
    )


def read_calendar(spark: SparkSession, folder: str | None) -> DataFrame:
    """Read and validate the Parquet calendar in `folder`, or build the default if none is given."""
    return (
        validate_calendar(spark.read.parquet(folder))
        if folder
        else build_calendar(spark)
    )


def validate_calendar(df: DataFrame) -> DataFrame:
    """Validate a calendar and return it with a normalized `date` column.

    Raises `ValueError` if a date or key is null or duplicated (duplicates would fan out fact rows),
    or if the calendar is too large to broadcast.
    """
    calendar = normalize_date_column(df)
    count_exprs = count("*"), count_distinct("date"), count_distinct("date_key")
    num_rows, num_days, num_keys = calendar.agg(*count_exprs).first()
    if not num_rows == num_days == num_keys <= MAX_DAYS:
        raise ValueError(
            f"this is not a calendar: it has {num_rows} rows for {num_days} days, {num_keys} keys"
        )
    return calendar


def normalize_date_column(df: DataFrame) -> DataFrame:
    """Convert a calendar's `date` column, which may be a timestamp or string, to a UTC date."""
    date_exprs = {"timestamp": utc_day("date"), "string": utc_day(parse_time("date"))}
    return df.withColumn(
        "date", date_exprs.get(dict(df.dtypes)["date"], to_date("date"))
    )


def with_date_key(df: DataFrame, time_col: str, calendar: DataFrame) -> DataFrame:
    """Add the `date_key` for the UTC date of `time_col`, or null if it isn't in the calendar.

    `calendar` comes from `build_calendar` or `validate_calendar`, which cap it at `MAX_DAYS` rows.
    """
    date_lookup = broadcast(calendar.select(col("date").alias("_day"), "date_key"))
    return df.join(date_lookup, utc_day(time_col) == col("_day"), "left").drop("_day")
