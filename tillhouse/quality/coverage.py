"""Calendar coverage and daily load volume checks for fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import fill_missing_days

# Each day is compared with the same weekday in the previous BASELINE_WEEKS weeks. It is anomalous
# if it deviates by more than ANOMALY_FACTOR and the baseline is large enough to rule out noise.
BASELINE_WEEKS = 5
ANOMALY_FACTOR = 1.5
MIN_BASELINE_ROWS = 20


def rows_per_day(rows: DataFrame, time: str) -> DataFrame:
    """Return the `row_count` per UTC `day` of `time`, with that day's `date_key` from `rows`."""
    grouped = rows.groupBy(utc_day(time).alias("day"), "date_key")
    return grouped.agg(count("*").alias("row_count"))


def calendar_coverage(daily: DataFrame) -> DataFrame:
    """Summarize `rows_per_day` output: rows with no date key, by cause, and the overall date range."""
    day, row_count = col("day"), col("row_count")
    is_outside_calendar = day.isNotNull() & col("date_key").isNull()
    return daily.agg(
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(day.isNull(), row_count)).alias("without_time"),
        sum_or_zero(when(is_outside_calendar, row_count)).alias("outside_calendar"),
        count_if(is_outside_calendar).alias("missing_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def check_load_volumes(
    events_df: DataFrame, calendar_df: DataFrame, as_of: date
) -> DataFrame:
    """Count rows per `table_name` and UTC day of `time`, and flag volume anomalies.

    Each table's date range runs from its first to its last day in the calendar, and at least
    through the day before `as_of`, so a stalled feed shows up as empty days.

    The baseline, `usual_rows`, is the median for the same weekday in previous weeks, so a single
    outage or sale doesn't distort later weeks. `verdict` is `empty`, `low`, `high` or `usual`, or
    null if the history is too short or the baseline volume too low.
    """
    dates_df = broadcast(
        calendar_df.select(col("date").alias("day"), "date_key", "day_name")
    )
    counts_df = events_df.groupBy("table_name", utc_day("time").alias("day")).count()
    previous_day_row = struct(
        date_sub(lit(as_of.isoformat()), 1).alias("day"), lit(0).alias("count")
    )
    daily_df = (
        counts_df.join(dates_df, "day", "left_semi")
        .select("table_name", inline(array(struct("day", "count"), previous_day_row)))
        .groupBy("table_name", "day")
        .agg(F.sum("count").alias("row_count"))
    )
    filled_df = fill_missing_days(daily_df, ["table_name"], "day", "row_count")

    # Each window partition has at most one row per calendar day.
    window = Window.partitionBy("table_name").orderBy("day")
    lagged_counts = [
        lag("row_count", 7 * (week + 1)).over(window) for week in range(BASELINE_WEEKS)
    ]
    median = sort_array(array(*lagged_counts))[BASELINE_WEEKS // 2]
    baseline_df = filled_df.withColumn(
        "usual_rows", when(lagged_counts[-1].isNotNull(), median)
    )

    row_count = col("row_count")
    baseline = col("usual_rows")
    verdict = (
        when(row_count == 0, "empty")
        .when(row_count * ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    return baseline_df.join(dates_df, "day").select(
        "table_name",
        "date_key",
        "day_name",
        row_count,
        baseline,
        when(baseline >= MIN_BASELINE_ROWS, verdict).alias("verdict"),
    )
