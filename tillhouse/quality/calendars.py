"""Validation of a supplied calendar before any job uses its date keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from tillhouse.operators.frames import union_by_name
from tillhouse.transform.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    normalize_date_column,
)


def check_calendar(
    spark: SparkSession,
    calendar_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Check a stored calendar for null or duplicate keys and dates, and for missing dates.

    Unparseable dates are treated as null. Each violation includes the number of affected rows.
    The result is empty for a valid calendar.
    """
    calendar_df = normalize_date_column(
        spark.read.parquet(calendar_dir)
    ).withColumnRenamed("date", "calendar_day")
    expected_df = build_calendar(spark, first, last).select(
        col("date").alias("calendar_day")
    )
    missing_df = expected_df.join(
        calendar_df.select("calendar_day").distinct(), "calendar_day", "left_anti"
    )
    violations = [
        _find_uniqueness_violations(calendar_df, "date_key", "key"),
        _find_uniqueness_violations(calendar_df, "calendar_day", "day"),
        missing_df.withColumns({"violation": lit("missing_day"), "row_count": lit(0)}),
    ]
    return union_by_name(violations).select(
        "violation", "date_key", "calendar_day", "row_count"
    )


def _find_uniqueness_violations(
    calendar_df: DataFrame, column: str, label: str
) -> DataFrame:
    counts_df = calendar_df.groupBy(column).agg(count("*").alias("row_count"))
    violation = when(isnull(column), f"null_{label}").otherwise(f"repeated_{label}")
    invalid_df = counts_df.filter(isnull(column) | (col("row_count") > 1))
    return invalid_df.withColumn("violation", violation)
