"""Metrics computed from cleaned web sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from tillhouse.functions.columns import safe_divide
from tillhouse.functions.times import seconds_between, start_of_day, utc_day, utc_month
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.ordered import ordered_window, running_sum
from tillhouse.operators.temporal import sum_events_in_range
from tillhouse.transform.activity import ADD, CHECKOUT

BOUNCE_SECONDS = 10


def session_duration_seconds() -> Column:
    """Return the session duration in seconds, or null if negative or a timestamp is missing."""
    duration = seconds_between("session_start", "session_end")
    return when(duration >= 0, duration)


def compute_engagement_metrics(sessions: DataFrame) -> DataFrame:
    """Compute sessions, visitors, mean duration and bounce rate by month, device and browser.

    Duplicate session rows are counted once.
    """
    duration = session_duration_seconds()
    return (
        sessions.filter(col("date_key").isNotNull())
        .distinct()
        .groupBy(
            utc_month("session_start").alias("month_start"), "device_type", "browser"
        )
        .agg(
            count("*").alias("session_count"),
            count_distinct("customer_id").alias("customer_count"),
            count(duration).alias("timed_sessions"),
            avg(duration).alias("mean_seconds"),
            safe_divide(count_if(duration < BOUNCE_SECONDS), count(duration)).alias(
                "bounce_rate"
            ),
        )
    )


def count_session_cart_events(sessions: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Count the customer's distinct cart events between the start and end of each session.

    Sessions are deduplicated by ID, keeping the row with the latest end time. An event that falls
    within overlapping sessions is counted in each of them.
    """
    valid_sessions = (
        sessions.filter(session_duration_seconds().isNotNull())
        .select("session_id", "customer_id", "session_start", "session_end")
        .dropna()
        .withColumn("latest_first", -unix_seconds("session_end"))
    )
    deduplicated = deduplicate_by_min(
        valid_sessions, ["session_id"], ["latest_first", "session_start", "customer_id"]
    )
    count_exprs = {
        "event_count": lit(1),
        "add_count": (col("activity_type") == ADD).cast("int"),
        "checkout_count": (col("activity_type") == CHECKOUT).cast("int"),
    }
    session_activity = sum_events_in_range(
        deduplicated.drop("latest_first"),
        cart_events.distinct(),
        ["customer_id"],
        start="session_start",
        end="session_end",
        event_time="activity_time",
        sums=count_exprs,
        first_event="first_event",
    )
    time_to_first_event = seconds_between("session_start", "first_event").alias(
        "seconds_to_first_event"
    )
    return session_activity.select(
        "session_id", "customer_id", *count_exprs, time_to_first_event
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it first occurred for each day with a session start."""
    intervals = (
        sessions.filter(
            col("session_id").isNotNull() & (session_duration_seconds() > 0)
        )
        .groupBy("session_id")
        .agg(
            F.min("session_start").alias("opened"), F.max("session_end").alias("closed")
        )
    )
    # The zero delta at midnight captures sessions that are still open from earlier days.
    timestamps_by_delta = create_map(
        *(lit(1), "opened"),
        *(lit(-1), "closed"),
        *(lit(0), start_of_day(utc_day("opened"))),
    )
    deltas = (
        intervals.select(explode(timestamps_by_delta).alias("step", "at"))
        .groupBy("at")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 1).alias("started"))
    )
    concurrency = ordered_window(
        deltas, [], ["at"], open_sessions=running_sum("change")
    )
    return (
        concurrency.groupBy(utc_day("at").alias("session_day"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max("open_sessions").alias("peak_open"),
            min_by("at", struct(-col("open_sessions"), "at")).alias("peak_at"),
        )
        .filter(col("sessions_started") > 0)
    )
