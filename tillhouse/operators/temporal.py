"""As-of joins and time-range aggregations that avoid a per-key cross product.

A join on the key with a time condition compares every row with every event for that key, which is
infeasible for a hot key such as a shared guest account. These operators instead union both sides
into one timeline and scan it once with `ordered_window`, so their cost is that of a sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.times import MICROS_PER_SECOND
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordered import ordered_window, running_max, running_sum

# Sort by timeline position, then by side, then by a hash that salts skewed timestamps.
_SORT_COLUMNS = ("_position", "_turn", "_spread")


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    forward: bool = False,
    within_seconds: int | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before `row_time`.

    With `forward`, match the earliest event at or after that time instead. Timestamp ties resolve
    to the event with the greatest remaining columns, compared in order. Event columns are null if
    there is no match, or none within `within_seconds`. Null keys and timestamps never match.
    """
    event_cols = [name for name in events_df.columns if name not in keys]
    direction = -1 if forward else 1
    position = unix_micros(event_time) * direction
    valid_events_df = events_df.dropna(subset=[*keys, event_time]).select(
        *keys,
        *_build_sort_columns(position, 0, event_cols),
        struct(position.alias("_position"), *event_cols).alias("_event"),
    )
    probes_df = df.select(
        "*", *_build_sort_columns(unix_micros(row_time) * direction, 1, df.columns)
    )
    timeline_df = ordered_window(
        union_by_name([probes_df, valid_events_df]),
        keys,
        _SORT_COLUMNS,
        _match=running_max("_event"),
    )

    match = col("_match")
    if within_seconds is not None:
        gap_micros = col("_position") - match["_position"]
        match = when(gap_micros <= within_seconds * MICROS_PER_SECOND, match)
    return timeline_df.filter(col("_turn") == 1).select(
        *df.columns, *[match[name].alias(name) for name in event_cols]
    )


def sum_events_in_range(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    end: ColumnOrName,
    event_time: ColumnOrName,
    sums: Mapping[str, ColumnOrName],
    first_event: str | None = None,
) -> DataFrame:
    """For each row, sum the events with the same key between `start` and `end`, inclusive.

    Each sum is the difference of two running totals, which is exact for integers and decimals, and
    is 0 if no events match. `first_event` names an output column for the earliest matching event's
    timestamp. Rows in `df` must be distinct, and each `start` must be at or before its `end`.
    """
    # Scan in descending time order, so at `start` the last event seen is the earliest one.
    position = -unix_micros(event_time)
    value_cols = [as_column(value).alias(f"_{name}") for name, value in sums.items()]
    valid_events_df = (
        events_df.dropna(subset=list(keys))
        .filter(position.isNotNull())
        .select(
            *keys, *value_cols, *_build_sort_columns(position, 0, events_df.columns)
        )
    )
    probes_df = df.withColumn("_turn", explode(lit([-1, 1])))
    bound = when(col("_turn") == 1, as_column(start)).otherwise(as_column(end))
    probes_df = probes_df.select(
        *df.columns, *_build_sort_columns(-unix_micros(bound), col("_turn"), df.columns)
    )

    measures = {name: running_sum(f"_{name}") for name in sums}
    is_start = col("_turn") == 1
    aggs = [
        F.sum(when(is_start, col(name)).otherwise(-col(name))).alias(name)
        for name in sums
    ]
    if first_event:
        measures[first_event] = running_max(when(col("_turn") == 0, col("_position")))
        first_event_position = F.max(first_event)
        is_in_range = first_event_position >= F.min("_position")
        aggs.append(
            when(is_in_range, timestamp_micros(-first_event_position)).alias(
                first_event
            )
        )
    timeline_df = ordered_window(
        union_by_name([probes_df, valid_events_df]), keys, _SORT_COLUMNS, **measures
    )
    return timeline_df.filter(col("_turn") != 0).groupBy(df.columns).agg(*aggs)


def _build_sort_columns(
    position: Column, side_order: Column | int, salt_cols: Sequence[str]
) -> list[Column]:
    values = (position, lit(side_order), F.hash(*salt_cols))
    return [value.alias(name) for value, name in zip(values, _SORT_COLUMNS)]
