"""Running aggregates and lag/lead for groups that are too large for one task.

A standard window sorts each group in a single task, and an unpartitioned window does so for the
whole table. Here rows are range-partitioned into evenly sized slices, so a hot key spans many.
The window is evaluated per slice, then corrected with a carry value from the surrounding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import materialize

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_everything"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice (range partition).

    Attributes:
        within: Computes the slice-local value, given the window within the slice.
        summary: Computes a group's partial aggregate for a slice, given the sort key as a struct.
        carry: Computes a slice's carry, given the summaries and the window over a group's slices.
        combine: Merges the results of `within` and `carry` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum through the current row, ignoring nulls; 0 if all are null."""
    return _running_measure(
        F.sum, value, lambda local, carry: coalesce(local + carry, local, carry, lit(0))
    )


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative maximum through the current row, ignoring nulls."""
    return _running_measure(F.max, value, greatest)


def row_position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the row's entire group."""

    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return WindowMeasure(
        within=lambda window: F.sum(value).over(unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def lag_value(column: str) -> WindowMeasure:
    """Return the column's value in the previous row, or null for a group's first row."""
    return _offset_measure(lag, max_by, column)


def lead_value(column: str) -> WindowMeasure:
    """Return the column's value in the next row, or null for a group's last row."""
    return _offset_measure(lead, min_by, column)


def ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order_by` ascending.

    With no keys, all rows form one group. Rows that tie on `order_by` can't be split across
    slices, so it should be unique within each group.
    """
    if not keys:
        df = df.withColumn(_GLOBAL_GROUP_COL, lit(True))
        keys = [_GLOBAL_GROUP_COL]
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COL, spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(*order_by)
    local_df = sliced_df.withColumns(
        {name: m.within(slice_window) for name, m in measures.items()}
    )

    # Safe to broadcast: at most two rows per shuffle partition, regardless of table size.
    carries_df = broadcast(_compute_carries(sliced_df, keys, order_by, measures))
    local_df = join_dimension(
        local_df, carries_df, [_SLICE_COL, *keys], match_nulls=True
    )
    combined_cols = {
        name: m.combine(col(name), col("_carry")[name]) for name, m in measures.items()
    }
    return local_df.withColumns(combined_cols).drop(
        _SLICE_COL, _GLOBAL_GROUP_COL, "_carry"
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by `order_by` ascending.

    Rows are numbered within each slice as it is materialized, which avoids the second shuffle
    that `ordered_window` would need.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        _SLICE_COL: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(id_cols))

    # One row per shuffle partition, regardless of table size.
    stats_df = sliced_df.groupBy(_SLICE_COL).agg(
        count("*").alias("rows"), F.max(output_col).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(_SLICE_COL)) - col("last")
    offsets_df = broadcast(
        stats_df.coalesce(1).select(_SLICE_COL, offset.alias("_shift"))
    )
    row_number = (col(output_col) + col("_shift")).alias(output_col)
    return sliced_df.join(offsets_df, _SLICE_COL).select(*df.columns, row_number)


def _compute_carries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the carry for each slice's first and last group; only these can span slices."""
    sort_key = struct(*order_by)
    summaries_df = sliced_df.groupBy(_SLICE_COL, *keys).agg(
        *[measure.summary(sort_key).alias(name) for name, measure in measures.items()]
    )
    group = struct(*keys, *measures)
    boundary_groups_df = (
        summaries_df.groupBy(_SLICE_COL)
        .agg(array_distinct(array(F.min(group), F.max(group))).alias("groups"))
        .select(_SLICE_COL, inline("groups"))
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COL)
    carry_cols = [
        measure.carry(name, cross_slice_window).alias(name)
        for name, measure in measures.items()
    ]
    return boundary_groups_df.select(
        _SLICE_COL, *keys, struct(*carry_cols).alias("_carry")
    )


def _running_measure(agg_fn, value: ColumnOrName, combine_fn) -> WindowMeasure:
    def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return WindowMeasure(
        within=lambda window: agg_fn(value).over(cumulative_frame(window, 0)),
        summary=lambda sort_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            cumulative_frame(window, -1)
        ),
        combine=combine_fn,
    )


def _offset_measure(offset_fn, boundary_fn, column: str) -> WindowMeasure:
    # Wrap in a struct to distinguish a null in the adjacent row from no adjacent row in the slice.
    wrapped = struct(column)
    return WindowMeasure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)[column],
    )
