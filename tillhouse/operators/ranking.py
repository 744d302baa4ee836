"""Top-N rows and exact quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.operators.ordered import group_sum, ordered_window, running_sum


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its
    top `n` rows per group before the shuffle, so skewed groups are not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's distinct values with their `frequency` and any `extra_aggs`.

    `rows_up_to` is the cumulative frequency, including the current value, and `group_rows` is the
    group size. Unlike `percentile_disc`, this never holds a group's values in one task's memory.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), *extra_aggs
    )
    measures = {
        "rows_up_to": running_sum("frequency"),
        "group_rows": group_sum("frequency"),
    }
    return ordered_window(histogram_df, keys, [value_col], **measures)


def exact_quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate a `ranked_histogram` to the value at rank ceil(q * n), where n is the group size."""
    reaches_quantile = (
        col("rows_up_to") * q.denominator >= col("group_rows") * q.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))
