"""Deterministic deduplication that keeps one complete row per key.

Rows are selected with an aggregate rather than a window, so partial aggregation reduces them
before the shuffle and heavily skewed keys cost no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.operators.frames import replicate_rows
from tillhouse.operators.joins import join_dimension

_DUPLICATE_COUNT_COL = "_copies"


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ascending by `order_by` then the other columns, nulls last."""
    sort_exprs = []
    for name in _get_sort_columns(df, keys, order_by):
        sort_exprs += [col(name).isNull().alias(f"_{name}_is_null"), col(name)]
    return _select_row_per_key(df, keys, F.min(struct(*sort_exprs)))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, descending by `order_by` then the other columns, nulls last."""
    return _select_row_per_key(
        df, keys, F.max(struct(*_get_sort_columns(df, keys, order_by)))
    )


def get_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return the rows that `distinct` drops, one per dropped occurrence."""
    return _replicate_by_count(
        _count_occurrences(df).withColumn(
            _DUPLICATE_COUNT_COL, col(_DUPLICATE_COUNT_COL) - 1
        )
    )


def get_key_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `deduplicate_by_min` drops, one per dropped occurrence."""
    row_counts = _count_occurrences(df)
    duplicate_keys = (
        row_counts.groupBy(*keys)
        .agg(F.sum(_DUPLICATE_COUNT_COL).alias("_rows"))
        .filter(col("_rows") > 1)
    )
    candidates = join_dimension(
        row_counts, duplicate_keys, keys, "left_semi", match_nulls=True
    )
    retained_df = deduplicate_by_min(candidates, keys, order_by).withColumn(
        _DUPLICATE_COUNT_COL, lit(-1)
    )
    dropped_counts = (
        candidates.unionByName(retained_df)
        .groupBy(df.columns)
        .agg(F.sum(_DUPLICATE_COUNT_COL).alias(_DUPLICATE_COUNT_COL))
    )
    return _replicate_by_count(dropped_counts)


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(agg_expr.alias("_chosen"))
    return aggregated_df.select(
        *[name if name in keys else f"_chosen.{name}" for name in df.columns]
    )


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias(_DUPLICATE_COUNT_COL))


def _replicate_by_count(row_counts: DataFrame) -> DataFrame:
    return replicate_rows(row_counts, col(_DUPLICATE_COUNT_COL), "_copy").drop(
        _DUPLICATE_COUNT_COL, "_copy"
    )
