"""Skew-tolerant joins for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
)

from tillhouse.functions.columns import is_true

MAX_BROADCAST_ROWS = 500_000
# Fits in MAX_BROADCAST_ROWS 64-bit words. Prime, so that evenly spaced IDs use all of the bits.
_SIEVE_BITS = 31_999_939


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `fact_df`, whose join keys may be skewed, to `dim_df`, with the fact columns first.

    No join hint is set: Spark broadcasts the dimension if it is small enough and shuffles otherwise.
    In a shuffle join, adaptive query execution (AQE) splits a skewed partition only if both sides
    come directly from their own shuffle and nothing downstream relies on the join's partitioning.
    Grouping the dimension by the key just before the join, or grouping by the key after it,
    silently disables this. Adding the key hash to the join condition leaves the result unchanged
    but gives the join its own partitioning, so AQE can always split it.
    """
    fact_types = dict(fact_df.dtypes)
    dim_types = dict(dim_df.dtypes)
    for key in keys:
        if fact_types[key] != dim_types[key]:
            raise TypeError(
                f"{key} has two types: {fact_types[key]} and {dim_types[key]}"
            )
    key_aliases = {key: f"_{key}_twin" for key in keys}
    conditions = [
        equal_null(key, alias) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    return fact_df.join(dim_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` (including null) may be in `keys_df`, and the rest.

    `df` is not shuffled: the lookup keys are broadcast as a bitmap whose size is bounded regardless
    of the key count. Keys can collide on a bit, so the first result may contain false positives.
    """
    bit_index = coalesce(pmod(key, lit(_SIEVE_BITS)).cast("int"), lit(0))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_set = is_true(col("_bits").bitwiseAND(bit_mask) != 0)
    return joined_df.filter(is_set).select(df.columns), joined_df.filter(
        ~is_set
    ).select(df.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is at most `max_rows`.

    Spark's auto-broadcast threshold ignores the other side of the join. Use this when the other
    side is very expensive to shuffle. Larger tables fall back to a regular shuffle join.
    """
    return broadcast(df) if df.count() <= max_rows else df
