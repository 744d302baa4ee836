"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    from_json,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

_COPIES_PER_TASK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    # Each union re-analyses its entire plan, so build a balanced tree rather than a chain.
    dfs = list(dfs)
    midpoint = len(dfs) // 2
    if not midpoint:
        return dfs[0]
    return union_by_name(dfs[:midpoint]).unionByName(
        union_by_name(dfs[midpoint:]), allowMissingColumns=True
    )


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Apply `union_by_name`, adding each row's source table name as the first column."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def replicate_rows(
    df: DataFrame, num_copies: Column, index_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repeat each row `num_copies` times, indexed from 1. Large counts are split across tasks.

    If `num_partitions` is omitted, Spark chooses it based on the size of `df`.
    """
    chunk_starts = sequence(lit(1).cast("long"), num_copies, lit(_COPIES_PER_TASK))
    chunks = df.filter(num_copies > 0).withColumn("_start", explode(chunk_starts))
    indices = sequence(
        "_start", least(num_copies, col("_start") + _COPIES_PER_TASK - 1)
    )
    keys = chunks.columns
    repartitioned_df = (
        chunks.repartition(num_partitions, *keys)
        if num_partitions
        else chunks.repartition(*keys)
    )
    return repartitioned_df.withColumn(index_col, explode(indices)).drop("_start")


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Fill date gaps in each group with a `value_col` of 0. Expects one row per group and day."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    date_range = sequence(date_col, coalesce(date_sub(next_date, 1), date_col))
    exploded_df = daily_df.withColumn("_span", date_range).select(
        *keys, value_col, posexplode("_span").alias("_offset", date_col)
    )
    filled_value = when(col("_offset") == 0, col(value_col)).otherwise(0)
    return exploded_df.select(*keys, date_col, filled_value.alias(value_col))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM, without starting Python workers."""
    parsed_rows = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)
