"""Table and column profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.times import parse_time
from tillhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_source,
)


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results, with `table_name` as the first column."""
    return union_with_source({name: profile_fn(df) for name, df in tables.items()})


def count_rows(**metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per `table_name` and metric; null if a metric has no DataFrame for a table.

    All DataFrames are counted in a single stage.
    """
    ones_df = union_by_name(
        df.select(lit(table).alias("table_name"), lit(1).alias(name))
        for name, tables in metrics.items()
        for table, df in tables.items()
    )
    zeros_df = create_literal_df(
        ones_df.sparkSession,
        (
            {"table_name": table, name: 0}
            for name, tables in metrics.items()
            for table in tables
        ),
        ", ".join(["table_name string", *[f"{name} int" for name in metrics]]),
    )
    totals = [F.sum(name).alias(name) for name in metrics]
    return union_by_name([zeros_df, ones_df]).groupBy("table_name").agg(*totals)


def profile_columns(
    rows: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per `column_name` with its named aggregates, computed in a single scan."""
    results = [
        struct(
            lit(column).alias("column_name"),
            *[agg.alias(name) for name, agg in aggs.items()],
        )
        for column, aggs in metrics.items()
    ]
    return rows.agg(array(*results).alias("columns")).select(inline("columns"))


def table_shape(rows: DataFrame) -> DataFrame:
    """Return the column count, row count and distinct row count."""
    return (
        rows.groupBy(rows.columns)
        .agg(count("*").alias("_copies"))
        .agg(
            lit(len(rows.columns)).alias("column_count"),
            sum_or_zero("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
        )
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and null count.

    String columns also report their maximum length and number of parseable timestamps.
    """

    def build_metrics(position: int, name: str, dtype: str) -> dict[str, Column]:
        is_string = dtype == "string"
        return {
            "column_position": lit(position),
            "data_type": lit(dtype),
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "max_length": F.max(length(name)) if is_string else lit(None).cast("int"),
            "time_values": (
                count(parse_time(name)) if is_string else lit(None).cast("long")
            ),
        }

    columns = enumerate(rows.dtypes, start=1)
    return profile_columns(
        rows, {name: build_metrics(i, name, dtype) for i, (name, dtype) in columns}
    )


def column_fingerprint(rows: DataFrame) -> DataFrame:
    """Compute exact column metrics to detect lost, duplicated, trimmed or corrupt values in a copy."""

    def build_metrics(name: str, dtype: str) -> dict[str, Column]:
        total_length = (
            sum_or_zero(length(name)) if dtype == "string" else lit(None).cast("long")
        )
        return {
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "distinct_count": count_distinct(name),
            "text_length": total_length,
        }

    return profile_columns(
        rows, {name: build_metrics(name, dtype) for name, dtype in rows.dtypes}
    )
