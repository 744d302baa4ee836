"""Primary key, foreign key and string length checks for any named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_source,
)
from tillhouse.operators.profile import profile_columns


def key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate key value with its row count."""
    key_value = col("key_value")
    counts_df = rows.groupBy(col(key).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    violation = when(key_value.isNull(), "null_key").otherwise("repeated_key")
    return counts_df.filter(key_value.isNull() | (col("row_count") > 1)).select(
        key_value, violation.alias("violation"), "row_count"
    )


def key_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """For each non-key column, count the duplicate non-null keys that have conflicting values.

    The result is empty if there are no duplicate keys. Values are compared by 64-bit hash to avoid
    shuffling long strings.
    """
    non_key_cols = rows.drop(key).columns
    hashes = {name: xxhash64(name, isnull(name)) for name in non_key_cols}
    duplicates_df = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("_rows"),
            *[
                (F.min(value) != F.max(value)).alias(name)
                for name, value in hashes.items()
            ],
        )
        .filter(col("_rows") > 1)
    )
    metrics = {
        name: {"repeated_keys": count("*"), "conflicting_keys": count_if(name)}
        for name in non_key_cols
    }
    return profile_columns(duplicates_df, metrics).filter(col("repeated_keys") > 0)


def length_violations(rows: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """For each column in `limits`, return the count and maximum length of values over the limit."""

    def build_metrics(column: str, limit: int) -> dict:
        invalid_length = when(length(column) > limit, length(column))
        return {
            "length_limit": lit(limit),
            "rows_too_long": count(invalid_length),
            "longest": F.max(invalid_length),
        }

    return profile_columns(
        rows, {column: build_metrics(column, limit) for column, limit in limits.items()}
    )


def count_foreign_key_values(
    child_tables: Mapping[str, DataFrame], parent_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return the `row_count` and `is_orphan` flag for each child table, column and value.

    Child tables must contain only their integer foreign keys, and parent tables only their key,
    with matching column names. Each table is scanned once, and child rows are pre-aggregated by
    value before a single join.
    """
    child_keys_df = union_with_source(
        {name: _unpivot_keys(df) for name, df in child_tables.items()}, "child_table"
    )
    counts_df = child_keys_df.groupBy(child_keys_df.columns).agg(
        count("*").alias("row_count")
    )
    parent_keys_df = (
        union_by_name(map(_unpivot_keys, parent_tables))
        .distinct()
        .withColumn("_known", lit(True))
    )
    return (
        counts_df.join(parent_keys_df, ["child_column", "value"], "left")
        .withColumn("is_orphan", col("value").isNotNull() & col("_known").isNull())
        .select(*counts_df.columns, "is_orphan")
    )


def summarize_foreign_keys(
    child_tables: Mapping[str, DataFrame], parent_tables: Sequence[DataFrame]
) -> DataFrame:
    """Count the total rows, null rows, orphan rows and distinct orphan values per foreign key."""
    foreign_keys_df = create_literal_df(
        parent_tables[0].sparkSession,
        (
            {"child_table": name, "child_column": column}
            for name, df in child_tables.items()
            for column in df.columns
        ),
        "child_table string, child_column string",
    )
    row_count = col("row_count")
    return (
        union_by_name(
            [count_foreign_key_values(child_tables, parent_tables), foreign_keys_df]
        )
        .groupBy("child_table", "child_column")
        .agg(
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(when(col("value").isNull(), row_count)).alias("null_rows"),
            sum_or_zero(when(col("is_orphan"), row_count)).alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_values"),
        )
    )


def _unpivot_keys(rows: DataFrame) -> DataFrame:
    long_keys_df = rows.select(*[col(name).cast("long") for name in rows.columns])
    return long_keys_df.unpivot([], rows.columns, "child_column", "value")
