"""Change data capture (CDC) for sources that only provide full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.operators.joins import join_dimension
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose distinct rows differ, with change type and row counts.

    Rows are compared by value, not by hash, and keys do not need to be unique.
    """
    before = old_df.withColumn("_is_new", lit(False))
    after = new_df.withColumn("_is_new", lit(True))
    row_versions = (
        before.unionByName(after)
        .filter(col(key).isNotNull())
        .groupBy(old_df.columns)
        .agg((~F.min("_is_new")).alias("_in_old"), F.max("_is_new").alias("_in_new"))
    )
    change_type = (
        when(col("old_rows") == 0, "insert")
        .when(col("new_rows") == 0, "delete")
        .otherwise("update")
    )
    return (
        row_versions.groupBy(key)
        .agg(
            count_if("_in_old").alias("old_rows"),
            count_if("_in_new").alias("new_rows"),
            F.max(col("_in_old") != col("_in_new")).alias("differs"),
        )
        .filter("differs")
        .select(key, change_type.alias("change_type"), "old_rows", "new_rows")
    )


def write_change_set(
    old_df: DataFrame, new_df: DataFrame, key: str, folder: str
) -> DataFrame:
    """Write the changed keys to `<folder>/keys` and their new rows to `<folder>/rows`.

    Deleting these keys from the old snapshot and inserting these rows reproduces the new one.
    Returns the written keys (see `find_changed_keys`).
    """
    changed_keys = replace_folder(
        find_changed_keys(old_df, new_df, key), join_path(folder, "keys")
    )
    changed_rows = join_dimension(
        new_df, changed_keys.select(key, "change_type"), [key], "inner"
    ).distinct()
    replace_folder(changed_rows, join_path(folder, "rows"))
    return changed_keys
