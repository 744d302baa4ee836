"""Write job outputs to Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import exists, join_path


def replace_folder(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Overwrite a Parquet folder with `rows` and return a DataFrame backed by the new files.

    Each task writes its own files; the output is never coalesced into a single file.
    """
    rows.write.mode("overwrite").options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to the folder completed, based on its `_SUCCESS` marker."""
    return exists(spark, join_path(folder, "_SUCCESS"))
