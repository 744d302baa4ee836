"""Register raw tables in the Spark catalog so they can be queried in place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.steps import run_concurrently
from tillhouse.sources.raw import (
    resolve_raw_path,
    read_with_merged_schema,
    list_raw_tables,
)
from tillhouse.storage.files import qualify_path


def register_raw_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] | None = None,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Infer the schemas of raw tables (default: all available) and register each as `raw_<table>`.

    No data is copied. Tables are registered as temporary views or, if `schema` names an existing
    catalog schema, as external tables in that schema, visible to other sessions. Returns the
    DataFrames keyed by `raw_<table>`.
    """

    def register_table(table: str) -> DataFrame:
        path = resolve_raw_path(spark, data_dir, table)
        df = read_with_merged_schema(spark, path)
        if schema is None:
            df.createOrReplaceTempView(f"raw_{table}")
        else:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({df.schema.toDDL()}) "
                "USING PARQUET LOCATION ?",
                [f"{schema}.raw_{table}", qualify_path(spark, path)],
            )
        return df

    registered_dfs = run_concurrently(
        spark, register_table, tables or list_raw_tables(spark, data_dir)
    )
    return {f"raw_{table}": df for table, df in registered_dfs.items()}
