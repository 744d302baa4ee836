"""Auditing and reconciliation of the raw rows dropped during cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_json

from tillhouse.functions.columns import sum_or_zero
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.profile import profile_tables
from tillhouse.operators.screen import MISSING_VALUE, DUPLICATE
from tillhouse.transform.tables import CLEAN_TABLES

FILTERED_TABLES = [name for name, table in CLEAN_TABLES.items() if table.screen]


def get_dropped_rows(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table name, reason and JSON content of each raw row dropped during cleaning."""
    row_json = to_json("raw_row", {"ignoreNullFields": "false"}).alias("raw_row")
    dropped_by_table = {
        name: CLEAN_TABLES[name].screen.dropped(df) for name, df in raw_tables.items()
    }
    return profile_tables(dropped_by_table, lambda df: df.select("reason", row_json))


def reconcile_row_counts(
    raw_tables: Mapping[str, DataFrame], dropped_df: DataFrame
) -> DataFrame:
    """Count each table's input rows, dropped rows by reason, and retained rows."""
    input_counts_df = profile_tables(
        raw_tables, lambda df: df.agg(count("*").alias("rows_in"))
    )
    return (
        union_by_name([input_counts_df, dropped_df.select("table_name", "reason")])
        .groupBy("table_name")
        .agg(
            sum_or_zero("rows_in").alias("rows_in"),
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in (MISSING_VALUE, DUPLICATE)
            ],
        )
        .withColumn("kept", col("rows_in") - col(MISSING_VALUE) - col(DUPLICATE))
    )
