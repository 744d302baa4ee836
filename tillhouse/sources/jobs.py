"""Jobs that stage, profile and query raw tables before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profile import column_profile, profile_tables, table_shape
from tillhouse.plans.steps import run_concurrently
from tillhouse.sources.catalog import register_raw_tables
from tillhouse.sources.raw import RAW_ZONE
from tillhouse.sources.staging import stage_tables
from tillhouse.storage.scratch import new_run_folder

# Aggregate or deduplicate each table by order ID first, so hot keys cannot skew the joins.
ORDER_FOLLOW_UP_SQL = """
WITH orders AS (
    SELECT order_status, order_id, count(*) AS copies FROM raw_orders GROUP BY ALL
),
shipped AS (SELECT DISTINCT order_id FROM raw_shipments),
returned AS (SELECT DISTINCT order_id FROM raw_returns)
SELECT order_status,
       sum(copies) AS order_rows,
       count(orders.order_id) AS order_count,
       count(orders.order_id) - count(shipped.order_id) AS without_shipment,
       count(returned.order_id) AS with_return
FROM orders
LEFT JOIN shipped ON shipped.order_id = orders.order_id
LEFT JOIN returned ON returned.order_id = orders.order_id
GROUP BY order_status
"""


def stage_raw_tables(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Stage each extract in its own folder under `prefix` and return each table's shape."""
    folders = stage_tables(spark, data_dir, prefix or new_run_folder(spark, RAW_ZONE))
    staged_dfs = run_concurrently(
        spark, lambda table: spark.read.parquet(folders[table]), folders
    )
    return profile_tables(staged_dfs, table_shape)


def raw_catalog_profile(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Infer the raw tables' schemas, register the tables in place and profile every column."""
    return profile_tables(
        register_raw_tables(spark, data_dir, schema=schema), column_profile
    )


def raw_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = ORDER_FOLLOW_UP_SQL
) -> DataFrame:
    """Run a SQL statement against the raw tables (`raw_orders`, `raw_returns`, etc.).

    The default query counts unshipped orders and orders with returns for each order status.
    """
    register_raw_tables(spark, data_dir)
    return spark.sql(statement)
