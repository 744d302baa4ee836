"""Data retention: delete inactive customers' profiles and null out their IDs in related tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from tillhouse.functions.times import start_of_day
from tillhouse.operators.frames import union_by_name, union_with_source
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.steps import run_concurrently
from tillhouse.storage.rewriting import RewritableTable
from tillhouse.storage.scratch import TempWorkspace
from tillhouse.warehouse.store import Warehouse

CUSTOMER_TABLE = "dim_customers"
# Tables with a `customer_id`, mapped to the timestamp column that indicates customer activity.
ACTIVITY_TIME_COLUMNS = {
    CUSTOMER_TABLE: "signup_date",
    "fact_orders": "order_date",
    "fact_web_sessions": "session_start",
    "fact_cart_activity": "activity_time",
    "dim_reviews": "review_date",
    "fact_ad_clicks": "click_timestamp",
    "temp_fact_ad_clicks": "click_timestamp",
}


def erase_inactive_customers(warehouse: Warehouse, cut_off: date) -> DataFrame:
    """Erase customers found by `find_inactive_customers` from warehouse and quarantine tables.

    Returns, per table, the number of rows erased by this run and the resulting row, anonymous row
    and distinct customer counts. Amounts are unchanged and erased IDs are not retained. Profiles
    are deleted last, so a retry after an interruption finds the same customers. The raw and
    transformed zones are not modified, so reloading from them restores the erased customers.
    """
    spark = warehouse.spark
    targets_by_table = {
        table: warehouse.rewritable(table) for table in ACTIVITY_TIME_COLUMNS
    }
    run_concurrently(
        spark,
        RewritableTable.recover,
        [target for targets in targets_by_table.values() for target in targets],
    )

    with TempWorkspace() as workspace:
        inactive_ids = workspace.store(
            "dormant", find_inactive_customers(warehouse, cut_off)
        )

        def erase_from_table(table: str) -> list[int]:
            return [
                _erase_customer_rows(
                    target, inactive_ids, delete=table == CUSTOMER_TABLE
                )
                for target in targets_by_table[table]
            ]

        erased_counts = run_concurrently(
            spark,
            erase_from_table,
            targets_by_table,
            after={CUSTOMER_TABLE: targets_by_table.keys() - {CUSTOMER_TABLE}},
        )

    def compute_metrics(table: str) -> DataFrame:
        return warehouse.read(table).agg(
            lit(erased_counts[table][0]).cast("long").alias("erased_rows"),
            count("*").alias("row_count"),
            count_if(isnull("customer_id")).alias("anonymous_rows"),
            count_distinct("customer_id").alias("customer_count"),
        )

    return union_with_source(
        {warehouse.name_of(table): compute_metrics(table) for table in targets_by_table}
    )


def find_inactive_customers(warehouse: Warehouse, cut_off: date) -> DataFrame:
    """Return the IDs of customers with a profile but no activity on or after `cut_off` (UTC)."""
    active_ids = union_by_name(
        warehouse.read(table)
        .filter(col(time_column) >= start_of_day(cut_off))
        .select("customer_id")
        for table, time_column in ACTIVITY_TIME_COLUMNS.items()
    )
    customer_ids = (
        warehouse.read(CUSTOMER_TABLE).select("customer_id").dropna().distinct()
    )
    return customer_ids.join(active_ids.distinct(), "customer_id", "left_anti")


def _erase_customer_rows(
    table: RewritableTable, inactive_ids: DataFrame, delete: bool
) -> int:
    def apply_erasure(df: DataFrame) -> DataFrame:
        if delete:
            return join_dimension(df, inactive_ids, ["customer_id"], "left_anti")
        flagged_df = join_dimension(
            df, inactive_ids.withColumn("is_dormant", lit(True)), ["customer_id"]
        )
        masked_id = when(isnull("is_dormant"), col("customer_id"))
        return flagged_df.withColumn("customer_id", masked_id).drop("is_dormant")

    affected_count = join_dimension(
        table.read(), inactive_ids, ["customer_id"], "left_semi"
    ).count()
    if affected_count:
        table.rewrite(apply_erasure)
    return affected_count
