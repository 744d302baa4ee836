"""End-to-end refresh: stage the extracts, clean them and load the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import sum_money
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.steps import ProgressTracker
from tillhouse.sources.raw import RAW_ZONE
from tillhouse.sources.staging import stage_tables
from tillhouse.storage.files import join_path
from tillhouse.transform.zone import (
    DEFAULT_AS_OF_DATE,
    TRANSFORMED_ZONE,
    TransformedZone,
)
from tillhouse.warehouse.model import AMOUNT_COLUMNS, STAR_TABLES
from tillhouse.warehouse.store import Warehouse


def refresh_warehouse(
    spark: SparkSession,
    extracts_dir: str,
    lake_dir: str,
    run_id: str,
    as_of: date = DEFAULT_AS_OF_DATE,
    calendar_dir: str | None = None,
    partition_facts: bool = False,
    warehouse: Warehouse | None = None,
    on_finished: Callable[[str], None] | None = None,
) -> DataFrame:
    """Refresh the data lake and the warehouse from the extracts, and return `control_totals`.

    The lake contains `raw/`, `transformed/`, `runs/` and, unless one is passed in, `warehouse/`.
    Each table is marked complete under `run_id` once it is fully written. To resume an interrupted
    run, call again with the same `run_id`: completed tables are skipped, and the rest are
    overwritten before anything reads them. A new `run_id` triggers a full refresh.
    """
    warehouse_dir = join_path(lake_dir, "warehouse")
    warehouse = warehouse or Warehouse(
        spark, warehouse_dir, partition_facts=partition_facts
    )
    progress = ProgressTracker(spark, join_path(lake_dir, "runs", run_id), on_finished)
    raw_dir = join_path(lake_dir, RAW_ZONE)
    zone = TransformedZone(spark, join_path(lake_dir, TRANSFORMED_ZONE), calendar_dir)

    stage_tables(spark, extracts_dir, raw_dir, progress)
    zone.rebuild(raw_dir, as_of=as_of, progress=progress)
    warehouse.load(zone, progress=progress)
    return control_totals(warehouse)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each star schema table's row count and, for monetary fact tables, the total amount."""
    return table_totals(warehouse.read, warehouse.name_of, AMOUNT_COLUMNS)


def table_totals(
    read_table: Callable[[str], DataFrame],
    resolve_name: Callable[[str], str],
    amount_cols: Mapping[str, str],
) -> DataFrame:
    """Return each star schema table's `row_count` and `amount`, the sum of its `amount_cols` column."""

    def compute_totals(table: str) -> DataFrame:
        column = amount_cols.get(table)
        amount = (
            sum_money(col(column).cast("double"))
            if column
            else lit(None).cast("double")
        )
        return read_table(table).agg(
            lit(resolve_name(table)).alias("table_name"),
            count("*").alias("row_count"),
            amount.alias("amount"),
        )

    return union_by_name(map(compute_totals, STAR_TABLES))
