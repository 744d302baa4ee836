"""Data quality jobs that validate the cleaned tables against the warehouse model before loading."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_with_source
from tillhouse.operators.profile import profile_tables
from tillhouse.plans.steps import run_concurrently
from tillhouse.quality import audit, constraints, coverage, labels, reconcile
from tillhouse.shop import Shop
from tillhouse.sources.raw import event_time
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.tables import CLEAN_TABLES
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE
from tillhouse.warehouse.derived import inventory_facts, warehouse_sites
from tillhouse.warehouse.model import TABLES

# Maps each cleaned table to the warehouse table whose constraints apply to it. Clicks load through
# a staging table with no declared keys, so they are validated against their final fact table.
_TARGET_TABLES = {
    table.source: table for table in TABLES.values() if table.source in CLEAN_TABLES
}
_TARGET_TABLES["ad_clicks"] = TABLES["fact_ad_clicks"]
_PRIMARY_KEYS = {
    name: target.primary_key
    for name, target in _TARGET_TABLES.items()
    if target.primary_key
}
_TEXT_LIMITS = {
    name: target.text_limits
    for name, target in _TARGET_TABLES.items()
    if target.text_limits
}
_TIME_COLUMNS = {
    name: table.dated_by for name, table in CLEAN_TABLES.items() if table.dated_by
}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in the declared primary keys."""
    tables = Shop(spark, data_dir).tables(_PRIMARY_KEYS)
    return union_with_source(
        _run_check_per_table(constraints.key_violations, tables, _PRIMARY_KEYS)
    )


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting columns among rows with the same primary key, to guide deduplication."""
    shop = Shop(spark, data_dir)
    shop.pin("order_items")
    tables = shop.tables(_PRIMARY_KEYS, keyed=True)
    return union_with_source(
        _run_check_per_table(constraints.key_conflicts, tables, _PRIMARY_KEYS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each of the 24 declared foreign keys."""
    return constraints.summarize_foreign_keys(
        *_get_foreign_key_relations(Shop(spark, data_dir))
    )


def check_orphan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values with row counts so they can be fixed in source systems."""
    value_counts = constraints.count_foreign_key_values(
        *_get_foreign_key_relations(Shop(spark, data_dir))
    )
    return value_counts.filter("is_orphan").drop("is_orphan")


def check_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing calendar keys by cause: a null timestamp or a date not in the calendar."""
    daily_counts = _run_check_per_table(
        coverage.rows_per_day,
        Shop(spark, data_dir).tables(_TIME_COLUMNS, keyed=True),
        _TIME_COLUMNS,
    )
    return profile_tables(daily_counts, coverage.calendar_coverage)


def daily_load_volumes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compare each table's daily row counts with its baseline to detect missing or duplicate loads.

    Counts raw rows because deduplication during cleaning would hide a duplicate load.
    """
    shop = Shop(spark, data_dir)
    raw_tables = run_concurrently(spark, shop.raw, CLEAN_TABLES)
    event_times = {
        name: df.select(event_time(name).alias("time"))
        for name, df in raw_tables.items()
    }
    return coverage.check_load_volumes(
        union_with_source(event_times), shop.calendar, as_of
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per text column, the rows the load would reject for exceeding its length limit."""
    tables = Shop(spark, data_dir).tables(_TEXT_LIMITS)
    return union_with_source(
        _run_check_per_table(constraints.length_violations, tables, _TEXT_LIMITS)
    )


def check_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find less frequent spelling variants of raw labels, such as categories and carriers."""
    raw_tables = run_concurrently(
        spark, Shop(spark, data_dir).raw, labels.LABEL_COLUMNS
    )
    return labels.find_label_variants(
        union_with_source(
            _run_check_per_table(labels.spellings, raw_tables, labels.LABEL_COLUMNS)
        )
    )


def rejected_rows_audit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine all rows dropped during cleaning and count them by table and reason."""
    raw_tables = run_concurrently(
        spark, Shop(spark, data_dir).raw, audit.FILTERED_TABLES
    )
    output_dir = quarantine_dir or new_run_folder(spark, "quarantine")
    return audit.reconcile_row_counts(
        raw_tables, replace_folder(audit.get_dropped_rows(raw_tables), output_dir)
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose revenue or date differs between the order and order line fact tables."""
    shop = Shop(spark, data_dir)
    order_items = shop.pin("order_items")
    return reconcile.find_order_discrepancies(shop.cleaned("orders"), order_items)


def check_returns_against_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that have no order line, predate the order or refund more than was paid."""
    shop = Shop(spark, data_dir)
    return reconcile.find_suspicious_returns(
        shop.cleaned("returns"), shop.cleaned("order_items")
    )


def _run_check_per_table(
    check: Callable[..., DataFrame],
    tables: Mapping[str, DataFrame],
    config_by_table: Mapping[str, object],
) -> dict[str, DataFrame]:
    """Run `check` on each table with its `config_by_table` entry and return the results by name."""
    return {name: check(df, config_by_table[name]) for name, df in tables.items()}


def _get_foreign_key_relations(
    shop: Shop,
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Return each child table's foreign key columns and the parent keys they reference."""
    keyed_tables = shop.tables(_TARGET_TABLES, keyed=True)
    tables = {
        name: (target, keyed_tables[name]) for name, target in _TARGET_TABLES.items()
    }
    inventory_logs = shop.cleaned("inventory_logs")
    warehouses = warehouse_sites(inventory_logs)
    inventory = inventory_facts(inventory_logs, warehouses, shop.cleaned("products"))
    tables["inventory"] = (TABLES["fact_inventory"], inventory)
    tables["dim_warehouse"] = (TABLES["dim_warehouse"], warehouses)
    tables["dim_date"] = (TABLES["dim_date"], shop.calendar)

    children = {
        name: df.select(*target.foreign_keys)
        for name, (target, df) in tables.items()
        if target.foreign_keys
    }
    referenced_keys = {key for df in children.values() for key in df.columns}
    parents = [
        df.select(target.primary_key)
        for target, df in tables.values()
        if target.primary_key in referenced_keys
    ]
    return children, parents
