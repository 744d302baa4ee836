"""Idempotent commands that each apply one Parquet delivery to stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.changes import write_change_set
from tillhouse.incremental.dimensions import SiteDimension
from tillhouse.incremental.live import IncrementalWarehouse
from tillhouse.incremental.monthly import session_table
from tillhouse.incremental.upserts import CurrentShipments, OrderTotals
from tillhouse.sources.raw import read_extract
from tillhouse.sources.schemas import raw_columns
from tillhouse.transform.activity import clean_web_sessions
from tillhouse.transform.calendar import read_calendar, with_date_key
from tillhouse.transform.shipments import clean_shipments
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE
from tillhouse.warehouse.deliveries import IncrementalTable
from tillhouse.warehouse.model import TABLES


def apply_delivery(
    spark: SparkSession,
    delivery: str,
    folder: str,
    name: str,
    calendar_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Incrementally update the entire warehouse from a named delivery of twelve raw tables."""
    warehouse = IncrementalWarehouse(spark, folder, calendar_dir, as_of)
    warehouse.apply(name, delivery)
    return warehouse.control_totals()


def merge_order_lines(spark: SparkSession, delivery: str, folder: str) -> DataFrame:
    """Merge raw order lines into the stored lines and update their order totals."""
    totals = OrderTotals(spark, folder)
    totals.merge(read_extract(spark, "order_items", delivery))
    return totals.read()


def merge_shipments(spark: SparkSession, delivery: str, folder: str) -> DataFrame:
    """Upsert raw shipment updates into the current-state shipments table."""
    shipments = CurrentShipments(spark, folder)
    shipments.merge(clean_shipments(read_extract(spark, "shipments", delivery)))
    return shipments.read()


def extend_sites(
    spark: SparkSession, delivery: str, folder: str, load_number: int
) -> DataFrame:
    """Add new sites from a raw inventory log to the warehouse dimension, keeping existing IDs."""
    sites = SiteDimension(spark, folder)
    sites.extend(read_extract(spark, "inventory_logs", delivery), load_number)
    return sites.read()


def reload_sessions(
    spark: SparkSession,
    delivery: str,
    folder: str,
    load_number: int,
    months: Sequence[str] = (),
    calendar_dir: str | None = None,
) -> DataFrame:
    """Overwrite the given months (yyyy-MM) of the sessions table, or the whole table by default."""
    sessions = clean_web_sessions(read_extract(spark, "web_sessions", delivery))
    keyed_sessions = with_date_key(
        sessions, "session_start", read_calendar(spark, calendar_dir)
    )
    table = session_table(spark, folder)
    if months:
        table.reload(keyed_sessions, months, load_number)
    else:
        table.load(keyed_sessions, load_number)
    return table.read()


def append_delivery(
    spark: SparkSession, delivery: str, folder: str, table: str, name: str
) -> DataFrame:
    """Append a named delivery with schema drift to a folder that uses a warehouse table's schema.

    Columns are matched by name, and rows missing the table's primary key are quarantined.
    """
    table_spec = TABLES[table]
    required_cols = [table_spec.primary_key] if table_spec.primary_key else []
    target = IncrementalTable(spark, folder, table_spec.schema, required_cols)
    target.append(name, spark.read.parquet(delivery))
    return target.read()


def capture_changes(
    spark: SparkSession, table: str, old: str, new: str, folder: str
) -> DataFrame:
    """Write the changes between two full snapshots of a raw table, keyed by its first ID column."""
    old_df, new_df = (read_extract(spark, table, path) for path in (old, new))
    return write_change_set(old_df, new_df, raw_columns(table)[0], folder)
