"""Tests for loading a stored zone, key enforcement, customer erasure and incremental updates."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from tests.helpers import (
    to_epoch_nanos,
    collect_sorted_rows,
    collect_stage_metrics,
    write_raw_tables,
)
from tillhouse.incremental.live import IncrementalWarehouse
from tillhouse.operators import joins
from tillhouse.shop import Shop
from tillhouse.storage.scratch import get_shared_folder
from tillhouse.transform.zone import TransformedZone
from tillhouse.warehouse import commands
from tillhouse.warehouse.enforcement import PublishedStarSchema
from tillhouse.warehouse.jobs import load_warehouse
from tillhouse.warehouse.store import Warehouse


def make_customer(customer_id, signup_date="2023-01-01", name=None):
    return (customer_id, name, "F", None, None, None, signup_date)


def test_stored_zone_loads_unmodified_and_is_rejected_if_incomplete(spark, tmp_path):
    customers = [
        make_customer(1, name="Ann"),
        make_customer(2),
        make_customer(3, name="x" * 256),
    ]
    zone_path = tmp_path / "lake" / "transformed"
    TransformedZone(spark, str(zone_path)).rebuild(
        write_raw_tables(tmp_path / "raw", customers=customers)
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in zone_path.rglob("*")}

    column_stats_df = commands.load_zone(spark, str(zone_path)).filter(
        "table_name = 'dw.dim_customers'"
    )
    assert ("dw.dim_customers", "name", 2, 2, 1, 1) in collect_sorted_rows(
        column_stats_df
    )
    assert ("dw.dim_customers", 2, 1) in collect_sorted_rows(
        load_warehouse(spark, str(zone_path.parent))
    )
    assert {
        path: path.stat().st_mtime_ns for path in zone_path.rglob("*")
    } == mtimes_before

    (zone_path / "reviews" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="reviews is missing"):
        commands.load_zone(spark, str(zone_path))
    with pytest.raises(FileNotFoundError, match="reviews is missing"):
        Shop(spark, str(zone_path.parent)).cleaned("reviews")


def test_rejections_cascade_and_deduplication_keeps_smallest_valid_row(spark, tmp_path):
    raw_path = write_raw_tables(
        tmp_path / "raw",
        customers=[make_customer(2)],
        products=[(1, "Lamp", "Home", "Lux", 1.0, 1.0, "2023-01-01")],
        orders=[(*ids, "2024-01-01", "Pending") for ids in [(1, 1), (1, 2), (2, 1)]],
        order_items=[(1, 1, None, 1, 10.0, 0.0), (2, 1, None, 1, 20.0, 0.0)],
        returns=[(5, 1, 1, None, None, 3.0), (5, 1, 1, None, "broken", 4.0)],
        web_sessions=[(None, 1, 0, 0, None, None), (6, None, 0, 0, None, None)],
    )
    scratch_paths_before = set(Path(get_shared_folder(spark)).rglob("order_items"))
    load_warehouse(spark, raw_path)
    assert (
        set(Path(get_shared_folder(spark)).rglob("order_items")) == scratch_paths_before
    )

    reconciliation_df = commands.publish_star(spark, str(tmp_path / "star"))
    assert collect_sorted_rows(reconciliation_df.filter("kept_rows < rows_in")) == [
        ("dw.fact_order_items", 2, 0, 1, 0, 1, 10.0),
        ("dw.fact_orders", 3, 0, 2, 0, 1, 10.0),
        ("dw.fact_returns", 2, 0, 0, 1, 1, 4.0),
        ("dw.fact_web_sessions", 2, 1, 0, 0, 1, None),
    ]
    quarantined_df = PublishedStarSchema(
        Warehouse(spark), str(tmp_path / "star")
    ).quarantined("fact_returns")
    assert collect_sorted_rows(
        quarantined_df, "refund_amount", "quarantine_reason"
    ) == [(3.0, "repeated")]


def test_erasure_interrupted_mid_write_completes_on_retry(spark, tmp_path, monkeypatch):
    customers = [
        make_customer(1),
        make_customer(1, name="x" * 256),
        make_customer(2),
        make_customer(3, "2024-01-01"),
    ]
    orders = [
        (customer_id, customer_id, "2023-12-31 23:59:59", "Pending")
        for customer_id in (1, 2, 9)
    ]
    reviews = [
        (1, 2, 1, to_epoch_nanos("2024-01-01"), 5, "", None),
        (2, 1, 1, None, 5, "", None),
    ]
    load_warehouse(
        spark,
        write_raw_tables(tmp_path, customers=customers, orders=orders, reviews=reviews),
    )
    warehouse = Warehouse(spark)
    original_insert = Warehouse._insert

    def fail_on_orders_insert(self, table, rows, overwrite):
        failing_df = rows.withColumn("order_id", raise_error("stop").cast("long"))
        original_insert(
            self, table, failing_df if table == "fact_orders" else rows, overwrite
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(Warehouse, "_insert", fail_on_orders_insert)
        commands.erase_customers(spark, date(2024, 1, 1))
    counts_df = commands.erase_customers(spark, date(2024, 1, 1))
    assert ("dw.dim_customers", 1, 2, 0, 2) in collect_sorted_rows(counts_df)

    orders = collect_sorted_rows(
        warehouse.read("fact_orders"), "order_id", "customer_id"
    )
    assert orders == [(1, None), (2, 2), (9, 9)]
    assert collect_sorted_rows(warehouse.read("dim_reviews"), "customer_id") == [
        (2,),
        (None,),
    ]
    assert warehouse.rejected("dim_customers").isEmpty()
    assert set(
        collect_sorted_rows(
            commands.erase_customers(spark, date(2024, 1, 1)), "erased_rows"
        )
    ) == {(0,)}


def test_late_data_updates_affected_rows_without_full_shuffle(
    spark, tmp_path, monkeypatch
):
    # Shrink the bitmap filter so that unaffected IDs collide with IDs in the late batch.
    monkeypatch.setattr(joins, "_SIEVE_BITS", 499, raising=False)
    day, ids = "2024-01-01", range(2_000)
    initial_batch_path = write_raw_tables(
        tmp_path / "first",
        orders=[(n, n, day, "Pending") for n in ids],
        order_items=[(n, 1, day, 1, 10.0, 0.0) for n in ids],
        returns=[(n, n, 2, day, "Damaged", None) for n in ids],
        ad_clicks=[(n, n, n, to_epoch_nanos(day), "Search") for n in ids],
    )
    late_batch_path = write_raw_tables(
        tmp_path / "late",
        order_items=[(7, 2, day, 1, 20.0, 0.0)],
        campaigns=[(8, 1, day, day, 15)],
        ad_clicks=[(9, 9, 9, to_epoch_nanos(day), "Search")],
    )
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "live"))
    warehouse.apply("first", initial_batch_path)
    stages = collect_stage_metrics(
        spark, lambda: warehouse.apply("late", late_batch_path)
    )

    orders = collect_sorted_rows(
        warehouse.read("fact_orders"), "order_id", "net_amount"
    )
    assert orders == [(n, 30.0 if n == 7 else 10.0) for n in ids]
    refunds = collect_sorted_rows(
        warehouse.read("fact_returns"), "return_id", "refund_amount"
    )
    assert refunds == [(n, 19.0 if n == 7 else None) for n in ids]
    clicks = collect_sorted_rows(
        warehouse.read("fact_ad_clicks"), "click_id", "discount_percent"
    )
    assert clicks == [(n, 15 if n == 8 else None) for n in ids]
    shuffled_records = sum(stage.shuffleWriteRecords() for stage in stages)
    assert 0 < shuffled_records - warehouse.read("dim_date").count() < len(ids) / 4
