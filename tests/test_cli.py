"""Tests for the command-line interface."""

from __future__ import annotations

from uuid import uuid4

import pytest

from tests.helpers import parse_utc, to_epoch_nanos, raw, collect_sorted_rows, write_raw
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.streaming.clicks import ClickFactsJob


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_run_passes_job_parameters_and_saves_result(spark, shops, tmp_path):
    month_args = ["--first-month", "2024-05-01", "--last-month", "2024-06-01"]
    main(
        [
            "run",
            "inventory_month_end",
            shops["sample"],
            *month_args,
            "--save-to",
            str(tmp_path),
        ]
    )
    saved = spark.read.parquet(str(tmp_path)).selectExpr("string(month_end)").distinct()
    assert collect_sorted_rows(saved) == [("2024-05-31",), ("2024-06-30",)]


def test_extracted_campaigns_enrich_click_stream(spark, tmp_path):
    csv_path = tmp_path / "campaigns.csv"
    raw_dir = str(tmp_path / "raw")
    job_dir = str(tmp_path / "job")
    csv_path.write_text(
        "campaign_id;product_id;campaign_start_date;campaign_end_date;discount_percent\n1;42;;;5\n"
    )
    write_raw(
        tmp_path / "landing/ad_clicks/0.parquet", "ad_clicks", [(9, 7, 1, 0, "Search")]
    )
    main(
        [
            "extract",
            "delimited",
            str(csv_path),
            "campaigns",
            raw_dir,
            "--delimiter",
            ";",
        ]
    )
    main(
        [
            "stream",
            "ad_clicks",
            job_dir,
            str(tmp_path / "landing"),
            "--data-dir",
            raw_dir,
        ]
    )
    facts = ClickFactsJob(spark, job_dir, campaigns=None).read()
    assert collect_sorted_rows(facts, "click_id", "product_id") == [(9, 42)]


def update(
    spark, tmp_path, command: str, table: str, rows: list[tuple], *extra_args: str
):
    """Run an update command on a batch of rows and return the resulting table."""
    batch_path = tmp_path / f"{uuid4().hex}.parquet"
    result_dir = str(tmp_path / "result")
    write_raw(batch_path, table, rows)
    main(
        [
            "update",
            command,
            str(batch_path),
            str(tmp_path / "table"),
            *extra_args,
            "--save-to",
            result_dir,
        ]
    )
    return spark.read.parquet(result_dir)


def test_update_accumulates_order_totals_across_batches(spark, tmp_path):
    for product in (1, 2):
        order_items = [(1, product, "2024-01-01", 2, 5.0, 10.0)]
        totals = update(spark, tmp_path, "order_totals", "order_items", order_items)
    assert collect_sorted_rows(totals) == [(1, 2, 20.0, 18.0)]


def test_update_advances_shipment_status(spark, tmp_path):
    shipments = [(1, 1, None, None, None, status) for status in ("Shipped", "Pending")]
    current = update(spark, tmp_path, "shipments", "shipments", shipments)
    assert collect_sorted_rows(current, "shipment_status") == [("Shipped",)]


def test_update_inserts_new_sites(spark, tmp_path):
    sites = update(
        spark, tmp_path, "sites", "inventory_logs", [(1, "North", 0, None)], "3"
    )
    assert collect_sorted_rows(sites) == [(1, "North", 3)]


def test_update_reloads_sessions_for_requested_months_only(spark, tmp_path):
    rows = [(n, 7, to_epoch_nanos(f"2024-0{n}-01"), None, None, None) for n in (1, 2)]
    for extra_args in (["1"], ["2", "--months", "2024-02"]):
        sessions = update(
            spark, tmp_path, "sessions", "web_sessions", rows, *extra_args
        )
    assert collect_sorted_rows(sessions, "date_key", "load_number") == [
        (20240101, 1),
        (20240201, 2),
    ]


def test_update_skips_rows_with_null_id(spark, tmp_path):
    orders = [(order, 7, "2024-01-01", "Pending") for order in (1, None)]
    stored = update(
        spark, tmp_path, "deliveries", "orders", orders, "fact_orders", "monday"
    )
    assert collect_sorted_rows(stored, "order_id", "order_date", "net_amount") == [
        (1, parse_utc("2024-01-01"), None)
    ]


def test_database_extract_computes_fingerprint(spark, tmp_path):
    url = f"jdbc:derby:memory:shop{uuid4().hex};create=true"
    result_dir = str(tmp_path / "result")
    orders = [(1, 7, "", status) for status in ("Größe ", "Größe ", "", None)]
    raw(spark, "orders", orders).coalesce(1).write.jdbc(url, "orders")
    options = ["--fingerprint", "--save-to", result_dir]
    main(["extract", "database", url, str(tmp_path / "raw"), "orders", *options])
    status_fingerprint = spark.read.parquet(result_dir).filter(
        "column_name = 'order_status'"
    )
    assert collect_sorted_rows(status_fingerprint) == [
        ("orders", "order_status", 4, 1, 2, 12)
    ]


def test_update_computes_change_set_between_snapshots(spark, tmp_path):
    for status in ("Pending", "Shipped"):
        write_raw(tmp_path / status, "orders", [(1, 7, "2024-01-01", status)])
    paths = [str(tmp_path / name) for name in ("Pending", "Shipped", "changes")]
    main(["update", "changes", "orders", *paths])
    assert collect_sorted_rows(spark.read.parquet(f"{paths[-1]}/keys")) == [
        (1, "update", 1, 1)
    ]
