"""Tests for data quality checks on small datasets with known defects."""

from __future__ import annotations

import json
from datetime import date, timedelta

from tests.helpers import to_epoch_nanos, collect_sorted_rows, write_raw_tables
from tillhouse.quality.jobs import (
    check_key_conflicts,
    check_label_variants,
    daily_load_volumes,
    rejected_rows_audit,
)

AS_OF = date(2024, 3, 1)


def test_quarantine_stores_rejected_rows_unchanged(spark, tmp_path):
    orders = [
        (1, 7, "2024-01-01", "Pending"),
        (1, 7, "2024-01-01T00:00:00", "Pending"),
        (2, 7, "N/A", ""),
    ]
    order_items = [(1, 1, "2024-01-02", 1, 2.0, None)] * 2 + [
        (1, 1, "2024-01-01", 9, 2.0, None)
    ]
    quarantine_dir = str(tmp_path / "quarantine")
    data_dir = write_raw_tables(
        tmp_path / "shop", orders=orders, order_items=order_items
    )

    audit_df = rejected_rows_audit(spark, data_dir, quarantine_dir).filter(
        "rows_in > 0"
    )
    assert collect_sorted_rows(audit_df) == [
        ("order_items", 3, 0, 2, 1),
        ("orders", 3, 1, 1, 1),
    ]
    quarantined_rows = [
        (table, reason, tuple(json.loads(content).values()))
        for table, reason, content in collect_sorted_rows(
            spark.read.parquet(quarantine_dir)
        )
    ]
    assert quarantined_rows == [
        ("order_items", "repeated", order_items[0]),
        ("order_items", "repeated", order_items[1]),
        ("orders", "missing_value", orders[2]),
        ("orders", "repeated", orders[1]),
    ]


def test_volume_anomalies_are_flagged_without_distorting_baseline(spark, tmp_path):
    anomalous_counts = {40: 0, 41: 60, 42: 14}
    events = [
        (i, 7, 1, "add", to_epoch_nanos(str(date(2024, 1, 1) + timedelta(day))))
        for day in range(60)
        for i in range(anomalous_counts.get(day, 30))
    ]
    volumes_df = daily_load_volumes(
        spark, write_raw_tables(tmp_path, cart_activity=events), AS_OF
    )
    assert collect_sorted_rows(
        volumes_df.filter("verdict != 'usual'"), "date_key", "usual_rows", "verdict"
    ) == [
        (20240210, 30, "empty"),
        (20240211, 30, "high"),
        (20240212, 30, "low"),
    ]


def test_duplicate_load_and_stalled_feed_are_flagged(spark, tmp_path):
    orders = [
        (100 * day + i, 7, str(date(2024, 1, 1) + timedelta(day)), "Pending")
        for day in [*range(58), 45]
        for i in range(30)
    ]
    volumes_df = daily_load_volumes(
        spark, write_raw_tables(tmp_path, orders=orders), AS_OF
    )
    assert collect_sorted_rows(
        volumes_df.filter("verdict != 'usual'"), "date_key", "verdict"
    ) == [
        (20240215, "high"),
        (20240228, "empty"),
        (20240229, "empty"),
    ]


def test_gender_label_variant_is_reported(spark, tmp_path):
    customers = [
        (1, None, gender, None, None, None, None) for gender in ("Male", "Male", "MALE")
    ]
    variants_df = check_label_variants(
        spark, write_raw_tables(tmp_path, customers=customers)
    )
    assert collect_sorted_rows(variants_df) == [
        ("customers", "gender", "MALE", 1, "Male", 2)
    ]


def test_null_conflicts_with_a_value_but_not_with_null(spark, tmp_path):
    events = [(1, None, None, "", 0), (1, None, 5, None, 0), (2, 1, 1, "add", 0)]
    result_df = check_key_conflicts(
        spark, write_raw_tables(tmp_path, cart_activity=events)
    )
    conflicts_df = result_df.filter("conflicting_keys > 0")
    assert collect_sorted_rows(conflicts_df, "column_name") == [
        ("activity_type",),
        ("product_id",),
    ]
