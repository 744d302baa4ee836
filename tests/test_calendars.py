"""Tests for sharing a stored calendar across jobs, validating it and extending it."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    assert_results_equal,
    make_df,
    to_epoch_nanos,
    raw,
    collect_sorted_rows,
    write_raw,
    write_raw_tables,
)
from tillhouse.incremental.calendars import extend_calendar
from tillhouse.incremental.commands import reload_sessions
from tillhouse.quality.calendars import check_calendar
from tillhouse.streaming.base import LandingZone
from tillhouse.streaming.clicks import ClickFactsJob
from tillhouse.streaming.events import EVENT_TIME_COLUMNS, EventTablesJob
from tillhouse.transform.calendar import build_calendar, validate_calendar
from tillhouse.transform.jobs import order_items_enriched
from tillhouse.transform.zone import TransformedZone
from tillhouse.warehouse.jobs import load_warehouse
from tillhouse.warehouse.store import Warehouse

TABLES_2026 = {
    "order_items": [(1, 1, "2026-03-01", 1, 1.0, None)],
    "ad_clicks": [(1, 7, 1, to_epoch_nanos("2026-03-01"), "Search")],
    "web_sessions": [(1, 7, to_epoch_nanos("2026-03-01"), None, None, None)],
}
EXPECTED_DATE_KEYS = [(20260301,)]


@pytest.fixture
def calendar_dir(spark, tmp_path):
    path = str(tmp_path / "calendar")
    build_calendar(spark, date(2026, 1, 1), date(2026, 12, 31)).write.parquet(path)
    return path


def test_batch_jobs_use_custom_calendar_and_zone_persists_it(
    spark, tmp_path, calendar_dir
):
    raw_dir = write_raw_tables(tmp_path / "shop", **TABLES_2026)
    zone_dir = str(tmp_path / "zone")
    assert (
        collect_sorted_rows(
            order_items_enriched(spark, raw_dir, zone_dir, calendar_dir), "date_key"
        )
        == EXPECTED_DATE_KEYS
    )
    assert (
        collect_sorted_rows(order_items_enriched(spark, raw_dir, zone_dir), "date_key")
        == EXPECTED_DATE_KEYS
    )

    load_warehouse(spark, raw_dir, calendar_dir=calendar_dir)
    assert (
        collect_sorted_rows(Warehouse(spark).read("fact_order_items"), "date_key")
        == EXPECTED_DATE_KEYS
    )

    batch_path = f"{raw_dir}/raw_web_sessions.parquet"
    table_dir = str(tmp_path / "sessions")
    sessions = reload_sessions(
        spark, batch_path, table_dir, 1, calendar_dir=calendar_dir
    )
    assert collect_sorted_rows(sessions, "date_key") == EXPECTED_DATE_KEYS


def test_streaming_jobs_use_custom_calendar(spark, tmp_path, calendar_dir):
    for table in [*EVENT_TIME_COLUMNS, "ad_clicks"]:
        write_raw(
            tmp_path / "landing" / table / "0.parquet",
            table,
            TABLES_2026.get(table, []),
        )
    landing = LandingZone(str(tmp_path / "landing"))
    events_job = EventTablesJob(spark, str(tmp_path / "events"), calendar_dir)
    options = {
        "campaigns": lambda: raw(spark, "campaigns", []),
        "calendar_dir": calendar_dir,
    }
    clicks_job = ClickFactsJob(
        spark, str(tmp_path / "clicks"), state_partitions=1, **options
    )
    for query in [*events_job.start(landing), clicks_job.start(landing)]:
        query.awaitTermination()
    assert (
        collect_sorted_rows(events_job.read("web_sessions"), "date_key")
        == EXPECTED_DATE_KEYS
    )
    assert collect_sorted_rows(clicks_job.read(), "date_key") == EXPECTED_DATE_KEYS


@pytest.mark.parametrize("second_key", [1, None])
def test_rejects_null_or_duplicate_date_key(spark, second_key):
    days = [(1, "2024-01-01"), (second_key, "2024-01-02")]
    with pytest.raises(ValueError, match="2 days, 1 keys"):
        validate_calendar(make_df(spark, days, "date_key int, date string"))


def test_check_calendar_reports_all_violations(spark, tmp_path, calendar_dir):
    assert check_calendar(
        spark, calendar_dir, date(2026, 1, 1), date(2026, 12, 31)
    ).isEmpty()
    days = [
        (1, "2024-01-01"),
        (1, " 2024-01-02T09:00:00"),
        (None, "2024-01-02"),
        (4, "2024-02-30"),
    ]
    invalid_dir = str(tmp_path / "faulty")
    make_df(spark, days, "date_key int, date string").write.parquet(invalid_dir)
    assert collect_sorted_rows(
        check_calendar(spark, invalid_dir, date(2024, 1, 1), date(2024, 1, 3))
    ) == [
        ("missing_day", None, date(2024, 1, 3), 0),
        ("null_day", None, None, 1),
        ("null_key", None, None, 1),
        ("repeated_day", None, date(2024, 1, 2), 2),
        ("repeated_key", 1, None, 2),
    ]


def test_extend_calendar_backfills_only_missing_date_keys(spark, tmp_path):
    calendar_path = str(tmp_path / "calendar")
    zone_dir = str(tmp_path / "zone")
    initial_calendar = build_calendar(spark, date(2024, 1, 2), date(2024, 1, 2))
    initial_calendar.withColumn("date_key", lit(7)).write.parquet(calendar_path)
    times = ["2024-01-01", "2024-01-02", "2024-01-03 23:59:59", "2024-01-04", None]
    order_items = [(order, 1, time, 1, 1.0, None) for order, time in enumerate(times)]
    raw_dir = write_raw_tables(tmp_path / "raw", order_items=order_items)
    TransformedZone(spark, zone_dir, calendar_path).rebuild(raw_dir)
    before = (
        TransformedZone(spark, zone_dir).read("order_items").drop("date_key").toArrow()
    )

    for backfilled_count in (1, 0):
        keys = extend_calendar(
            spark, calendar_path, zone_dir, date(2024, 1, 1), date(2024, 1, 3)
        )
        assert collect_sorted_rows(keys.drop("table_name")) == [
            (7, date(2024, 1, 2), 1, 0),
            (8, date(2024, 1, 1), 1, backfilled_count),
            (9, date(2024, 1, 3), 1, backfilled_count),
            (None, None, 2, 0),
        ]
    zone = TransformedZone(spark, zone_dir)
    assert_results_equal(zone.read("order_items").drop("date_key"), before)
    assert collect_sorted_rows(zone.calendar, "day_name") == [
        ("Monday",),
        ("Tuesday",),
        ("Wednesday",),
    ]
