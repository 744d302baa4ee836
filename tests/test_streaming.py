"""Streaming results must match batch results regardless of arrival order or crashes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.helpers import (
    assert_results_equal,
    parse_utc,
    run_reference_query,
    to_epoch_nanos,
    raw,
    collect_sorted_rows,
    write_raw,
)
from tillhouse.storage import changelog
from tillhouse.streaming.base import LandingZone
from tillhouse.streaming.clicks import ClickFactsJob, HourlyClicksJob
from tillhouse.streaming.closing import FinalizedDailyClicksJob
from tillhouse.streaming.conversions import ClickToCartJob
from tillhouse.streaming.dispatch import UnshippedOrdersJob
from tillhouse.streaming.events import EVENT_TIME_COLUMNS, EventTablesJob
from tillhouse.streaming.stock import CurrentStockJob
from tillhouse.streaming.visits import CartVisitsJob

# Maps each query name to its streaming job class and source tables.
STREAMS = {
    "fact_ad_clicks": (ClickFactsJob, ["ad_clicks"]),
    "hourly_clicks": (HourlyClicksJob, ["ad_clicks"]),
    "cart_visits": (CartVisitsJob, ["cart_activity"]),
    "click_to_cart": (ClickToCartJob, ["ad_clicks", "cart_activity"]),
    "current_stock": (CurrentStockJob, ["inventory_logs"]),
    "unshipped_orders": (UnshippedOrdersJob, ["orders", "shipments"]),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one new file per given table and returns the landing zone."""
    landing_path = tmp_path / "landing"

    def write_batch(**tables) -> LandingZone:
        for table, rows in tables.items():
            file_index = len(list(landing_path.glob(f"{table}/*")))
            write_raw(landing_path / table / f"{file_index}.parquet", table, rows)
        return LandingZone(str(landing_path))

    return write_batch


def test_compaction_preserves_deduplicated_counts(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(changelog, "MIN_COMPACTED_FOLDERS", 3)
    job = HourlyClicksJob(spark, str(tmp_path / "job"), state_partitions=1)
    for batch in ([1, 2], [2, 3], [4], [1, 5]):
        landing = deliver(
            ad_clicks=[(n, 7, 1, to_epoch_nanos("2024-01-01"), "Search") for n in batch]
        )
    job.start(replace(landing, files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(job.read(), "click_count") == [(5,)] * 4
    assert len(job.log.superseded_folders()) == 3


def test_restart_rejects_config_incompatible_with_state(spark, tmp_path, deliver):
    landing = deliver(cart_activity=[])
    job_path = str(tmp_path / "job")
    CartVisitsJob(spark, job_path, state_partitions=1).start(landing).awaitTermination()
    with pytest.raises(ValueError, match="gap_seconds=1800"):
        CartVisitsJob(spark, job_path, gap_seconds=60).start(landing)


def make_stream_tables(ids: range) -> dict[str, list[tuple]]:
    """Build one row per ID for each source table, spread over a fixed four-month period."""
    timestamps = {
        n: datetime(2024, 1, 1) + timedelta(minutes=n * 7919 % 172_800) for n in ids
    }
    return {
        "ad_clicks": [
            (n, n, 1, to_epoch_nanos(str(ts)), "Search") for n, ts in timestamps.items()
        ],
        "cart_activity": [
            (n, n, 1, "add", to_epoch_nanos(str(ts))) for n, ts in timestamps.items()
        ],
        "inventory_logs": [(n, "North", 1, str(ts)) for n, ts in timestamps.items()],
        "orders": [(n, n, str(ts), "Pending") for n, ts in timestamps.items()],
        "shipments": [
            (n, -n, str(ts), None, None, "Shipped") for n, ts in timestamps.items()
        ],
    }


@pytest.mark.parametrize("statement", STREAMS)
def test_micro_batch_io_does_not_scale_with_history_size(spark, tmp_path, statement):
    job_class, tables = STREAMS[statement]
    campaigns_df = raw(spark, "campaigns", [(1, 1, None, None, 5)])
    options = (
        {"campaigns": lambda: campaigns_df}
        if job_class in (ClickFactsJob, ClickToCartJob)
        else {}
    )

    def get_total_io_bytes() -> int:
        counters = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(
            counter.getBytesRead() + counter.getBytesWritten() for counter in counters
        )

    def measure_batch_io(history_size: int) -> int:
        run_path = tmp_path / str(history_size)

        def write_batch(filename: str, ids: range, tables: list[str]) -> None:
            for table in tables:
                write_raw(
                    run_path / "landing" / table / ".draft",
                    table,
                    make_stream_tables(ids)[table],
                )
                (run_path / "landing" / table / ".draft").rename(
                    run_path / "landing" / table / filename
                )

        write_batch("history.parquet", range(history_size), tables)
        job = job_class(spark, str(run_path / "job"), state_partitions=1, **options)
        query = job.start(LandingZone(str(run_path / "landing"), "0 seconds"))
        batch_io_bytes = []
        query.processAllAvailable()
        # Take the minimum of two batches, since state store maintenance may run during one.
        for first_id in (history_size, history_size + 100):
            bytes_before = get_total_io_bytes()
            write_batch(
                f"{first_id}.parquet", range(first_id, first_id + 100), tables[:1]
            )
            query.processAllAvailable()
            batch_io_bytes.append(get_total_io_bytes() - bytes_before)
        query.stop()
        return min(batch_io_bytes)

    assert 0 < measure_batch_io(20_000) < 1.5 * measure_batch_io(2_000)


def test_event_tables_contain_each_row_exactly_once(spark, shops, tmp_path, deliver):
    rows_by_table = generate_edge_case_tables(seed=1)
    job = EventTablesJob(spark, str(tmp_path / "job"))
    for start in range(2):
        for query in job.start(
            deliver(
                **{name: rows_by_table[name][start::2] for name in EVENT_TIME_COLUMNS}
            )
        ):
            query.awaitTermination()
    assert_results_equal(
        job.read("web_sessions"),
        run_reference_query("web_sessions_keyed", shops["awkward"]),
    )
    assert_results_equal(
        job.read("cart_activity"),
        run_reference_query("cart_activity_keyed", shops["awkward"]),
    )
    assert_results_equal(
        job.read("reviews"), run_reference_query("reviews_clean", shops["awkward"])
    )
    assert_results_equal(
        job.daily_summary(), run_reference_query("daily_events", shops["awkward"])
    )


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, deliver):
    job = CartVisitsJob(spark, str(tmp_path / "job"))
    batches = [["2024-01-01 23:20", "2024-01-02 00:20"], ["2024-01-01 23:50"]]
    for expected_sessions, timestamps in zip((2, 1), batches):
        events = [(1, 7, 1, "add", to_epoch_nanos(ts)) for ts in timestamps]
        job.start(deliver(cart_activity=events)).awaitTermination()
        assert job.read().count() == expected_sessions
    assert collect_sorted_rows(job.read()) == [
        (7, parse_utc("2024-01-01 23:20"), parse_utc("2024-01-02 00:20"), 3, 3, 0)
    ]


def test_alert_fires_when_overdue_and_is_cleared_by_late_data(spark, tmp_path, deliver):
    job = UnshippedOrdersJob(spark, str(tmp_path / "job"))
    orders = [(order_id, 7, "2024-01-01", "Pending") for order_id in (1, 2)]
    job.start(deliver(orders=orders, shipments=[])).awaitTermination()
    assert job.read(now=datetime(2024, 1, 4, tzinfo=timezone.utc)).isEmpty()
    assert job.read(now=datetime(2024, 1, 4, 0, 1, tzinfo=timezone.utc)).count() == 2

    shipped_at = {1: "2024-01-04 00:00:00", 2: "2024-01-04 00:00:01"}
    shipments = [
        (order_id, order_id, ts, None, None, "Shipped")
        for order_id, ts in shipped_at.items()
    ]
    job.start(deliver(shipments=shipments)).awaitTermination()
    assert collect_sorted_rows(job.read(), "order_id") == [(2,)]


def make_clicks(*timestamps: str, first_id: int = 0) -> list[tuple]:
    return [
        (first_id + n, 7, 1, to_epoch_nanos(ts), "Search")
        for n, ts in enumerate(timestamps)
    ]


def test_finalized_counts_are_immutable_and_late_clicks_are_quarantined(
    spark, tmp_path, deliver
):
    job = FinalizedDailyClicksJob(
        spark, str(tmp_path / "job"), state_partitions=1, delay_days=2
    )
    first_batch = make_clicks(
        "2024-01-01", "2024-01-08", *["2024-01-09", "2024-01-10"] * 2, "2200-01-01"
    )
    second_batch = make_clicks(
        "2024-01-01", "2024-01-07 23:59", "2024-01-08", first_id=20
    )
    for batch in (first_batch, [first_batch[0], *second_batch]):
        job.start(deliver(ad_clicks=batch)).awaitTermination()
        assert job.first_open_day() == date(2024, 1, 8)
    assert collect_sorted_rows(job.quarantined(), "click_id") == [(20,), (21,)]
    assert collect_sorted_rows(
        job.read(), "click_day", "click_count", "late_clicks", "is_closed"
    ) == [
        (date(2024, 1, 1), 1, 1, True),
        (date(2024, 1, 7), 0, 1, True),
        (date(2024, 1, 8), 2, 0, False),
        (date(2024, 1, 9), 2, 0, False),
        (date(2024, 1, 10), 2, 0, False),
        (date(2200, 1, 1), 1, 0, False),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_watermark_is_unaffected_by_batch_size_and_outlier_timestamps(
    spark, tmp_path, deliver, files_per_batch
):
    # Use far-future dates, since the result must not depend on processing time.
    for day in range(1, 5):
        deliver(ad_clicks=make_clicks(*[f"2100-01-0{day}"] * 30))
    deliver(ad_clicks=make_clicks("2101-06-01"))
    landing = deliver(ad_clicks=make_clicks("2100-01-05", *["2200-01-01"] * 20))
    job = FinalizedDailyClicksJob(
        spark, str(tmp_path / "job"), state_partitions=1, delay_days=2
    )
    job.start(replace(landing, files_per_batch=files_per_batch)).awaitTermination()
    assert job.first_open_day() == date(2100, 1, 2)
