"""Test reports and key checks against hand-computed results, covering ties, boundaries, nulls."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import (
    parse_utc,
    to_epoch_nanos,
    collect_sorted_rows,
    write_raw_tables,
)
from tillhouse.jobs import JOBS


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given raw tables and runs a job on them."""
    return lambda job, **tables: JOBS[job](
        spark, write_raw_tables(tmp_path / job, **tables)
    )


def make_order(order_id, customer_id, timestamp, status="Delivered"):
    return (order_id, customer_id, timestamp, status)


def make_order_line(
    order_id, product_id, timestamp=None, quantity=1, price=10.0, discount=None
):
    return (order_id, product_id, timestamp, quantity, price, discount)


def make_click(click_id, customer_id, timestamp, campaign=1, platform="Search"):
    return (click_id, customer_id, campaign, to_epoch_nanos(timestamp), platform)


def make_cart_event(customer_id, product_id, timestamp, event_type="add"):
    return (1, customer_id, product_id, event_type, to_epoch_nanos(timestamp))


def make_product(product_id, category):
    return (product_id, "Lamp", category, "Lux", 1.0, 1.0, "2023-01-01")


def make_customer(customer_id, gender="F", birth_date="2000-06-01"):
    return (customer_id, None, gender, birth_date, None, None, None)


@pytest.fixture
def touches():
    """Clicks on both lookback window bounds (order 1), just outside (2) and on the start (3)."""
    return {
        "orders": [make_order(n, n, "2024-01-08") for n in (1, 2, 3)]
        + [make_order(1, 2, "2024-01-09")],
        "order_items": [
            make_order_line(1, 1, price=30.0),
            make_order_line(3, 1, price=7.0),
        ],
        "ad_clicks": [
            make_click(10, 1, "2024-01-01"),
            *[make_click(11, 1, "2024-01-08", campaign=9)] * 2,
            make_click(12, 1, "2024-01-08"),
            make_click(13, 1, "2024-01-08", platform=None),
            make_click(20, 2, "2023-12-31 23:59:59.999999"),
            make_click(21, 2, "2024-01-08 00:00:00.000001"),
            make_click(30, 3, "2024-01-01"),
        ],
    }


def test_last_click_attribution_credits_latest_click_in_window(run, touches):
    assert collect_sorted_rows(run("last_click_attribution", **touches)) == [
        (1, 1, 30.0, 12, 1, "Search", parse_utc("2024-01-08")),
        (2, 2, 0.0, None, None, None, None),
        (3, 3, 7.0, 30, 1, "Search", parse_utc("2024-01-01")),
    ]


def test_linear_attribution_splits_credit_across_clicks_in_window(run, touches):
    assert collect_sorted_rows(run("linear_attribution", **touches)) == [
        (1, "Search", 3, pytest.approx(2 / 3 + 1), pytest.approx(27.0)),
        (9, "Search", 1, pytest.approx(1 / 3), pytest.approx(10.0)),
    ]


def test_funnel_window_ends_one_week_after_first_click(run):
    add_times = {
        1: "2024-01-08",
        2: "2024-01-08 00:00:01",
        3: "2024-01-03",
        4: "2024-01-01",
    }
    order_times = {
        1: "2024-01-08",
        2: "2024-01-08",
        3: "2024-01-02",
        4: "2024-01-08 00:00:01",
    }
    funnel = run(
        "campaign_funnel",
        campaigns=[(1, product_id, None, None, None) for product_id in (6, 5, None)],
        ad_clicks=[
            make_click(n, n, day)
            for n in range(1, 6)
            for day in ("2024-01-01", "2024-01-05")
        ]
        + [make_click(9, 1, "2024-01-01", campaign=2)],
        cart_activity=[make_cart_event(n, 5, ts) for n, ts in add_times.items()]
        + [make_cart_event(5, 6, "2024-01-02")],
        orders=[make_order(n, n, ts) for n, ts in order_times.items()],
        order_items=[make_order_line(n, 5) for n in order_times],
    )
    assert collect_sorted_rows(funnel) == [(1, 5, 5, 3, 1), (2, None, 1, 0, 0)]


def test_sales_lift_compares_full_days_with_equal_length_baseline(run):
    periods = [
        (1, "03 12:00:00", "04"),
        (1, "04", "09"),
        (2, "20", "20"),
        (3, "05", "04"),
    ]
    units = {
        "2023-12-31": 100,
        "2024-01-01": 1,
        "2024-01-02 23:59:59": 1,
        "2024-01-03": 2,
    }
    units |= {"2024-01-04 23:59:59": 3, "2024-01-05": 100, "2024-01-20": 1, None: 100}
    lift = run(
        "campaign_sales_lift",
        campaigns=[
            (n, 5, f"2024-01-{start}", f"2024-01-{end}", 5) for n, start, end in periods
        ],
        order_items=[
            make_order_line(n, 5, *sale) for n, sale in enumerate(units.items())
        ],
    )
    assert collect_sorted_rows(lift) == [
        (1, 5, 2, 5, 50.0, 2, 20.0, 2.5),
        (2, 5, 1, 1, 10.0, 0, 0.0, None),
    ]


def test_burst_requires_five_clicks_within_one_minute_inclusive(run):
    times_by_customer = {
        1: ["00:00", "00:10", "00:20", "01:00", "01:00", "09:00"],
        2: ["00:00", "00:10", "00:20", "00:30", "01:00.000001"],
    }
    clicks = [
        make_click(click_id, customer_id, f"2024-01-01 10:{time}")
        for customer_id, click_times in times_by_customer.items()
        for click_id, time in enumerate(click_times)
    ]
    bursts = run(
        "click_bursts", ad_clicks=clicks + [make_click(1, 3, "2024-01-01")] * 9
    )
    assert collect_sorted_rows(bursts) == [
        (1, 1, 6, 2, 5, parse_utc("2024-01-01 10:01"))
    ]


def test_concurrent_sessions_span_midnight_and_exclude_end_time(run):
    intervals = [
        (1, "01 09:00", "01 10:00"),
        (2, "01 10:00", "01 11:00"),
        (3, "01 23:00", "01 23:30"),
        (3, "01 23:10", "02 01:00"),
        (4, "02 01:00", "03 09:00"),
        (5, "03 08:00", "03 08:30"),
        (6, "03 08:10", "03 08:10"),
        (None, "03 08:00", "03 09:00"),
    ]
    sessions = [
        (
            n,
            7,
            to_epoch_nanos(f"2024-01-{start}"),
            to_epoch_nanos(f"2024-01-{end}"),
            "",
            "",
        )
        for n, start, end in intervals
    ]
    assert collect_sorted_rows(
        run("peak_concurrent_sessions", web_sessions=sessions)
    ) == [
        (date(2024, 1, 1), 3, 1, parse_utc("2024-01-01 09:00")),
        (date(2024, 1, 2), 1, 1, parse_utc("2024-01-02 00:00")),
        (date(2024, 1, 3), 1, 2, parse_utc("2024-01-03 08:00")),
    ]


def test_cart_item_is_abandoned_unless_removed_or_ordered_since_last_add(run):
    events = [make_cart_event(7, n, "2024-12-30 12:00") for n in (1, 1, 2, 3, 4)] + [
        make_cart_event(7, 1, "2024-12-01"),
        make_cart_event(7, 1, "2024-12-02", "remove"),
        make_cart_event(7, 2, "2024-12-30 12:00", "remove"),
        make_cart_event(7, 5, "2025-01-01"),
        make_cart_event(None, 6, "2024-12-01"),
    ]
    carts = run(
        "abandoned_carts",
        cart_activity=events,
        orders=[
            make_order(3, 7, "2024-12-30 12:00:00", "Cancelled"),
            make_order(4, 7, "2025-01-01"),
        ],
        order_items=[make_order_line(3, 3), make_order_line(4, 4)],
    )
    last_added_at = parse_utc("2024-12-30 12:00")
    assert collect_sorted_rows(carts) == [
        (7, 1, last_added_at, 2, 2),
        (7, 4, last_added_at, 1, 2),
    ]


@pytest.fixture
def buyers():
    orders = [
        (1, "2024-10-31 23:59:59"),
        (1, "2024-12-31"),
        (2, "2024-10-01"),
        (3, "2024-12-31"),
    ]
    orders += [(4, "2025-01-01")]
    return {
        "orders": [
            make_order(order_id, *fields) for order_id, fields in enumerate(orders)
        ],
        "order_items": [make_order_line(order_id, 1) for order_id in range(4)],
    }


def test_rfm_assigns_equal_scores_to_ties(run, buyers):
    assert collect_sorted_rows(run("customer_rfm", **buyers)) == [
        (1, 1, 2, 20.0, 2, 4, 4),
        (2, 92, 1, 10.0, 1, 1, 1),
        (3, 1, 1, 10.0, 2, 1, 1),
    ]


def test_cohort_retention_omits_inactive_months(run, buyers):
    assert collect_sorted_rows(run("cohort_retention", **buyers)) == [
        (date(2024, 10, 1), 0, 2, 2, 1.0, 20.0, 10.0),
        (date(2024, 10, 1), 2, 2, 1, 0.5, 10.0, 15.0),
        (date(2024, 12, 1), 0, 1, 1, 1.0, 10.0, 10.0),
        (date(2025, 1, 1), 0, 1, 1, 1.0, 0.0, 0.0),
    ]


@pytest.fixture
def sales():
    """Product 1 has two categories, product 2 has none, and order 3 predates the calendar."""
    return {
        "products": [make_product(1, "home"), make_product(1, "Toys")],
        "orders": [
            make_order(1, 7, "2024-01-31", status) for status in ("Shipped", "Pending")
        ],
        "order_items": [
            make_order_line(1, 1, "2024-01-31 23:59:59", 3, 0.35, 50.0),
            make_order_line(None, 1, "2024-01-01", -1, 1.0),
            make_order_line(1, 2, "2024-02-01", 2, None),
            make_order_line(3, 1, "2019-12-31"),
        ],
    }


def test_monthly_sales_round_each_line_and_keep_null_groups(run, sales):
    assert collect_sorted_rows(run("sales_by_month_category", **sales)) == [
        (2024, 1, "Toys", 1, 2, 2, 0.05, -0.47),
        (2024, 2, None, 1, 1, 2, 0.0, 0.0),
    ]


def test_sales_cube_distinguishes_subtotals_from_nulls(run, sales):
    assert collect_sorted_rows(
        run("sales_cube", **sales).filter("rolled_up IN (0, 5, 7)")
    ) == [
        (0, 2024, "Toys", "Pending", 1, 1, 0.53),
        (0, 2024, "Toys", None, 1, 0, -1.0),
        (0, 2024, None, "Pending", 1, 1, 0.0),
        (0, None, "Toys", None, 1, 1, 10.0),
        (5, None, "Toys", None, 3, 2, 9.53),
        (5, None, None, None, 1, 1, 0.0),
        (7, None, None, None, 4, 2, 9.53),
    ]


def test_overlapping_campaign_periods_do_not_double_count_clicks(run):
    click_times = ["2024-01-01 23:59", "2024-01-02", "2024-01-04 23:59", "2024-01-05"]
    clicks = [make_click(n, n % 2, ts) for n, ts in enumerate(click_times)]
    end_dates = ["2024-01-03", "2024-01-04", None]
    monthly_clicks = run(
        "marketing_clicks_by_month",
        campaigns=[(1, 5, "2024-01-02 12:00:00", end, 5) for end in end_dates],
        ad_clicks=[*clicks, make_click(9, 7, "1970-01-01", 2)],
    )
    assert collect_sorted_rows(monthly_clicks) == [
        (date(1970, 1, 1), 2, "Search", 1, 1, False, 0),
        (date(2024, 1, 1), 1, "Search", 4, 2, True, 2),
    ]


def test_segments_count_each_customer_and_order_once(run):
    delivery_dates = [(1, "2024-01-05"), (1, "2024-01-06"), (2, "2024-01-05")]
    customers = [
        make_customer(1, "m"),
        make_customer(1, "f"),
        make_customer(2),
        make_customer(3, None, "1950-01-01"),
    ]
    segments = run(
        "customer_segments",
        customers=customers,
        orders=[
            make_order(1, 1, "2024-01-01"),
            make_order(2, 1, "2024-01-01"),
            make_order(3, 9, "2024-01-01"),
        ],
        order_items=[make_order_line(1, 1), make_order_line(3, 1)],
        shipments=[
            (1, n, "2024-01-01", day, "Post", "Delivered") for n, day in delivery_dates
        ],
    )
    assert collect_sorted_rows(segments) == [
        ("18-28", "Female", 2, 1, 2, 10.0, 2, 1, 0.5),
        ("Other", None, 1, 0, 0, 0.0, 0, 0, None),
    ]


@pytest.fixture
def loose_keys():
    return {
        "products": [
            make_product(1, "Home"),
            make_product(1, "Home"),
            make_product(1, "Toys"),
            make_product(2, None),
        ],
        "campaigns": [(1, 1, None, None, 5), (1, 2, None, None, 5)],
        "ad_clicks": [make_click(4, 7, "2024-01-01")],
        "reviews": [
            (None, 7, product_id, 0, 5, "", None) for product_id in (2, 2, 3, None)
        ],
        "inventory_logs": [(1, "b", 5, "soon"), (2, "A", 6, None), (1, None, 7, None)],
    }


def test_primary_key_check_reports_duplicates_from_source_and_join_fanout(
    run, loose_keys
):
    assert collect_sorted_rows(run("check_primary_keys", **loose_keys)) == [
        ("ad_clicks", 4, "repeated_key", 2),
        ("campaigns", 1, "repeated_key", 2),
        ("products", 1, "repeated_key", 2),
        ("reviews", None, "null_key", 4),
    ]


def test_foreign_key_check_reports_orphans_of_dropped_parents_excluding_nulls(
    run, loose_keys
):
    assert collect_sorted_rows(
        run("check_foreign_keys", **loose_keys).filter("orphan_rows > 0")
    ) == [
        ("ad_clicks", "customer_id", 2, 0, 2, 1),
        ("ad_clicks", "product_id", 2, 0, 1, 1),
        ("campaigns", "product_id", 2, 0, 1, 1),
        ("reviews", "product_id", 4, 1, 3, 2),
    ]


def test_fact_inventory_requires_site_and_fans_out_per_product_row(run, loose_keys):
    assert (
        collect_sorted_rows(run("fact_inventory", **loose_keys))
        == [(1, 2, 5, None)] * 2
    )
