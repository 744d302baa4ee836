"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds, when

from tests.helpers import run_reference_query, collect_sorted_rows, run_sql
from tillhouse.reports.estimates import jobs, sketches

parametrize_datasets = pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


@parametrize_datasets
def test_reach_estimates_distinct_customers(spark, shops, shop):
    customers_by_group = defaultdict(set)
    clicks = run_reference_query("distinct_clicks", shops[shop])
    for campaign, platform, customer in collect_sorted_rows(
        clicks, "campaign_id", "ad_platform", "customer_id"
    ):
        for group in (
            (campaign, platform),
            (campaign, None),
            (None, platform),
            (None, None),
        ):
            customers_by_group[group].add(customer)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.approx_campaign_reach(spark, shops[shop]))
    }
    assert actual == {
        group: approx_count(len(customers))
        for group, customers in customers_by_group.items()
    }


def test_reach_sketches_merge_across_batches_and_have_bounded_size(spark):
    def build_sketches(start: int, end: int):
        clicks = spark.range(start, end).select(lit(1), lit("Search"), "id")
        return sketches.build_reach_sketches(
            clicks.toDF("campaign_id", "ad_platform", "customer_id")
        )

    reach_sketches = build_sketches(0, 600_000).union(
        build_sketches(400_000, 1_000_000)
    )
    assert (
        collect_sorted_rows(sketches.estimate_reach(reach_sketches), "reach")
        == [(approx_count(1_000_000),)] * 4
    )
    assert reach_sketches.agg(F.max(length("customers"))).first()[0] < 17_000


@parametrize_datasets
def test_estimates_daily_weekly_and_monthly_active_customers(spark, shops, shop):
    query = """
        SELECT DISTINCT make_timestamp(t // 1000000000 * 1000000)::DATE, customer_id
        FROM (SELECT customer_id, session_start AS t FROM raw_web_sessions
              UNION ALL SELECT customer_id, click_time FROM raw_ad_clicks
              UNION ALL SELECT customer_id, activity_time FROM raw_cart_activity)
        WHERE COLUMNS(*) IS NOT NULL"""
    active_by_day = defaultdict(set)
    for day, customer in collect_sorted_rows(run_sql(query, shops[shop])):
        active_by_day[day].add(customer)

    def count_active(end_date, days: int) -> int:
        return len(
            set().union(
                *(
                    customers
                    for day, customers in active_by_day.items()
                    if 0 <= (end_date - day).days < days
                )
            )
        )

    assert collect_sorted_rows(jobs.approx_active_customers(spark, shops[shop])) == [
        (day, *[approx_count(count_active(day, days)) for days in (1, 7, 30)])
        for day in active_by_day
    ]


@parametrize_datasets
def test_session_quantiles_are_within_rank_error(spark, shops, shop):
    durations = defaultdict(list)
    sessions = run_reference_query("web_sessions_keyed", shops[shop])
    for device, start, end in collect_sorted_rows(
        sessions, "device_type", "session_start", "session_end"
    ):
        if start and end and end >= start:
            durations[device].append((end - start).total_seconds())
    actual = collect_sorted_rows(jobs.approx_session_quantiles(spark, shops[shop]))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in durations.items()
    }
    for device, count, *estimates in actual:
        ranked = list(enumerate(sorted(durations[device]), start=1))
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in {
                value
                for rank, value in ranked
                if abs(rank - q * count) <= count / 1_000 + 1
            }


def assert_hot_products(actual, add_counts: Counter) -> None:
    totals = Counter()
    for (quarter, _), count in add_counts.items():
        totals[quarter] += count
    assert {row[:2] for row in actual} >= {
        key for key, n in add_counts.items() if n >= 0.01 * totals[key[0]]
    }
    for quarter, product, estimate, total in actual:
        assert total == totals[quarter]
        assert add_counts[quarter, product] >= 0.005 * total
        assert abs(estimate - add_counts[quarter, product]) <= 0.002 * total


@parametrize_datasets
def test_finds_all_heavy_hitter_products(spark, shops, shop):
    events = run_reference_query("cart_activity_keyed", shops[shop])
    add_counts = Counter(
        (time.date().replace(month=(time.month - 1) // 3 * 3 + 1, day=1), product)
        for activity_type, time, product in collect_sorted_rows(
            events, "activity_type", "activity_time", "product_id"
        )
        if activity_type == "add" and None not in (time, product)
    )
    assert_hot_products(
        collect_sorted_rows(jobs.approx_hot_products(spark, shops[shop])), add_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    product = when(row_id % 100 == 0, -1).when(row_id % 201 == 0, -2).otherwise(row_id)
    events = spark.range(300_000).select(product, lit("add"), timestamp_seconds(lit(0)))
    actual = collect_sorted_rows(
        sketches.find_heavy_hitter_products(
            events.toDF("product_id", "activity_type", "activity_time")
        )
    )
    assert [row[1:] for row in actual] == [(-1, pytest.approx(3_000, abs=600), 300_000)]
