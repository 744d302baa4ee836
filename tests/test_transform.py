"""Tests for the cleaning rules (using handwritten rows) and the transformed zone."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import (
    assert_results_equal,
    parse_utc,
    run_reference_query,
    make_df,
    raw,
    collect_sorted_rows,
    write_raw,
)
from tillhouse.shop import Shop
from tillhouse.transform import (
    calendar,
    catalogue,
    customers,
    jobs,
    marketing,
    sales,
    shipments,
)

NAN = float("nan")


def test_order_item_deduplication_keeps_earliest_row_intact(spark):
    order_items = [
        (1, 1, "2024-01-02", 1, 5.0, 0.0),
        (1, 1, "2024-01-01", 3, 19.99, 10.0),
        (1, 1, "unknown", 1, 1.0, 0.0),
        (1, 2, "2024-01-01", 3, 19.99, None),
        (1, 3, "2024-01-01", 3, NAN, NAN),
    ]
    cleaned_df = sales.clean_order_items(raw(spark, "order_items", order_items))
    assert collect_sorted_rows(
        cleaned_df, "product_id", "discount_percent", "total_amount", "net_amount"
    ) == [
        (1, 10.0, 59.97, 53.97),
        (2, 0.0, 59.97, 59.97),
        (3, 0.0, None, None),
    ]


def test_orders_are_deduplicated_after_timestamp_parsing(spark):
    orders = [
        (1, 7, "2024-01-01", "Pending"),
        (1, 7, "2024-01-01T00:00:00", "Pending"),
        (2, 7, "2024-01-01", ""),
        (3, 7, "unknown", "Pending"),
        (4, None, "2024-01-01", "Pending"),
    ]
    order_items = [(1, 1, None, 1, 0.1, None), (1, 2, None, 1, 0.2, None)]
    cleaned_df = sales.clean_orders(
        raw(spark, "orders", orders),
        sales.clean_order_items(raw(spark, "order_items", order_items)),
    )
    assert collect_sorted_rows(
        cleaned_df, "order_id", "total_amount", "net_amount"
    ) == [
        (1, 0.3, 0.3),
        (2, 0.0, 0.0),
    ]


def test_only_missing_refunds_are_imputed(spark):
    order_items_df = sales.clean_order_items(
        raw(spark, "order_items", [(1, 1, None, 1, 10.1, None)])
    )
    returns = [
        (n, 1, 1, None, None, refund) for n, refund in enumerate([7.5, 0.0, None, NAN])
    ]
    returns += [(4, 1, 2, None, None, None), (None, 1, 1, None, None, 1.0)]
    cleaned_df = sales.clean_returns(raw(spark, "returns", returns), order_items_df)
    assert collect_sorted_rows(cleaned_df, "return_id", "refund_amount") == list(
        enumerate([7.5, 0.0, 9.6, 9.6, None])
    )


def test_products_are_deduplicated_before_timestamp_parsing(spark):
    ratings_and_dates = [
        (4.25, "2024-01-01"),
        (4.25, "2024-01-01"),
        (4.25, " 2024-01-01"),
        (4.35, "?"),
        (NAN, ""),
    ]
    products_df = raw(
        spark,
        "products",
        [(1, "Lamp", "Home", "Acme", 9.5, *entry) for entry in ratings_and_dates],
    )
    assert collect_sorted_rows(
        catalogue.clean_products(products_df), "rating", "created_at"
    ) == [
        (4.3, parse_utc("2024-01-01")),
        (4.3, parse_utc("2024-01-01")),
        (4.4, None),
    ]


def clean_customer_profiles(spark, genders_and_birth_dates, as_of=date(2024, 1, 1)):
    rows = [
        (n, None, gender, birth_date, None, None, None)
        for n, (gender, birth_date) in enumerate(genders_and_birth_dates)
    ]
    return customers.clean_customers(raw(spark, "customers", rows), as_of)


def test_only_single_letter_gender_codes_are_expanded(spark):
    cases = {
        "m": "Male",
        "M": "Male",
        "f": "Female",
        "F\n": "Female",
        "female": "female",
    }
    cases |= {" m": " m", "F\n\n": "F\n\n", "x": "x", "": ""}
    cleaned_df = clean_customer_profiles(spark, [(gender, None) for gender in cases])
    assert collect_sorted_rows(cleaned_df, "customer_id", "gender") == list(
        enumerate(cases.values())
    )


def test_missing_gender_is_imputed_uniformly_and_deterministically(spark):
    cleaned_df = clean_customer_profiles(spark, [(None, None)] * 2_000)
    gender_counts = dict(collect_sorted_rows(cleaned_df.groupBy("gender").count()))
    assert gender_counts == {
        "Female": pytest.approx(1_000, abs=80),
        "Male": pytest.approx(1_000, abs=80),
    }
    assert collect_sorted_rows(cleaned_df)[:50] == collect_sorted_rows(
        clean_customer_profiles(spark, [(None, None)] * 50)
    )


def test_age_uses_calendar_years_and_age_group_bounds_are_inclusive(spark):
    age_groups = {
        17: "Other",
        18: "18-28",
        28: "18-28",
        29: "29-38",
        38: "29-38",
        39: "39-48",
    }
    age_groups |= {
        48: "39-48",
        49: "49-58",
        58: "49-58",
        59: "59-70",
        70: "59-70",
        71: "Other",
    }
    cleaned_df = clean_customer_profiles(
        spark,
        [("m", f"{2024 - age}-12-31") for age in age_groups]
        + [("m", None), ("m", "?")],
    )
    assert dict(collect_sorted_rows(cleaned_df, "age", "age_group")) == {
        **age_groups,
        24: "18-28",
        None: "Other",
    }


def test_shipping_duration_and_delayed_delivery_flag(spark):
    cases = [
        ("Pending", None, None, -1, 0),
        ("Delivered", "2024-01-01", "2024-01-05", 4, 0),
        ("Delivered", "2024-01-01 23:59:00", "2024-01-06 00:00:01", 5, 1),
        ("Delivered", "2024-01-01 10:00:00", "2024-01-01 09:00:00", -1, 0),
        ("Delivered", None, "2024-01-09", None, 0),
        ("delivered", "2024-01-01", "2024-01-09", 8, 0),
        ("Shipped", "2024-01-01", "2024-01-20", 19, 0),
        (None, "2024-01-01", "2024-01-09", 8, 0),
        (None, "2024-01-05", "2024-01-01", -1, 0),
    ]
    rows = [
        (n, 1, shipped_at, delivered_at, None, status)
        for n, (status, shipped_at, delivered_at, *_) in enumerate(cases)
    ]
    cleaned_df = shipments.clean_shipments(raw(spark, "shipments", rows))
    assert collect_sorted_rows(
        cleaned_df, "shipment_id", "shipping_duration", "is_delayed_delivery"
    ) == [(n, *case[3:]) for n, case in enumerate(cases)]


def test_click_fans_out_to_each_matching_campaign_row(spark):
    campaigns = [(1, 10, "2024-01-01", None, 5), (1, 10, " 2024-01-01", None, 5)] * 2
    clicks = [
        (1, 7, 1, 0, "Search"),
        (1, 7, 1, 0, "Search"),
        (2, 7, 9, 0, ""),
        (3, None, 1, 0, "Search"),
    ]
    cleaned_df = marketing.clean_ad_clicks(
        raw(spark, "ad_clicks", clicks),
        marketing.clean_campaigns(raw(spark, "campaigns", campaigns)),
    )
    assert collect_sorted_rows(cleaned_df, "click_id", "product_id") == [
        (1, 10),
        (1, 10),
        (2, None),
    ]


def test_calendar_matches_reference_query(spark, shops):
    assert_results_equal(
        calendar.build_calendar(spark), run_reference_query("dim_date", shops["empty"])
    )


def test_date_keys_are_looked_up_in_stored_calendar(spark, shops, tmp_path):
    calendar_path = str(tmp_path / "calendar")
    output_path = tmp_path / "transformed"
    make_df(
        spark, [(1, "2024-12-25 00:00:00")], "date_key int, date string"
    ).write.parquet(calendar_path)
    jobs.transform_all_tables(spark, shops["awkward"], str(output_path), calendar_path)
    date_keys_df = (
        spark.read.parquet(str(output_path / "orders")).select("date_key").distinct()
    )
    assert collect_sorted_rows(date_keys_df) == [(1,), (None,)]
    assert_results_equal(
        Shop(spark, str(tmp_path)).calendar,
        calendar.read_calendar(spark, calendar_path),
    )


def test_calendar_with_duplicate_dates_is_rejected(spark, tmp_path):
    calendar_df = calendar.build_calendar(spark, date(2024, 1, 1), date(2024, 1, 3))
    calendar_df.union(calendar_df).write.parquet(str(tmp_path / "calendar"))
    with pytest.raises(ValueError, match="6 rows for 3 days"):
        calendar.read_calendar(spark, str(tmp_path / "calendar"))


def test_transform_does_not_overwrite_its_input(spark, tmp_path):
    staged_path = tmp_path / "inventory_logs/0.parquet"
    write_raw(staged_path, "inventory_logs", [(1, "North", 5, "2024-01-01")])
    with pytest.raises(ValueError, match="its own input"):
        jobs.transform_inventory(spark, str(tmp_path), f"file:{tmp_path}/")
    assert staged_path.exists()
