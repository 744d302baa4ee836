"""Tests for reports on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from tests.helpers import to_epoch_nanos, collect_sorted_rows, write_raw_tables
from tillhouse.reports.inventory.jobs import orders_while_sold_out
from tillhouse.reports.sales.jobs import revenue_bridge
from tillhouse.reports.support.jobs import order_backlog, verified_reviews


def test_revenue_bridge_reconciles_year_over_year_change(spark, tmp_path):
    sales = [
        (1, 2023, 10, 2.0),
        (1, 2024, 15, 3.0),
        (2, 2023, 1, 7.0),
        (3, 2024, 2, 4.0),
    ]
    order_items = [
        (year, product, f"{year}-06-01", *measures, None)
        for product, year, *measures in sales
    ]
    bridge_df = revenue_bridge(
        spark, write_raw_tables(tmp_path, order_items=order_items)
    )
    assert bridge_df.first().asDict() == {
        "category": None,
        "revenue_before": 27.0,
        "volume_effect": 10.0,
        "price_effect": 15.0,
        "gained_products": 8.0,
        "lost_products": -7.0,
        "revenue_after": 53.0,
    }


def test_product_is_sold_out_only_when_no_warehouse_has_stock(spark, tmp_path):
    stock_levels = [("North", 5, 2), ("South", -9, 2), ("North", 0, 4), ("South", 1, 6)]
    data_dir = write_raw_tables(
        tmp_path,
        inventory_logs=[
            (1, site, level, f"2024-01-0{day}") for site, level, day in stock_levels
        ],
        order_items=[
            (day, 1, f"2024-01-0{day}", day, 1.5, None) for day in range(1, 8)
        ],
    )
    # Day 1 precedes all inventory logs, and the product is out of stock on days 4 and 5.
    assert collect_sorted_rows(orders_while_sold_out(spark, data_dir)) == [
        (1, 6, 2, 9, 13.5)
    ]


def test_orders_stay_in_backlog_until_first_shipment(spark, tmp_path):
    statuses = {1: "Shipped", 2: "Shipped", 3: "Pending", 4: "Cancelled"}
    shipments = [(1, "2024-01-05"), (1, "2024-01-03"), (2, "2023-12-31")]
    data_dir = write_raw_tables(
        tmp_path,
        orders=[
            (order_id, 7, "2024-01-01", status) for order_id, status in statuses.items()
        ],
        shipments=[
            (n, *shipment, None, None, "Shipped")
            for n, shipment in enumerate(shipments)
        ],
    )
    assert collect_sorted_rows(order_backlog(spark, data_dir)) == [
        (date(2024, 1, 1), 3, 1, 2),
        (date(2024, 1, 3), 0, 1, 1),
    ]


def test_verified_review_requires_prior_order_by_reviewer(spark, tmp_path):
    reviews = [
        (1, 7, "2024-01-01"),
        (1, 7, "2024-03-01"),
        (2, 7, "2024-01-01"),
        (3, 8, "2024-03-01"),
    ]
    data_dir = write_raw_tables(
        tmp_path,
        orders=[(1, 7, "2024-02-01", "Delivered")],
        order_items=[(1, 5, None, None, None, None)],
        reviews=[
            (review_id, customer_id, 5, to_epoch_nanos(day), 4, None, None)
            for review_id, customer_id, day in reviews
        ],
    )
    result_df = verified_reviews(spark, data_dir)
    assert collect_sorted_rows(result_df, "review_id", "is_verified") == [
        (1, True),
        (2, False),
        (3, False),
    ]
