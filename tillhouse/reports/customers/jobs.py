"""Customer report jobs. Each order ID is counted once, regardless of status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.customers import identity, profiles, value
from tillhouse.shop import Shop
from tillhouse.transform.customers import clean_customers
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Summarize customers, orders, spend and late deliveries by age group and stated gender."""
    shop = Shop(spark, data_dir)
    customers = clean_customers(shop.raw("customers"), as_of, impute_gender=False)
    return profiles.summarize_segments(
        customers, shop.orders(), shop.cleaned("shipments")
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, returns, sessions, clicks, cart events and reviews per customer."""
    shop = Shop(spark, data_dir)
    events_by_metric = {
        "session_count": shop.raw("web_sessions").select("customer_id", "session_id"),
        "click_count": shop.raw("ad_clicks").select("customer_id", "click_id"),
        "cart_event_count": shop.raw("cart_activity").select(
            "customer_id", "activity_id"
        ),
        "review_count": shop.raw("reviews").select("customer_id", "review_id"),
    }
    shop.pin("order_items")
    customers = shop.cleaned("customers")
    return profiles.build_customer_overview(
        customers, shop.orders(), shop.cleaned("returns"), events_by_metric
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(Shop(spark, data_dir).orders(), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first-order month."""
    return value.compute_cohort_retention(Shop(spark, data_dir).orders())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by person using transitive matches on email, or on name and birth date."""
    return identity.resolve_identities(Shop(spark, data_dir).raw("customers"))
