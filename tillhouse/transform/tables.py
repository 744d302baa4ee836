"""Registry of the twelve cleaned tables, with their transformations and dependencies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.screen import RowFilter
from tillhouse.transform import (
    activity,
    catalogue,
    customers,
    marketing,
    sales,
    shipments,
)


@dataclass(frozen=True)
class CleanTableSpec:
    """Specification for building a cleaned table.

    Attributes:
        clean: transformation that takes the raw table, then the `builds_on` table if set.
        screen: the row filter that `clean` applies, if any.
        dated_by: the timestamp column used to look up `date_key`.
        builds_on: the upstream cleaned table that this table depends on.
        needs_as_of: whether `clean` takes the reporting date as `as_of`.
    """

    clean: Callable[..., DataFrame]
    screen: RowFilter | None = None
    dated_by: str | None = None
    builds_on: str | None = None
    needs_as_of: bool = False

    def build(
        self, raw: DataFrame, read_cleaned: Callable[[str], DataFrame], as_of: date
    ) -> DataFrame:
        """Build the table without `date_key`. `read_cleaned` returns upstream tables by name."""
        inputs = [raw, read_cleaned(self.builds_on)] if self.builds_on else [raw]
        return (
            self.clean(*inputs, as_of=as_of)
            if self.needs_as_of
            else self.clean(*inputs)
        )


CLEAN_TABLES = {
    "order_items": CleanTableSpec(
        sales.clean_order_items, sales.LINE_QUALITY_RULE, "order_date"
    ),
    "orders": CleanTableSpec(
        sales.clean_orders, sales.ORDER_QUALITY_RULE, "order_date", "order_items"
    ),
    "returns": CleanTableSpec(
        sales.clean_returns, sales.RETURN_QUALITY_RULE, "return_date", "order_items"
    ),
    "products": CleanTableSpec(catalogue.clean_products, catalogue.PRODUCT_ROW_FILTER),
    "inventory_logs": CleanTableSpec(catalogue.clean_inventory),
    "customers": CleanTableSpec(
        customers.clean_customers,
        customers.CUSTOMER_ROW_FILTER,
        "signup_date",
        needs_as_of=True,
    ),
    "shipments": CleanTableSpec(
        shipments.clean_shipments, shipments.SHIPMENT_QUALITY_RULE
    ),
    "campaigns": CleanTableSpec(
        marketing.clean_campaigns,
        marketing.CAMPAIGN_QUALITY_RULE,
        "campaign_start_date",
    ),
    "ad_clicks": CleanTableSpec(
        marketing.clean_ad_clicks,
        marketing.CLICK_QUALITY_RULE,
        "click_timestamp",
        "campaigns",
    ),
    "web_sessions": CleanTableSpec(
        activity.clean_web_sessions, dated_by="session_start"
    ),
    "cart_activity": CleanTableSpec(
        activity.clean_cart_activity, dated_by="activity_time"
    ),
    "reviews": CleanTableSpec(activity.clean_reviews),
}

TABLE_DEPENDENCIES = {
    name: [spec.builds_on] for name, spec in CLEAN_TABLES.items() if spec.builds_on
}
