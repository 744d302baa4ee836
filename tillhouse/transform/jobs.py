"""Jobs that clean raw tables, write them to the transformed zone and return the result.

Each job overwrites its table's folder under `output_dir`, which defaults to a new run directory in
the shared folder. `calendar_dir` is the path of a stored calendar. If omitted, date keys come from
the zone's existing calendar, falling back to the default calendar. The zone stores a copy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.zone import (
    DEFAULT_AS_OF_DATE,
    TRANSFORMED_ZONE,
    TransformedZone,
)


def transform_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Clean all twelve tables in one run and return their input and output row counts."""
    zone = _zone(spark, output_dir, calendar_dir)
    zone.rebuild(data_dir, as_of=as_of)
    return zone.summary(data_dir)


def order_items_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Build one line item per order and product, with gross and net amounts and a date key."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "order_items"
    )


def enrich_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Drop incomplete and duplicate orders and add totals from their stored line items."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "orders"
    )


def impute_return_refunds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Clean returns, imputing missing refunds as 95% of the stored line item's net amount."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "returns"
    )


def transform_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Drop incomplete and duplicate products and round ratings to one decimal."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "products"
    )


def transform_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Parse inventory log timestamps, keeping all rows."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "inventory_logs"
    )


def enrich_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Enrich customers with a gender label, age, age group and signup date key."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "customers", as_of
    )


def compute_shipment_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Add days in transit and a late delivery flag to shipment status records."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "shipments"
    )


def transform_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Parse campaign dates and add the start date key."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "campaigns"
    )


def attribute_ad_clicks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Drop incomplete and duplicate clicks and add their stored campaign's product and discount."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "ad_clicks"
    )


def web_sessions_keyed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Convert web session times to timestamps and add the start date key, keeping all rows."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "web_sessions"
    )


def cart_activity_keyed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Convert cart event times to timestamps and add the date key, keeping all rows."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "cart_activity"
    )


def reviews_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Convert product review dates to timestamps, keeping all rows."""
    return _materialize_table(
        _zone(spark, output_dir, calendar_dir), data_dir, "reviews"
    )


def _zone(
    spark: SparkSession, output_dir: str | None, calendar_dir: str | None
) -> TransformedZone:
    return TransformedZone(
        spark, output_dir or new_run_folder(spark, TRANSFORMED_ZONE), calendar_dir
    )


def _materialize_table(
    zone: TransformedZone, data_dir: str, table: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    zone.rebuild(data_dir, [table], as_of)
    return zone.read(table)
