"""Data access layer over the shop's tables for reports, checks and models."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.steps import run_concurrently
from tillhouse.sources.raw import read_raw
from tillhouse.storage.scratch import materialize
from tillhouse.transform.calendar import build_calendar, with_date_key
from tillhouse.transform.marketing import clean_clicks
from tillhouse.transform.sales import LINE_KEY, ORDER_QUALITY_RULE, order_totals
from tillhouse.transform.tables import TABLE_DEPENDENCIES, CLEAN_TABLES
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE, TransformedZone


class Shop:
    """Lazy DataFrame access to the tables in `data_dir`.

    `data_dir` is either a directory of raw tables, which are cleaned at query time, or a lake
    written by the refresh job, whose stored cleaned tables are read instead. Reading a stored table
    that is missing or being overwritten raises an error, so a report never mixes two loads.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._zone = TransformedZone.of_lake(spark, data_dir)
        self._raw: dict[str, DataFrame] = {}
        self._cleaned: dict[str, DataFrame] = {}

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension, preferring the stored one that the lake's date keys refer to."""
        return self._zone.calendar if self._zone else build_calendar(self.spark)

    def raw(self, table: str) -> DataFrame:
        """Return a raw table as it was extracted."""
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.data_dir, table)
        return self._raw[table]

    def cleaned(self, table: str) -> DataFrame:
        """Return a cleaned table without its `date_key`."""
        if table not in self._cleaned:
            if (stored := self._stored(table)) is not None:
                df = stored.drop("date_key")
            else:
                df = CLEAN_TABLES[table].build(
                    self.raw(table), self.cleaned, self.as_of
                )
            self._cleaned[table] = df
        return self._cleaned[table]

    def pin(self, table: str) -> DataFrame:
        """Return a cleaned table, materializing it if not stored so reuse doesn't recompute it."""
        if self._stored(table) is None:
            self._cleaned[table] = materialize(self.cleaned(table))
        return self.cleaned(table)

    def keyed(self, table: str) -> DataFrame:
        """Return a cleaned table exactly as the transform stores it, including any `date_key`."""
        if (stored := self._stored(table)) is not None:
            return stored
        df = self.cleaned(table)
        date_col = CLEAN_TABLES[table].dated_by
        return with_date_key(df, date_col, self.calendar) if date_col else df

    def tables(self, names: Iterable[str], keyed: bool = False) -> dict[str, DataFrame]:
        """Return several `cleaned` or `keyed` tables by name, listing their files concurrently."""
        return run_concurrently(
            self.spark, self.keyed if keyed else self.cleaned, names, TABLE_DEPENDENCIES
        )

    def orders(self) -> DataFrame:
        """Return orders with their amounts, deduplicated by order ID.

        The earliest row is kept, with ties broken by customer and then status.
        """
        if (stored := self._stored("orders")) is not None:
            return _deduplicate_orders(stored.drop("date_key"))
        totals = order_totals(self.cleaned("order_items")).drop("line_count")
        orders = self.order_headers().join(totals, "order_id", "left")
        return orders.fillna(0.0, ["total_amount", "net_amount"])

    def order_headers(self) -> DataFrame:
        """Return `orders` without the amounts, which avoids scanning the order lines."""
        return _deduplicate_orders(ORDER_QUALITY_RULE.complete(self.raw("orders")))

    def order_products(self) -> DataFrame:
        """Return the non-null (order, product) pairs of raw order lines, including duplicates."""
        return self.raw("order_items").select(*LINE_KEY).dropna()

    def purchases(self) -> DataFrame:
        """Return the customer, product and order date of each purchase, including duplicates."""
        joined = join_dimension(
            self.order_products(), self.order_headers(), ["order_id"], "inner"
        )
        return joined.select("customer_id", "product_id", "order_date")

    def clicks(self) -> DataFrame:
        """Return complete, distinct ad clicks, without join fan-out from duplicate campaigns."""
        return clean_clicks(self.raw("ad_clicks"))

    def categories(self) -> DataFrame:
        """Return one category per product, taking the minimum if catalogue entries conflict."""
        products = self.cleaned("products")
        return products.groupBy("product_id").agg(F.min("category").alias("category"))

    def _stored(self, table: str) -> DataFrame | None:
        return self._zone.read(table) if self._zone else None


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return deduplicate_by_min(
        orders, ["order_id"], ["order_date", "customer_id", "order_status"]
    )
