"""Current stock levels from the inventory log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.reports.inventory.stock import STOCK_KEY_COLUMNS, get_latest_readings
from tillhouse.storage.changelog import ChangeLog, merge_latest_by_key
from tillhouse.streaming.base import LandingZone, StreamingJob
from tillhouse.transform.catalogue import clean_inventory

_STOCK_SCHEMA = (
    "product_id bigint, warehouse string, stock_quantity bigint, last_updated timestamp, "
    "out_of_stock boolean"
)


class CurrentStockJob(StreamingJob):
    """Keeps the latest complete reading per product and warehouse, regardless of arrival order."""

    @property
    def log(self) -> ChangeLog:
        return self._log(
            "stock", _STOCK_SCHEMA, merge_latest_by_key(*STOCK_KEY_COLUMNS)
        )

    def changes(self, landing: LandingZone) -> DataFrame:
        readings = clean_inventory(
            landing.stream(self.spark, "inventory_logs")
        ).dropna()
        return get_latest_readings(readings).withColumn(
            "out_of_stock", col("stock_quantity") <= 0
        )
