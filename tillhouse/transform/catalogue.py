"""Product and inventory transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import parse_time
from tillhouse.operators.screen import RowFilter
from tillhouse.sources.schemas import raw_columns

PRODUCT_ROW_FILTER = RowFilter(required=raw_columns("products"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate rows, parse `created_at` and round ratings to one decimal."""
    return PRODUCT_ROW_FILTER.kept(raw).withColumns(
        {"rating": F.round("rating", 1), "created_at": parse_time("created_at")}
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Parse `last_updated` as a timestamp, keeping every stock reading."""
    return raw.withColumn("last_updated", parse_time("last_updated"))
