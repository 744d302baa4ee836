"""Site activity transformations. All rows are kept; epoch nanoseconds become whole seconds.

These transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.times import nanos_to_whole_seconds
from tillhouse.sources.schemas import EPOCH_NANOS, raw_columns

# Cart event types referenced by reports.
ADD = "add"
REMOVE = "remove"
CHECKOUT = "checkout"


def clean_web_sessions(raw: DataFrame) -> DataFrame:
    """Convert session start and end times to timestamps."""
    return _convert_time_columns(raw, "web_sessions")


def clean_cart_activity(raw: DataFrame) -> DataFrame:
    """Convert cart event times to timestamps."""
    return _convert_time_columns(raw, "cart_activity")


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Convert review dates to timestamps."""
    return _convert_time_columns(raw, "reviews")


def _convert_time_columns(raw: DataFrame, table: str) -> DataFrame:
    time_cols = raw_columns(table, EPOCH_NANOS)
    return raw.withColumns({name: nanos_to_whole_seconds(name) for name in time_cols})
