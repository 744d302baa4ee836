"""Cleaning transformations for campaigns and ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.times import nanos_to_time, parse_time
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.screen import RowFilter
from tillhouse.sources.schemas import TIME_TEXT, raw_columns

CAMPAIGN_QUALITY_RULE = RowFilter(required=("campaign_id",))
CLICK_QUALITY_RULE = RowFilter(required=raw_columns("ad_clicks"))


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Drop duplicate rows and rows with a null `campaign_id`, then parse the date columns."""
    parsed_dates = {
        name: parse_time(name) for name in raw_columns("campaigns", TIME_TEXT)
    }
    return CAMPAIGN_QUALITY_RULE.kept(raw).withColumns(parsed_dates)


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate clicks and derive `click_timestamp` from epoch nanoseconds."""
    return CLICK_QUALITY_RULE.kept(raw).withColumn(
        "click_timestamp", nanos_to_time("click_time")
    )


def with_promotion(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left join clicks to campaigns to add the promoted product and discount.

    Returns one row per click and matching campaign row. Unmatched clicks get nulls in both columns.
    """
    promotions = campaigns.select("campaign_id", "product_id", "discount_percent")
    clicks = clicks.select(
        "campaign_id", *[c for c in clicks.columns if c != "campaign_id"]
    )
    return join_dimension(clicks, promotions, ["campaign_id"])


def clean_ad_clicks(raw: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean ad clicks and enrich them with their campaign's product and discount."""
    return with_promotion(clean_clicks(raw), campaigns)
