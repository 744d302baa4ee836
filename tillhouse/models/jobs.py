"""Jobs that train a model and return its predictions.

Artifacts are written to `model_dir` or `output_dir`, by default a new run folder in shared storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    buyers,
    campaign_effect,
    delivery,
    demand,
    recommendations,
    sentiment,
)
from tillhouse.shop import Shop
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE

# Default training cutoff: models are trained on data from before this date.
CUTOFF = date(2024, 7, 1)


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a classifier on labelled reviews and predict sentiment for every review with text."""
    folder = model_dir or new_run_folder(spark, "sentiment_model")
    return sentiment.predict_sentiment(
        Shop(spark, data_dir).raw("reviews"), cutoff, folder
    )


def delivery_delay_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict at dispatch whether a shipment will be delivered late."""
    folder = model_dir or new_run_folder(spark, "delay_model")
    return delivery.predict_delays(
        Shop(spark, data_dir).cleaned("shipments"), cutoff, folder
    )


def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Estimate each buyer's probability of ordering again within 180 days."""
    folder = model_dir or new_run_folder(spark, "repurchase_model")
    return buyers.predict_repurchase(Shop(spark, data_dir).orders(), cutoff, folder)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    folder = model_dir or new_run_folder(spark, "cluster_model")
    return buyers.cluster_buyers(Shop(spark, data_dir).orders(), as_of, folder)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write each buyer's top ten unpurchased products, ranked by collaborative filtering."""
    recommendations_df = recommendations.recommend(
        Shop(spark, data_dir).purchases(), cutoff
    )
    return replace_folder(
        recommendations_df, output_dir or new_run_folder(spark, "recommendations")
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4), days: int = 28
) -> DataFrame:
    """Forecast daily units per product category for stock planning."""
    shop = Shop(spark, data_dir)
    return demand.forecast_demand(
        shop.keyed("order_items"), shop.categories(), start, days
    )


def campaign_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per campaign, net of seasonality, overlap and baseline sales."""
    shop = Shop(spark, data_dir)
    return campaign_effect.estimate_campaign_effects(
        shop.cleaned("campaigns"),
        shop.clicks(),
        shop.order_headers(),
        shop.keyed("order_items"),
        shop.categories(),
    )
