"""Short-term forecasting of daily units sold per category."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, posexplode, try_divide

from tillhouse.functions.times import days_before
from tillhouse.operators.joins import join_dimension
from tillhouse.reports.sales.revenue import YEAR_OVER_YEAR_LAG_DAYS
from tillhouse.storage.scratch import materialize

# Half-lives of the observation weights, in days. The category mix drifts more slowly than the
# overall sales level, and is noisier.
LEVEL_HALF_LIFE = 14
MIX_HALF_LIFE = 56


def forecast_demand(
    order_items: DataFrame,
    categories: DataFrame,
    start_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return daily forecast and actual units from `start_date` for each category with prior sales.

    The forecast is top-down: the expected daily total multiplied by the category's recent share.
    Categories with a short or sparse history therefore follow the shop-wide pattern.
    """
    product_sales = (
        order_items.filter(col("date_key").isNotNull() & (col("quantity") > 0))
        .groupBy("product_id", days_before(start_date, "order_date").alias("age"))
        .agg(F.sum("quantity").alias("units"))
    )
    daily_sales = materialize(
        join_dimension(product_sales, categories, ["product_id"])
        .groupBy("category", "age")
        .agg(F.sum("units").alias("units"))
    )
    history = daily_sales.filter(col("age") > 0)
    # Safe to collect: one row per calendar day, regardless of sales volume.
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    total_forecast = forecast_total_units(units_by_age, horizon_days)
    total_weighted_units = sum(
        units * 0.5 ** (age / MIX_HALF_LIFE) for age, units in units_by_age.items()
    )

    weighted_units = F.sum(col("units") * F.pow(0.5, col("age") / MIX_HALF_LIFE))
    forecast = (
        history.groupBy("category")
        .agg(try_divide(weighted_units, lit(total_weighted_units)).alias("share"))
        .select(
            "*", posexplode(lit(total_forecast.tolist())).alias("ahead", "shop_units")
        )
        .withColumn("age", -col("ahead"))
    )
    return join_dimension(
        forecast, daily_sales, ["category", "age"], match_nulls=True
    ).select(
        "category",
        date_add(lit(start_date.isoformat()), "ahead").alias("forecast_day"),
        coalesce("units", lit(0)).alias("actual_units"),
        coalesce(col("share") * col("shop_units"), lit(0.0)).alias("forecast_units"),
    )


def forecast_total_units(units_by_age: dict[int, int], horizon_days: int) -> np.ndarray:
    """Forecast total daily units from the recent level and weekly and yearly seasonality.

    Age 1 is the day before the forecast starts. Missing days are treated as zero sales.
    """
    if not units_by_age:
        return np.zeros(horizon_days)
    ages = np.arange(1, max(units_by_age) + 1)
    units = np.array([units_by_age.get(age, 0) for age in ages], dtype=float)
    forecast_ages = -np.arange(horizon_days)

    # One average pseudo-observation per weekday keeps the factors positive in a short history.
    weekday_counts = np.bincount(ages % 7, minlength=7) + 1
    weekday_factors = (
        np.bincount(ages % 7, units, minlength=7) / units.mean() + 1
    ) / weekday_counts
    history_factors = weekday_factors[ages % 7]

    def estimate_level(weights: np.ndarray) -> float:
        return weights @ units / (weights @ history_factors)

    decay_weights = 0.5 ** (ages / LEVEL_HALF_LIFE)
    forecast = estimate_level(decay_weights) * weekday_factors[forecast_ages % 7]
    if ages[-1] >= YEAR_OVER_YEAR_LAG_DAYS + 2 * LEVEL_HALF_LIFE:
        prior_year_baseline = estimate_level(
            decay_weights * (ages > YEAR_OVER_YEAR_LAG_DAYS)
        )
        prior_year_ages = (forecast_ages - 1) % YEAR_OVER_YEAR_LAG_DAYS + 1
        prior_year_levels = np.array(
            [estimate_level(abs(ages - age) <= 7) for age in prior_year_ages]
        )
        # A single prior year confounds seasonality with noise, so apply only half its log change.
        forecast *= np.sqrt((prior_year_levels + 1) / (prior_year_baseline + 1))
    return forecast
