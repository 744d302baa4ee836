"""Delivery delay prediction from features available at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, pmod, weekday, when

from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    start_of_day,
    time_bucket,
    utc_day,
)
from tillhouse.models import classification
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.reports.support.fulfilment import completed_deliveries
from tillhouse.storage.scratch import materialize


def predict_delays(
    shipments: DataFrame, test_start_date: date, model_dir: str
) -> DataFrame:
    """Return each completed delivery with its `split`, label and `delay_probability`.

    Trains a logistic regression on shipments sent before `test_start_date`, using the carrier and
    the weekday, month and six-hour bucket of dispatch. An unseen carrier is treated as average.
    """
    spark = shipments.sparkSession
    shipment_day = utc_day("shipment_date")
    features = {
        "carrier": normalize_label("carrier"),
        "weekday": weekday(shipment_day),
        "month": month(shipment_day),
        "quarter_of_day": pmod(
            time_bucket("shipment_date", SECONDS_PER_DAY // 4), lit(4)
        ),
    }
    split = when(
        col("shipment_date") < start_of_day(test_start_date), "train"
    ).otherwise("test")
    deliveries = materialize(
        completed_deliveries(shipments)
        .withColumns({**features, "split": split})
        .select("shipment_id", "split", "is_delayed_delivery", *features)
    )

    # Aggregate identical examples so training iterates over a few thousand weighted rows. One
    # featureless example per class keeps the fit defined if the training data has only one class.
    train_df = deliveries.filter(col("split") == "train")
    weighted_df = train_df.groupBy("is_delayed_delivery", *features).count()
    priors = create_literal_df(
        spark,
        ({"is_delayed_delivery": label, "count": 1} for label in (0, 1)),
        "is_delayed_delivery int, count bigint",
    )
    feature_cols = list(features)
    stages = [
        FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            outputCol="features",
            numFeatures=1 << 14,
        ),
        LogisticRegression(
            labelCol="is_delayed_delivery", weightCol="count", regParam=0.01, tol=1e-4
        ),
    ]
    model = classification.fit_and_save_pipeline(
        stages, union_by_name([weighted_df, priors]), model_dir
    )

    probability = classification.positive_probability().alias("delay_probability")
    predictions = model.transform(deliveries).select(
        "shipment_id", "split", "is_delayed_delivery", probability
    )
    test_df = predictions.filter(col("split") == "test")
    auc = classification.area_under_roc(
        test_df, "delay_probability", "is_delayed_delivery"
    )
    classification.report_quality(spark, model_dir, "area_under_roc", auc)
    return predictions
