"""Helpers for training, saving and evaluating classifiers."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder

logger = logging.getLogger(__name__)


def fit_and_save_pipeline(
    stages: list, train_df: DataFrame, folder: str
) -> PipelineModel:
    """Fit a pipeline and overwrite `<folder>/model` with it. Load it with `PipelineModel.load`."""
    model = Pipeline(stages=stages).fit(train_df)
    model.write().overwrite().save(join_path(folder, "model"))
    return model


def positive_probability() -> Column:
    """Return the probability of class 1 from a binary classifier's output."""
    return vector_to_array("probability")[1]


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    eval_df = predictions.select(
        probability_col, predictions[label_col].cast("double").alias("label")
    )
    if eval_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        eval_df
    )


def report_quality(
    spark: SparkSession, folder: str, metric: str, value: float | None
) -> None:
    """Log a model's holdout metric and write it to `<folder>/quality`."""
    logger.info("%s of the model in %s: %s", metric, folder, value)
    metric_df = create_literal_df(
        spark, [{"metric": metric, "value": value}], "metric string, value double"
    )
    replace_folder(metric_df, join_path(folder, "quality"))
