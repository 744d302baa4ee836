"""Repurchase prediction and buyer segmentation. `orders` must have one row per order id."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, posexplode, when

from tillhouse.functions.money import sum_money
from tillhouse.functions.times import utc_day
from tillhouse.models import classification
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.plans.steps import run_concurrently
from tillhouse.reports.customers.value import buying_summary
from tillhouse.storage.files import join_path
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 180
KMEANS_NUM_STARTS = 3

_FEATURE_COLUMNS = (
    "past_orders",
    "recent_orders",
    "days_since_last",
    "days_since_first",
    "spend",
)


def predict_repurchase(
    orders: DataFrame, cutoff: date, model_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability that each buyer seen before `cutoff` orders again within the horizon.

    To avoid leaking data from the cutoff onward, a logistic regression is trained on a snapshot
    taken one horizon earlier, whose labels are known by the cutoff. The actual outcome
    `ordered_again` is returned for evaluation only.
    """
    spark = orders.sparkSession
    snapshots = materialize(
        _build_feature_snapshots(
            orders, [cutoff, cutoff - timedelta(horizon_days)], horizon_days
        )
    )
    training_data = snapshots.filter(col("snapshot") == 1).select(
        *_FEATURE_COLUMNS, col("ordered_again").cast("int").alias("label")
    )
    # Add one zero-feature row per class so the fit is defined when the history has only one class.
    dummy_rows = create_literal_df(spark, [{"label": 0}, {"label": 1}], "label int")
    stages = [
        *_build_log_feature_stages(_FEATURE_COLUMNS, "features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    model = classification.fit_and_save_pipeline(
        stages, union_by_name([training_data, dummy_rows]).fillna(0), model_dir
    )

    probability = classification.positive_probability().alias("repurchase_probability")
    predictions = model.transform(snapshots.filter(col("snapshot") == 0))
    return predictions.select(
        "customer_id", "past_orders", "ordered_again", probability
    )


def cluster_buyers(
    orders: DataFrame, as_of: date, model_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Add each buyer's `cluster` to `buying_summary`, using k-means on standardized log features.

    The lowest-cost model across several seeds is saved to `<model_dir>/model` with the scaling stages.
    """
    buyers = materialize(buying_summary(orders, as_of))
    if buyers.isEmpty():
        return buyers.withColumn("cluster", lit(0))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    stages = [
        *_build_log_feature_stages(("recency_days", "order_count", "spend"), "logs"),
        scaler,
    ]
    scaling_model = Pipeline(stages=stages).fit(buyers)
    scaled_features = scaling_model.transform(buyers)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        )
        return kmeans.fit(scaled_features)

    candidate_models = run_concurrently(
        orders.sparkSession, fit_kmeans, range(KMEANS_NUM_STARTS)
    ).values()
    best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)
    PipelineModel([*scaling_model.stages, best_model]).write().overwrite().save(
        join_path(model_dir, "model")
    )
    return best_model.transform(scaled_features).select(*buyers.columns, "cluster")


def _build_feature_snapshots(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build each buyer's point-in-time features and repurchase label per cutoff, indexed by `snapshot`."""
    cutoff_dates = lit([cutoff.isoformat() for cutoff in cutoffs]).cast("array<date>")
    order_age_days = datediff("cutoff", utc_day("order_date"))
    is_before_cutoff = order_age_days > 0
    return (
        orders.select("*", posexplode(cutoff_dates).alias("snapshot", "cutoff"))
        .groupBy("snapshot", "customer_id")
        .agg(
            count_if(is_before_cutoff).alias("past_orders"),
            count_if(order_age_days.between(1, horizon_days)).alias("recent_orders"),
            F.min(when(is_before_cutoff, order_age_days)).alias("days_since_last"),
            F.max(order_age_days).alias("days_since_first"),
            sum_money(when(is_before_cutoff, col("net_amount"))).alias("spend"),
            F.max(order_age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter(col("past_orders") > 0)
    )


def _build_log_feature_stages(input_cols: tuple[str, ...], output_col: str) -> list:
    """Build stages that clip negative values to 0, apply log1p and assemble a feature vector."""
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in input_cols
    )
    return [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in input_cols], outputCol=output_col
        ),
    ]
