"""Tests that models beat simple baselines on held-out data without data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from tests.helpers import (
    assert_results_equal,
    parse_utc,
    run_reference_query,
    make_df,
    collect_sorted_rows,
    collect_stage_metrics,
    write_raw_tables,
)
from tillhouse.functions.times import start_of_day, time_to_nanos
from tillhouse.jobs import JOBS
from tillhouse.models import buyers, delivery, demand, jobs, recommendations, sentiment
from tillhouse.models.jobs import CUTOFF
from tillhouse.shop import Shop

MODEL_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]


def area_under_roc(scores_and_labels) -> float:
    positives, negatives = (
        np.array([p for p, y in scores_and_labels if bool(y) is label])
        for label in (True, False)
    )
    return float(
        np.mean(
            [(p > negatives).mean() + (p == negatives).mean() / 2 for p in positives]
        )
    )


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, shops, name):
    assert JOBS[name](spark, shops["empty"]).isEmpty()


def test_sentiment_model_beats_majority_class_and_is_saved(spark, shops, tmp_path):
    result_df = jobs.review_sentiment_model(spark, shops["sample"], str(tmp_path))
    test_rows = collect_sorted_rows(
        result_df.filter("split = 'test'"), "label", "predicted"
    )
    accuracy = np.mean([label == predicted for label, predicted in test_rows])
    assert (
        accuracy
        >= max(Counter(label for label, _ in test_rows).values()) / len(test_rows) + 0.1
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quality"))) == [
        ("accuracy", pytest.approx(accuracy))
    ]

    # Synthetic review texts.
    reviews_df = make_df(
        spark,
        [("Excellent, wonderful!",), ("Flimsy and faulty.",)],
        "review_text string",
    )
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    predicted = collect_sorted_rows(
        saved_model.transform(reviews_df).select("review_text", "prediction")
    )
    assert [class_index for _, class_index in predicted] == [0, 2]


def test_sentiment_model_ignores_ratings_and_test_labels(spark, shops, tmp_path):
    reviews_df = Shop(spark, shops["awkward"]).raw("reviews")
    is_test = col("review_date") >= time_to_nanos(start_of_day(CUTOFF))
    altered_df = reviews_df.withColumns(
        {
            "rating": lit(1),
            "sentiment": when(is_test, "Neutral").otherwise(col("sentiment")),
        }
    )
    original_predictions, altered_predictions = (
        collect_sorted_rows(
            sentiment.predict_sentiment(df, CUTOFF, str(tmp_path)),
            "review_id",
            "predicted",
        )
        for df in (reviews_df, altered_df)
    )
    assert original_predictions == altered_predictions
    assert (
        len(original_predictions) == reviews_df.dropna(subset=["review_text"]).count()
    )
    assert all(predicted for _, predicted in original_predictions)


def test_delay_model_meets_auc_threshold(spark, shops, tmp_path):
    result_df = jobs.delivery_delay_model(spark, shops["sample"], str(tmp_path))
    columns = ("shipment_id", "is_delayed_delivery")
    assert collect_sorted_rows(result_df, *columns) == collect_sorted_rows(
        run_reference_query("completed_deliveries", shops["sample"]), *columns
    )
    auc = area_under_roc(
        collect_sorted_rows(
            result_df.filter("split = 'test'"), "delay_probability", columns[1]
        )
    )
    assert auc >= 0.75
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quality")), "value"
    ) == [(pytest.approx(auc),)]


def test_delay_model_ignores_test_labels(spark, shops, tmp_path):
    shipments_df = Shop(spark, shops["awkward"]).cleaned("shipments")
    is_delayed = col("is_delayed_delivery")
    flipped_label = when(
        col("shipment_date") >= start_of_day(CUTOFF), 1 - is_delayed
    ).otherwise(is_delayed)
    original_df, flipped_df = (
        delivery.predict_delays(df, CUTOFF, str(tmp_path)).drop("is_delayed_delivery")
        for df in (
            shipments_df,
            shipments_df.withColumn("is_delayed_delivery", flipped_label),
        )
    )
    assert_results_equal(original_df, flipped_df)
    assert all(
        0 < p < 1 for (p,) in collect_sorted_rows(original_df, "delay_probability")
    )


def test_repurchase_model_meets_auc_threshold_without_leakage(spark, shops, tmp_path):
    cutoff = parse_utc(CUTOFF.isoformat())
    orders = collect_sorted_rows(
        run_reference_query("unique_orders", shops["sample"]),
        "customer_id",
        "order_date",
    )
    past_order_counts = Counter(customer for customer, time in orders if time < cutoff)
    repeat_buyers = {
        customer
        for customer, time in orders
        if cutoff <= time < cutoff + timedelta(180)
    }

    result_df = jobs.repurchase_model(spark, shops["sample"], str(tmp_path))
    assert [row[:3] for row in collect_sorted_rows(result_df)] == [
        (c, n, c in repeat_buyers) for c, n in past_order_counts.items()
    ]
    assert (
        area_under_roc(
            collect_sorted_rows(result_df, "repurchase_probability", "ordered_again")
        )
        >= 0.7
    )

    history_df = (
        Shop(spark, shops["sample"])
        .orders()
        .filter(col("order_date") < start_of_day(CUTOFF))
    )
    history_only_result_df = buyers.predict_repurchase(
        history_df, CUTOFF, str(tmp_path)
    )
    columns = ("customer_id", "repurchase_probability")
    assert dict(collect_sorted_rows(history_only_result_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(result_df, *columns)), abs=1e-9
    )


def test_clusters_are_compact_and_non_empty(spark, shops, tmp_path):
    result_df = jobs.customer_clusters(spark, shops["sample"], str(tmp_path))
    assert_results_equal(
        result_df.drop("cluster"),
        run_reference_query("buying_summary", shops["sample"]),
    )
    rows = np.array(collect_sorted_rows(result_df))
    log_features = np.log1p(rows[:, 1:4].clip(0))
    clusters = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.4 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert_results_equal(
        saved_model.transform(result_df.drop("cluster")).select(*result_df.columns),
        result_df,
    )


def test_identical_customers_share_a_cluster(spark, tmp_path):
    orders = [(i, i, "2024-01-01", "Pending") for i in range(3)]
    result_df = jobs.customer_clusters(spark, write_raw_tables(tmp_path, orders=orders))
    assert collect_sorted_rows(result_df, "cluster") == [(0,)] * 3


def past_and_later_purchases(spark, data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, time in collect_sorted_rows(
        Shop(spark, data_dir).purchases()
    ):
        (history if time.date() < CUTOFF else holdout)[customer].add(product)
    return history, holdout


def test_recommendations_beat_popularity_baseline(spark, shops):
    history, holdout = past_and_later_purchases(spark, shops["sample"])
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular_products if p not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    recommended = collect_sorted_rows(
        jobs.product_recommendations(spark, shops["sample"]),
        "customer_id",
        "product_id",
    )
    assert Counter(customer for customer, _ in set(recommended)) == dict.fromkeys(
        history, 10
    )
    assert not any(product in history[customer] for customer, product in recommended)
    assert (
        sum(product in holdout[customer] for customer, product in recommended)
        > 1.3 * baseline_hits
    )


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(8)
    history = {
        c: set(rng.sample(range(c % 3 * 8, c % 3 * 8 + 10), rng.randint(1, 6)))
        for c in range(60)
    }
    history |= {100: set(range(90)), 101: set(range(87))}
    rows = [
        (c, product, parse_utc("2024-01-01"))
        for c, purchased in history.items()
        for product in purchased
    ]
    rows += [(c, 999, parse_utc("2024-07-01")) for c in (0, 1, 2, 500)]
    purchases_df = make_df(
        spark, rows, "customer_id bigint, product_id bigint, order_date timestamp"
    )
    buyers_by_product = {
        p: {c for c, purchased in history.items() if p in purchased} for p in range(90)
    }
    pair_counts = Counter(
        frozenset((product, other_product))
        for sequence in map(sorted, history.values())
        for position, product in enumerate(sequence, start=1)
        for other_product in sequence[
            position : position + recommendations.PURCHASE_LINK_WINDOW
        ]
    )

    def compute_score(purchased: set, product: int) -> float:
        base_rate = len(buyers_by_product[product]) / len(history)
        overlaps = [
            (pair_counts[frozenset((source, product))], len(buyers_by_product[source]))
            for source in purchased
        ]
        uplifts = [
            (shared - total * base_rate - math.sqrt(shared))
            / (total + recommendations.BUYER_PSEUDOCOUNT)
            for shared, total in overlaps
            if shared >= recommendations.MIN_SHARED_BUYERS
        ]
        return base_rate + math.fsum(
            round(u, 7) for u in uplifts if u >= recommendations.MIN_UPLIFT
        )

    expected = []
    for customer, purchased in history.items():
        candidates = buyers_by_product.keys() - purchased
        top_k = sorted(
            (-compute_score(purchased, product), product) for product in candidates
        )[:10]
        expected += [
            (customer, n, p, pytest.approx(-s))
            for n, (s, p) in enumerate(top_k, start=1)
        ]
    assert (
        collect_sorted_rows(recommendations.recommend(purchases_df, CUTOFF)) == expected
    )


def test_recommend_avoids_pair_explosion_for_large_overlapping_accounts(spark):
    product = col("id") % 50_000
    large_accounts_df = spark.range(150_000).select(floor(col("id") / 50_000), product)
    small_account_product = when(col("id") == 9, 49_990).otherwise(-col("id"))
    purchases_df = large_accounts_df.union(
        spark.range(9, 100).select("id", small_account_product)
    )
    dated_df = purchases_df.select("*", start_of_day(date(2024, 1, 1)))
    result_df = recommendations.recommend(
        dated_df.toDF("customer_id", "product_id", "order_date"), CUTOFF
    )
    neighbours = [*range(49_982, 49_990), 49_991, 49_992]
    assert collect_sorted_rows(result_df.filter("customer_id = 9"), "product_id") == [
        (n,) for n in neighbours
    ]


def test_recommend_scales_task_count_to_bound_rows_per_task(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    customer = floor(col("id") / 5)
    product = customer % 10 * 20 + pmod(xxhash64("id"), lit(20))
    purchases_df = spark.range(10_000).select(
        customer, product, start_of_day(date(2024, 1, 1))
    )
    purchases_df = purchases_df.toDF("customer_id", "product_id", "order_date")
    recommended = []
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 10_000, raising=False)
    stages = collect_stage_metrics(
        spark,
        lambda: recommended.extend(
            collect_sorted_rows(recommendations.recommend(purchases_df, CUTOFF))
        ),
    )
    assert len(recommended) == 20_000
    assert (
        max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages)
        <= 10_000
    )
    scoring_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert scoring_stage.shuffleReadRecords() / scoring_stage.numTasks() <= 10_000

    monkeypatch.setattr(recommendations, "PURCHASES_PER_SLICE", 3)
    assert (
        collect_sorted_rows(recommendations.recommend(purchases_df, CUTOFF))
        == recommended
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    start = date(2024, 12, 4)
    categories = dict(
        collect_sorted_rows(run_reference_query("product_categories", data_dir))
    )
    units_sold = Counter()
    order_items = run_reference_query("order_items_enriched", data_dir)
    for date_key, time, product, quantity in collect_sorted_rows(
        order_items, "date_key", "order_date", "product_id", "quantity"
    ):
        if date_key and quantity and quantity > 0:
            units_sold[categories.get(product), time.date()] += quantity

    rows = collect_sorted_rows(jobs.demand_forecast(spark, data_dir))
    assert len(rows) == 28 * len(
        {category for category, day in units_sold if day < start}
    )
    actual, forecast = (np.array([row[column] for row in rows]) for column in (2, 3))
    naive = np.array(
        [
            units_sold[c, start + timedelta((day - start).days % 7 - 7)]
            for c, day, *_ in rows
        ]
    )
    assert list(actual) == [units_sold[row[:2]] for row in rows]
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)

    shop = Shop(spark, data_dir)
    history_df = shop.keyed("order_items").filter(
        col("order_date") < start_of_day(start)
    )
    history_only_forecast = collect_sorted_rows(
        demand.forecast_demand(history_df, shop.categories(), start)
    )
    assert [row[3] for row in history_only_forecast] == pytest.approx(forecast)


def test_forecast_captures_weekly_seasonality_and_handles_short_histories():
    seasonal_history = {
        days_ago: 300 if days_ago % 7 == 0 else 100 for days_ago in range(1, 701)
    }
    assert demand.forecast_total_units(seasonal_history, 8) == pytest.approx(
        [300, *[100] * 6, 300], rel=0.02
    )
    for history in ({1: 5}, {400: 1}, {2_000: 1}):
        forecast = demand.forecast_total_units(history, 400)
        assert np.isfinite(forecast).all() and (forecast >= 0).all()


def test_known_campaign_effects_are_recovered(spark, tmp_path):
    """Baseline revenue triples from day 20. Campaigns 1 and 2 overlap and jointly add 8.00/day."""
    days = [str(datetime(2024, 1, 1) + timedelta(offset)) for offset in range(40)]
    order_items = [
        (offset, product, day, 1, (30.0 if offset >= 20 else 10.0) * product, None)
        for offset, day in enumerate(days)
        for product in (1, 2, 3, 4)
    ]
    order_items += [
        (100 + offset, 1, days[offset], 1, 8.0, None) for offset in range(20, 30)
    ]
    order_items += [(999, 2, days[25], 1, 5_000.0, None)]
    campaigns = {1: (1, 20, 29), 2: (1, 20, 29), 3: (2, 20, 29), 4: (3, 0, 39)}
    data_dir = write_raw_tables(
        tmp_path,
        order_items=order_items,
        orders=[(999, 7, days[25], "Cancelled")],
        products=[(product, "", "Toys", "", 1.0, 1.0, "") for product in (1, 2, 3, 4)],
        campaigns=[
            (key, product, days[start], days[end], 5)
            for key, (product, start, end) in campaigns.items()
        ],
        ad_clicks=[(click, 7, 1, 0, "Search") for click in range(2)],
    )
    effects = dict(
        collect_sorted_rows(
            jobs.campaign_causal_effect(spark, data_dir), "campaign_id", "extra_revenue"
        )
    )
    assert effects == pytest.approx({1: 60.0, 2: 20.0, 3: 0.0, 4: None}, abs=1e-6)
