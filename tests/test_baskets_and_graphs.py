"""Tests for market basket and graph algorithms against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import (
    assert_results_equal,
    run_reference_query,
    make_df,
    collect_sorted_rows,
)
from tillhouse.operators import baskets, graph
from tillhouse.operators.graph import connected_components
from tillhouse.reports.marketing.jobs import markov_attribution
from tillhouse.reports.marketing.journeys import compute_removal_effects
from tillhouse.reports.sales.jobs import product_graph_rank
from tillhouse.storage.scratch import TempWorkspace


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    """Return small baskets plus several overlapping ones above the tests' bulk_size of 5."""
    rng = random.Random(6)
    items = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, *range(100, 400, 13)]
    return [
        sorted(rng.sample(items, size))
        for size in [1, 2, 3, 4] * 12 + [7, 9, 9, 14, 20, 26]
    ]


@pytest.fixture
def members(spark, contents):
    rows = [(basket, item) for basket, items in enumerate(contents) for item in items]
    return make_df(spark, rows, "basket bigint, item bigint")


def count_frequent_itemsets(contents, size: int, min_count: int) -> dict[tuple, int]:
    counts = Counter(
        itemset for items in contents for itemset in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("min_count", [1, 3, 5])
def test_frequent_pairs_are_exact_with_bulk_baskets(members, contents, min_count):
    pairs = baskets.find_frequent_pairs(members, min_count, bulk_size=5)
    assert {
        (a, b): n for a, b, n in collect_sorted_rows(pairs)
    } == count_frequent_itemsets(contents, 2, min_count)


def test_frequent_itemsets_are_exact(members, contents):
    actual = collect_sorted_rows(
        baskets.find_frequent_itemsets(members, min_count=4, max_size=4, bulk_size=5)
    )
    expected = {
        items: n
        for size in (2, 3, 4)
        for items, n in count_frequent_itemsets(contents, size, 4).items()
    }
    assert max(map(len, expected)) == 4
    assert [(tuple(items), n) for items, n in actual] == sorted(expected.items())


def test_cooccurring_item_counts_are_exact(members, contents):
    counts = baskets.count_cooccurring_items(
        baskets.filter_multi_item_baskets(members), bulk_size=5
    )
    assert dict(collect_sorted_rows(counts)) == Counter(
        item for pair in count_frequent_itemsets(contents, 2, 1) for item in pair
    )


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating the large basket's 20 billion pairs would take hours."""
    large_basket = spark.range(200_000).select(
        lit(0).cast("long").alias("basket"), col("id").alias("item")
    )
    small_baskets = make_df(
        spark, [(1, 7), (1, 8), (2, 7), (2, 8), (2, -1)], "basket bigint, item bigint"
    )
    members = large_basket.union(small_baskets)
    assert collect_sorted_rows(baskets.find_frequent_pairs(members, 3)) == [(7, 8, 3)]
    cooccurrences = baskets.count_cooccurring_items(
        baskets.filter_multi_item_baskets(members)
    )
    counts = cooccurrences.groupBy("partner_count").count()
    assert collect_sorted_rows(counts) == [(2, 1), (199_999, 199_998), (200_000, 2)]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = list(range(100, 220))
    random.Random(7).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, spoke) for spoke in range(10, 60)],
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    actual = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
    )
    assert actual == {
        2: 1,
        **dict.fromkeys(range(11, 60), 10),
        **dict.fromkeys(range(101, 220), 100),
    }


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
def test_product_ranks_match_exact_page_rank(spark, shops, shop):
    orders = defaultdict(list)
    for order, product in collect_sorted_rows(
        run_reference_query("basket_members", shops[shop])
    ):
        orders[order].append(product)
    edges = Counter(
        pair for products in orders.values() for pair in permutations(products, 2)
    )
    index = {product: i for i, product in enumerate(sorted({a for a, _ in edges}))}
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in edges.items():
        weights[index[a], index[b]] = count
    system = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), 0.15) / max(len(index), 1))

    ranked = collect_sorted_rows(product_graph_rank(spark, shops[shop]))
    assert [row[:2] for row in ranked] == list(zip(index, (weights > 0).sum(axis=0)))
    assert [row[2] for row in ranked] == pytest.approx(scores, rel=5e-4)
    assert sum(row[2] for row in ranked) == pytest.approx(scores.sum(), abs=1e-9)


def test_rank_step_does_not_shuffle_bucketed_members(
    spark, settings, members, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    multi_item_baskets = baskets.filter_multi_item_baskets(members)
    unsalted = graph.basket_page_rank(multi_item_baskets, tolerance=1e9).toArrow()
    monkeypatch.setattr(graph, "ROWS_PER_SALT", 3)
    assert_results_equal(
        graph.basket_page_rank(multi_item_baskets, tolerance=1e9), unsalted
    )

    with TempWorkspace() as workspace:
        state = workspace.store(
            "items",
            multi_item_baskets.groupBy("item").agg(F.count("*").alias("baskets")),
        )
        bucketed = graph.BucketedMembers.store(multi_item_baskets, state, workspace)
        step = bucketed.rank_step(
            state.withColumns({"score": lit(1), "weight": lit(1)}), 0.85
        )
        plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == plan.count("SortMergeJoin") == 2
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*salt", plan)) == 2


def reference_conversion_probabilities(clicks, order_times) -> dict[str, tuple]:
    """Build a Markov chain from all journeys and solve it iteratively per removed platform."""
    journeys = defaultdict(list)
    for customer, click_time, *_, platform in sorted(clicks):
        later_order_times = [
            ts for buyer, ts in order_times if buyer == customer and ts >= click_time
        ]
        journeys[customer, min(later_order_times, default=None)].append(platform)
    transitions = defaultdict(Counter)
    for (_, order_time), path in journeys.items():
        end_state = ("lost",) if order_time is None else ("won",)
        for source, target in zip([("start",), *path], [*path, end_state]):
            transitions[source][target] += 1

    def compute_conversion_prob(removed_platform) -> float:
        probs = Counter({("won",): 1.0})
        for _ in range(2_000):
            for source, targets in transitions.items():
                if source != removed_platform:
                    probs[source] = (
                        sum(n * probs[t] for t, n in targets.items()) / targets.total()
                    )
        return probs[("start",)]

    click_counts = Counter(click[-1] for click in clicks)
    return {
        name: (count, compute_conversion_prob(None), compute_conversion_prob(name))
        for name, count in click_counts.items()
    }


CLICK_COLUMNS = (
    "customer_id",
    "click_timestamp",
    "click_id",
    "campaign_id",
    "ad_platform",
)


def assert_conversion_probabilities(result, clicks, order_times) -> None:
    expected = reference_conversion_probabilities(clicks, order_times)
    actual = {
        platform: tuple(metrics) for platform, *metrics in collect_sorted_rows(result)
    }
    assert actual == {
        name: pytest.approx(metrics, rel=1e-4) for name, metrics in expected.items()
    }


def run_journey_attribution(spark, paths: dict[int, list[str]], buyers):
    """Return removal effects for one journey per customer, plus the input clicks and orders."""
    clicks = [
        (customer, step, 0, 0, name)
        for customer, path in paths.items()
        for step, name in enumerate(path)
    ]
    orders = [(customer, len(paths[customer]) - 1) for customer in buyers]
    column_types = ("bigint", "timestamp", "bigint", "bigint", "string")
    result = compute_removal_effects(
        make_df(
            spark, clicks, ", ".join(map(" ".join, zip(CLICK_COLUMNS, column_types)))
        ),
        make_df(spark, orders, "customer_id bigint, order_date timestamp"),
    )
    return result, clicks, orders


def test_removing_required_platform_gives_zero_conversion_probability(spark):
    paths = {1: "ab", 2: "a", 3: "abc", 4: "ac", 5: "d"}
    result, clicks, orders = run_journey_attribution(spark, paths, buyers=[1, 2, 3])
    assert_conversion_probabilities(result, clicks, orders)
    assert collect_sorted_rows(result, "chance_without")[0] == (0.0,)


def test_attribution_handles_journeys_with_thousands_of_clicks(spark):
    result, _, _ = run_journey_attribution(
        spark, {1: "a" * 5_000, 2: "bc" * 2_500}, buyers=[1, 2]
    )
    probs = collect_sorted_rows(result, "purchase_chance", "chance_without")
    assert probs == [pytest.approx((1, 0.5), rel=1e-9)] * 3


def test_removal_effects_match_direct_solve_for_hundreds_of_platforms(spark):
    rng, n_platforms = random.Random(7), 400
    paths = {
        customer: rng.choices(range(n_platforms), k=rng.randint(1, 9))
        for customer in range(1_500)
    }
    transition_counts = np.zeros((n_platforms + 1, n_platforms + 2))
    for customer, path in paths.items():
        np.add.at(
            transition_counts,
            ([n_platforms, *path], [*path, n_platforms + (customer % 3 > 0)]),
            1,
        )
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    def compute_conversion_prob(removed_platform: int) -> float:
        remaining = np.delete(np.arange(n_platforms), removed_platform)
        system = (
            np.eye(n_platforms - 1) - transition_probs[np.ix_(remaining, remaining)]
        )
        return transition_probs[n_platforms, remaining] @ np.linalg.solve(
            system, transition_probs[remaining, n_platforms]
        )

    named_paths = {
        customer: [f"{platform:03}" for platform in path]
        for customer, path in paths.items()
    }
    actual = collect_sorted_rows(
        run_journey_attribution(spark, named_paths, range(0, 1_500, 3))[0],
        "ad_platform",
        "chance_without",
    )
    assert len(actual) == n_platforms
    assert actual[::10] == [
        (f"{platform:03}", pytest.approx(compute_conversion_prob(platform), rel=1e-9))
        for platform in range(0, n_platforms, 10)
    ]
