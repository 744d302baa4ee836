"""Tests for nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.queries import nearest_neighbours, read_table


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


def brute_force(rows, query_modulus):
    ids = np.array([n for n, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    for query_idx in np.flatnonzero(ids % query_modulus == 0):
        distances = np.sqrt(((matrix - matrix[query_idx]) ** 2).sum(axis=1))
        neighbours = [n for n in np.lexsort((ids, distances)) if n != query_idx][:10]
        yield from (
            (ids[query_idx], rank, ids[n], distances[n])
            for rank, n in enumerate(neighbours, 1)
        )


def test_nearest_neighbours_has_high_recall_and_exact_distances(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    actual = collect_sorted_rows(nearest_neighbours(spark, data_dir))
    expected = list(brute_force(rows, 100))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(query_id, *rest) for query_id, _, *rest in actual} & {
        (query_id, *rest) for query_id, _, *rest in expected
    }
    assert len(hits) >= 0.9 * len(expected)


def test_search_handles_clustered_and_heavily_duplicated_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(0, 1, (3000, 100)) + 3 * rng.normal(0, 1, (20, 100)).repeat(
        150, 0
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = VectorIndex.build(vectors_df, sample_values=100_000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index.sizes.sum() == 3000 and index.quantizer.probes < len(index.sizes) / 2
    assert index.parts.count() > np.count_nonzero(index.sizes)

    exact_df = index.search(queries_df, probes=len(index.sizes), confidence=math.inf)
    assert collect_sorted_rows(exact_df) == list(brute_force(rows, 50))
    assert index.measure_recall(queries_df) >= 0.9


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0]), (3, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])]
    )
    assert collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df)
    ) == list(brute_force(valid_rows, 1))


@pytest.mark.parametrize("rows", [[], [(1, [1.0]), (1, [1.0])]])
def test_search_is_empty_without_other_vectors(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df).isEmpty()
