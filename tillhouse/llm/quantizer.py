"""Coarse quantizer for the vector index: centroids fitted on a bounded sample, plus a rotation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 8
_TRIAL_QUERIES = 512
_CHUNK_VALUES = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """Inverted list `centroids`, a random `rotation` matrix and the default number of `probes`."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, n_neighbours: int, recall: float
    ) -> Quantizer:
        """Run k-means on a shuffled sample and tune the number of probes to reach `recall` on it."""
        centroids = sample[:n_lists].copy()
        for _ in range(_ITERATIONS):
            assignments = find_nearest_indices(sample, centroids, 1)[:, 0]
            sizes = np.bincount(assignments, minlength=n_lists)
            totals = np.column_stack(
                [np.bincount(assignments, column, n_lists) for column in sample.T]
            )
            centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
        centroids = np.unique(centroids, axis=0)

        trial_queries = sample[-_TRIAL_QUERIES:]
        assignments = find_nearest_indices(sample, centroids, 1)[:, 0]
        neighbour_lists = assignments[
            find_nearest_indices(trial_queries, sample, n_neighbours + 1)
        ]
        ranks = find_nearest_indices(trial_queries, centroids, len(centroids)).argsort(
            axis=1
        )
        probes = (
            np.quantile(
                np.take_along_axis(ranks, neighbour_lists, axis=1),
                recall,
                method="higher",
            )
            + 1
        )

        gaussian_matrix = np.random.default_rng(0).standard_normal(
            (sample.shape[1],) * 2
        )
        return cls(centroids, np.linalg.qr(gaussian_matrix)[0], int(probes))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def find_nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest candidates, nearest first."""
    k = min(k, len(candidates))
    chunk_size = max(1, _CHUNK_VALUES // len(candidates))
    results = [np.zeros((0, k), np.int64)]
    for start in range(0, len(vectors), chunk_size):
        distances = squared_distances(vectors[start : start + chunk_size], candidates)
        if k == 1:
            results.append(distances.argmin(axis=1)[:, None])
            continue
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)
