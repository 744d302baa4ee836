"""A task-local R-tree over the count vectors of sets (Zhang et al., 2017).

Each set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two
sets is at most the sum of the element-wise minima of their counts. Likewise, a set's overlap with
any set in a bounding box is at most the sum of its minima with the box's upper corner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tillhouse.llm.arrays import segment_ids

GROUP_BITS = 7
FANOUT = 8
_PAIRS_PER_CHUNK = 1 << 10
# The coordinates of a point: cell id, set size, shared token count, and the counts per group.
_CELL = 0
_SIZE = 1
_SHARED = 2
_COUNTS = slice(3, None)

Pairs = tuple[np.ndarray, np.ndarray]


class CountTree:
    """An R-tree index over sets of 64-bit hashes, given as flat `tokens` and their `offsets`.

    Sets can only match within the same cell, a small integer blocking key. `shared` is an upper
    bound, per set, on the number of tokens it has in common with any other set.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        cells: np.ndarray,
        shared: np.ndarray,
    ) -> None:
        group_ids = (tokens >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
        num_bins = len(cells) << GROUP_BITS
        counts = np.bincount(
            segment_ids(offsets) << GROUP_BITS | group_ids, minlength=num_bins
        )
        columns = (cells, np.diff(offsets), shared, counts.reshape(len(cells), -1))
        self._points = np.column_stack(columns).astype(np.int32)

    def candidates(
        self,
        probes: np.ndarray,
        indexed: np.ndarray,
        threshold_percent: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[Pairs]:
        """Yield (probe, indexed set) pairs whose Jaccard similarity may reach `threshold_percent`.

        Pairs are generated lazily in chunks and `pair_filter` is evaluated for each chunk, so the
        caller can skip pairs that earlier results have made redundant.
        """
        entries = self._packing_order(indexed)
        levels = [(self._points[entries], self._points[entries])]
        while len(levels[-1][0]) > FANOUT:
            low, high = levels[-1]
            node_starts = np.arange(0, len(low), FANOUT)
            levels.append(
                (
                    np.minimum.reduceat(low, node_starts),
                    np.maximum.reduceat(high, node_starts),
                )
            )

        def descend(
            level: int, active_probes: np.ndarray, parents: np.ndarray
        ) -> Iterator[Pairs]:
            low, high = levels[level]
            for start in range(0, len(active_probes), _PAIRS_PER_CHUNK):
                chunk = slice(start, start + _PAIRS_PER_CHUNK)
                probe = np.repeat(active_probes[chunk], FANOUT)
                node = (parents[chunk, None] * FANOUT + np.arange(FANOUT)).ravel()
                probe, node = _filter_pairs(node < len(low), probe, node)
                if level == 0:
                    probe, node = _filter_pairs(
                        pair_filter(probe, entries[node]), probe, node
                    )
                is_candidate = _may_meet_threshold(
                    self._points[probe],
                    low[node, :_SHARED],
                    high[node],
                    threshold_percent,
                )
                probe, node = _filter_pairs(is_candidate, probe, node)
                yield from (
                    descend(level - 1, probe, node)
                    if level
                    else [(probe, entries[node])]
                )

        return descend(len(levels) - 1, probes, np.zeros_like(probes))

    def _packing_order(self, entries: np.ndarray) -> np.ndarray:
        """Order entries for top-down bulk loading, sorting each node by cell, then widest dimension."""
        span = FANOUT
        while span < len(entries):
            span *= FANOUT
        positions = np.arange(len(entries))
        while span > FANOUT:
            points = self._points[entries]
            node_starts = positions[::span]
            widths = np.maximum.reduceat(points, node_starts) - np.minimum.reduceat(
                points, node_starts
            )
            split_dims = widths[:, _SIZE:].argmax(axis=1)[positions // span] + _SIZE
            order = np.lexsort(
                (points[positions, split_dims], points[:, _CELL], positions // span)
            )
            entries, span = entries[order], span // FANOUT
        return entries


def _filter_pairs(mask: np.ndarray, probe: np.ndarray, node: np.ndarray) -> Pairs:
    return probe[mask], node[mask]


def _may_meet_threshold(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, threshold_percent: int
) -> np.ndarray:
    minima = np.minimum(points, high)
    overlap = np.minimum(minima[:, _COUNTS].sum(axis=1), minima[:, _SHARED])
    union = points[:, _SIZE] + np.maximum(low[:, _SIZE] - overlap, 0)
    in_cell = (low[:, _CELL] <= points[:, _CELL]) & (points[:, _CELL] <= high[:, _CELL])
    return in_cell & (100 * overlap >= threshold_percent * union)
