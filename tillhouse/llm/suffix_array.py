"""Two-stage suffix sorting (Itoh and Tanaka, 1999) over the bytes held by a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    uint64_windows,
    concat_ranges,
    find_run_offsets,
)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `text`, sorted on at least the first `depth` bytes of each suffix.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They fill
    the tails of their first-byte buckets. Every other suffix sorts after its successor, so its
    position is induced in a single scan over the buckets.
    """
    sorted_suffixes = np.empty(len(text), np.int64)
    if not len(text):
        return sorted_suffixes
    run_offsets = find_run_offsets(text)
    is_s_type_run = np.append(text[run_offsets[:-2]] < text[run_offsets[1:-1]], False)
    s_type_suffixes = _sort_directly(
        text, np.flatnonzero(np.repeat(is_s_type_run, np.diff(run_offsets))), depth
    )

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    tail_sizes = np.bincount(text[s_type_suffixes], minlength=256)
    sorted_suffixes[concat_ranges(bucket_offsets[1:] - tail_sizes, tail_sizes)] = (
        s_type_suffixes
    )
    _induce_sort(
        text, sorted_suffixes, bucket_offsets, concat_ranges(0, np.diff(run_offsets))
    )
    return sorted_suffixes


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, up to `depth`; 0 for the first."""
    prefixes = _prefixes(text, depth)[suffixes]
    mismatches = prefixes[1:] != prefixes[:-1]
    match_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    min_suffix_lengths = len(text) - np.maximum(suffixes[1:], suffixes[:-1])
    return np.append(0, np.minimum(match_lengths, min_suffix_lengths))[: len(suffixes)]


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate((text, np.zeros(depth, np.uint8))), depth)


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    # Presort on the first eight bytes as integers to speed up the string sort.
    suffixes = suffixes[np.argsort(uint64_windows(text)[suffixes].byteswap())]
    sort_keys = _prefixes(text, depth)[suffixes].view(f"S{depth}").ravel()
    return suffixes[np.argsort(sort_keys, kind="stable")]


def _induce_sort(
    text: np.ndarray,
    sorted_suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
    index_in_run: np.ndarray,
) -> None:
    """Fill the bucket heads in place. `index_in_run` is each byte's index in its run of equal bytes."""
    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(text[suffixes], minlength=256)
        sorted_suffixes[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    append_to_buckets(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Suffixes in a run of equal bytes share a bucket and are induced backwards from the run's end.
        run_ends = sorted_suffixes[bucket_offsets[byte] : bucket_heads[byte]]
        distances = concat_ranges(1, index_in_run[run_ends])
        append_to_buckets(
            (np.repeat(run_ends, index_in_run[run_ends]) - distances)[
                np.argsort(distances, kind="stable")
            ]
        )
        predecessors = (
            sorted_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        )
        append_to_buckets(
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        )
