"""Compute word shingle sets for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
    unpack_binary,
)

SHINGLE_WORDS = 5
_CHUNK_BYTES = 1 << 18


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    `shingle_size` words yields one shingle containing all of them; a text without words yields none.
    """
    hashes = [np.zeros(0, np.uint64)]
    set_sizes = [np.zeros(0, np.int64)]
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        shingles, offsets = _hash_shingles(
            *_words(*unpack_binary(texts[chunk])), shingle_size
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = find_run_offsets(segment_ids(offsets), shingles)[:-1]
        hashes.append(shingles[distinct_indices])
        set_sizes.append(np.diff(np.searchsorted(distinct_indices, offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(set_sizes))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return hash_slices(lowercased, starts, ends - starts), np.searchsorted(
        starts, offsets
    )


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)
    # Zero-pad each text so that one shorter than the shingle size still yields a full shingle.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[shift : shift + len(window_hashes)]
        )
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    return mix64(window_hashes[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(
        counts
    )
