"""Suffix-array deduplication: cut out every passage that an earlier document holds as well.

A *window* is the `min_bytes` bytes from some position of a document. Its *anchor* is the smallest
hash among its shorter substrings, so equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share theirs. A run of windows with one anchor is a *segment*.

1. A census of the anchors rules out the segments that can't occur a second time.
2. Each block sends its other segments, without copies, to the shards of their anchors.
3. A shard builds the suffix array of its segments. Neighbours in it with a common prefix of
   `min_bytes` are the same window, which tells the first document that holds each window.
4. The blocks cut out the windows whose first holder is an earlier document.

Hashes only decide where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    uint64_windows,
    hash_slices,
    mix64,
    segment_ids,
    pack_binary,
    iter_chunk_ranges,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    unpack_binary,
)
from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    find_shard_offsets,
    build_shard_messages,
    shard_keys,
    lookup_hash_counts,
)
from tillhouse.llm.suffix_array import compute_lcp_array, suffix_array
from tillhouse.operators.frames import union_by_name

MIN_BYTES = 50
_MAX_WINDOWS = 64
_CHUNK_BYTES = 1 << 16
_SORT_BYTES = 1 << 18
_CODEC = "zstd"
_INT64_MAX = np.iinfo(np.int64).max
_REQUEST_SCHEMA = (
    "block long, shard long, keys binary, holders binary, windows binary, data binary"
)
_RESPONSE_SCHEMA = "block long, shard long, runs binary, windows binary, holders binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove each byte covered by `min_bytes` bytes that a document with a smaller id also holds.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the longest removed `spans` as byte
    offsets with exclusive ends, and the `kept` bytes, which may begin or end inside a character.
    Matches never cross documents and are judged on the input, not on what is left of it.

    A null text is empty, and a null id counts as the largest. Repeats within one document stay, as
    do those between rows with the same id. Other columns are ignored; no rows give no rows. A task
    holds one block of about `block_bytes` at a time, or one document if that is longer.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    blocks = DocumentBlocks(docs, block_bytes)
    search = _RepeatSearch(
        min_bytes, blocks.count, hot_count=block_bytes // (8 * min_bytes) + 1
    )
    census = blocks.census(search.anchors)
    questions = blocks.apply(
        census, lambda block, mail: search.ask(block, mail), _REQUEST_SCHEMA
    )
    answers = questions.groupBy("shard").applyInArrow(
        lambda asked: search.answer(asked), _RESPONSE_SCHEMA
    )
    replies = union_by_name([census, answers])
    return blocks.apply(
        replies, lambda block, mail: search.cut(block, mail), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _CandidateSegments:
    """The segments of a block that may be repeated.

    Attributes:
        starts: where each stands in the block's bytes, ascending.
        kinds: for each, its place among the distinct ones.
        distinct: the bytes of the distinct segments, in the order of their keys.
        keys: the shard keys of the distinct segments, ascending.
    """

    starts: np.ndarray
    kinds: np.ndarray
    distinct: pa.Array
    keys: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """The steps that tasks run. Anchors with more than `hot_count` segments are split."""

    width: int
    shards: int
    hot_count: int

    def anchors(self, block: pa.Table) -> np.ndarray:
        """The anchor of every segment of a block."""
        return self._all_segments(*unpack_binary(block["text"]))[2]

    def ask(self, block: pa.Table, census: pa.Table) -> pa.Table:
        """A block's distinct segments, each with its first holder in the block, by shard."""
        block, ids, data, bounds = _unpack_block(block)
        segments = self._shared_segments(data, bounds, census)
        holders = np.full(len(segments.keys), _INT64_MAX)
        np.minimum.at(
            holders, segments.kinds, ids[_positions_to_rows(segments.starts, bounds)]
        )
        content, cuts = unpack_binary(segments.distinct)
        windows = (np.diff(cuts) - self.width + 1).astype(np.uint8)
        questions = build_shard_messages(
            block, segments.keys, holders=holders, windows=windows
        )
        # The segments are most of what is shuffled, and the shuffle's own codec is a light one.
        parts = pairwise(cuts[find_shard_offsets(segments.keys)])
        data = [
            pa.compress(content[start:end], _CODEC, asbytes=True)
            for start, end in parts
        ]
        return questions.append_column("data", pa.array(data, pa.binary()))

    def answer(self, questions: pa.Table) -> pa.Table:
        """For each segment, in the order asked, its runs of windows that share a first holder."""
        keys, askers = unpack_binary(questions["keys"], np.uint32)
        lengths = (
            unpack_binary(questions["windows"])[0].astype(np.int64) + self.width - 1
        )
        content = pa.decompress(
            unpack_binary(questions["data"])[0], lengths.sum(), _CODEC
        )
        asked = pack_binary(
            np.frombuffer(content, np.uint8), lengths_to_offsets(lengths)
        )
        kinds, distinct, keys = _sort_segments_by_key(asked.dictionary_encode(), keys)
        holders = np.full(len(keys), _INT64_MAX)
        np.minimum.at(holders, kinds, unpack_binary(questions["holders"], np.int64)[0])

        # Equal windows have equal keys, so a few keys at a time make a suffix array of their own.
        groups = find_run_offsets(keys)
        parts = [
            self._first_holders(
                distinct[groups[a] : groups[b]], holders[groups[a] : groups[b]]
            )
            for a, b in iter_chunk_ranges(
                unpack_binary(distinct)[1][groups], _SORT_BYTES
            )
        ]
        runs, windows, firsts = map(np.concatenate, zip(*parts))
        picked = concat_ranges(lengths_to_offsets(runs)[kinds], runs[kinds])
        replies = lengths_to_offsets(runs[kinds])[askers]
        return pa.table(
            {
                "block": questions["block"],
                "shard": questions["shard"],
                "runs": pack_binary(runs[kinds].astype(np.uint8), askers),
                "windows": pack_binary(windows[picked].astype(np.uint8), replies),
                "holders": pack_binary(firsts[picked], replies),
            }
        )

    def cut(self, block: pa.Table, mail: pa.Table) -> pa.Table:
        """A block's documents without the windows that the answers find in earlier documents."""
        block, ids, data, bounds = _unpack_block(block)
        segments = self._shared_segments(
            data, bounds, mail.filter(mail["runs"].is_null())
        )
        answers = mail.filter(mail["runs"].is_valid()).sort_by("shard")
        run_cuts = lengths_to_offsets(unpack_binary(answers["runs"])[0])
        window_cuts = lengths_to_offsets(unpack_binary(answers["windows"])[0])

        first_run = run_cuts[segments.kinds]
        runs = np.diff(run_cuts)[segments.kinds]
        picked = concat_ranges(first_run, runs)
        origins = np.repeat(segments.starts - window_cuts[first_run], runs)
        rows = np.repeat(_positions_to_rows(segments.starts, bounds), runs)
        seen = unpack_binary(answers["holders"], np.int64)[0][picked] < ids[rows]
        starts = (origins + window_cuts[picked])[seen]
        ends = (origins + window_cuts[picked + 1])[seen] + self.width - 1
        return _remove_spans(
            block["doc_id"], data, bounds, *_merged(rows[seen], starts, ends)
        )

    def _all_segments(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The start, the number of windows and the anchor of every segment."""
        changes, minima = _find_minimizer_runs(data, self.width)
        limits = np.maximum(bounds[:-1], bounds[1:] - self.width + 1)
        cuts = np.sort(np.concatenate((changes, bounds, limits)))
        starts = cuts[:-1][np.diff(cuts) > 0]
        windows = np.diff(cuts)[np.diff(cuts) > 0]
        inside = starts < limits[_positions_to_rows(starts, bounds)]
        starts, windows, _ = _split_runs(starts[inside], windows[inside], _MAX_WINDOWS)
        return starts, windows, mix64(minima[_positions_to_rows(starts, changes)])

    def _shared_segments(
        self, data: np.ndarray, bounds: np.ndarray, census: pa.Table
    ) -> _CandidateSegments:
        starts, windows, anchors = self._all_segments(data, bounds)
        totals = lookup_hash_counts(anchors, census, self.shards)
        starts, windows, anchors, totals = (
            column[totals > 1] for column in (starts, windows, anchors, totals)
        )
        # A very common line is surrounded by ever different text, which would all go to one shard.
        # The windows of such an anchor travel singly, each by the hash of its own bytes.
        hot = totals > self.hot_count
        starts, windows, source = _split_runs(
            starts, windows, np.where(hot, 1, _MAX_WINDOWS)
        )
        hashes = anchors[source]
        hot = hot[source]
        lengths = windows + self.width - 1

        encoded = [pa.array([], pa.binary()).dictionary_encode()]
        for first, end in iter_chunk_ranges(lengths_to_offsets(lengths), _SORT_BYTES):
            sizes, single = lengths[first:end], hot[first:end]
            content = data[concat_ranges(starts[first:end], sizes)]
            cuts = lengths_to_offsets(sizes)
            hashes[first:end][single] = hash_slices(
                content, cuts[:-1][single], sizes[single]
            )
            encoded.append(pack_binary(content, cuts).dictionary_encode())
        together = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
        return _CandidateSegments(
            starts, *_sort_segments_by_key(together, shard_keys(hashes, self.shards))
        )

    def _first_holders(
        self, segments: pa.Array, holders: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The runs per segment, and per run its number of windows and their first holder."""
        text, bounds = unpack_binary(segments)
        windows = np.diff(bounds) - self.width + 1
        segment = segment_ids(lengths_to_offsets(windows))
        window_at = np.full(len(text), -1)
        window_at[concat_ranges(bounds[:-1], windows)] = np.arange(len(segment))

        suffixes = suffix_array(text, self.width)
        suffixes = suffixes[window_at[suffixes] >= 0]
        is_new = compute_lcp_array(text, suffixes, self.width) < self.width
        in_order = window_at[suffixes]
        earliest = np.minimum.reduceat(
            holders[segment[in_order]], np.flatnonzero(is_new)
        )
        first_holder = np.empty(len(segment), np.int64)
        first_holder[in_order] = earliest[np.cumsum(is_new) - 1]

        runs = find_run_offsets(segment, first_holder)
        return np.bincount(segment[runs[:-1]]), np.diff(runs), first_holder[runs[:-1]]


def _unpack_block(
    block: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The block in a fixed order, with its ids, its bytes and their bounds."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        block,
        block["doc_id"].fill_null(_INT64_MAX).to_numpy(),
        *unpack_binary(block["text"]),
    )


def _positions_to_rows(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def _find_minimizer_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions at which the smallest hash in the window changes, and that hash."""
    # Half a window is seldom repeated by chance, and still leaves long runs.
    anchor_bytes = width // 16 * 8
    choices = width - anchor_bytes + 1
    words = uint64_windows(data)
    count = len(data) - width + 1
    changes = [np.zeros(0, np.int64)]
    minima = [np.zeros(0, np.uint64)]
    for start in range(0, count, _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, count - start) + choices - 1
        hashes = np.zeros(size, np.uint64)
        for offset in range(start, start + anchor_bytes, 8):
            hashes = (
                hashes ^ (hashes >> np.uint64(29)) ^ words[offset : offset + size]
            ) * GOLDEN_GAMMA
        covered = 1
        while shift := min(covered, choices - covered):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            covered = covered + shift
        runs = find_run_offsets(hashes)[:-1]
        changes.append(start + runs)
        minima.append(hashes[runs])
    changes = np.concatenate(changes)
    minima = np.concatenate(minima)
    runs = find_run_offsets(minima)[:-1]
    return changes[runs], minima[runs]


def _split_runs(
    starts: np.ndarray, windows: np.ndarray, most
) -> tuple[np.ndarray, ...]:
    """Runs cut into pieces of `most` windows or fewer, and the run that each piece comes from."""
    pieces = -(-windows // most)
    source = segment_ids(lengths_to_offsets(pieces))
    most = np.broadcast_to(most, windows.shape)[source]
    offsets = concat_ranges(0, pieces) * most
    return starts[source] + offsets, np.minimum(most, windows[source] - offsets), source


def _sort_segments_by_key(segments: pa.DictionaryArray, keys: np.ndarray) -> tuple:
    """Each segment's place among the distinct ones, these in the order of their keys, the keys."""
    kinds = segments.indices.to_numpy()
    distinct_keys = np.empty(len(segments.dictionary), keys.dtype)
    distinct_keys[kinds] = keys
    order = np.argsort(distinct_keys, kind="stable")
    return (
        np.argsort(order)[kinds],
        segments.dictionary.take(order),
        distinct_keys[order],
    )


def _merged(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Ascending spans, with those of one row that touch or overlap joined."""
    gaps = np.cumsum(starts > np.roll(ends, 1))
    runs = find_run_offsets(rows, gaps)
    return rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]


def _remove_spans(ids, data, bounds, rows, starts, ends) -> pa.Table:
    """The result rows of a block from which the given spans of its bytes are cut."""
    per_row = lengths_to_offsets(np.bincount(rows, minlength=len(ids)))
    origins = bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    stretches = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    stays = np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(per_row, spans),
            "kept": pack_binary(
                data[stays],
                lengths_to_offsets(
                    np.diff(bounds) - segment_sums(ends - starts, per_row)
                ),
            ),
        }
    )
