"""Tests for source mixing targets and schedules against reference implementations."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from tests.helpers import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import documents, get_executed_plan, generate_text
from tillhouse.llm.mixing import MixPlan, cyclic_weights, listed_weights
from tillhouse.llm.queries import read_table, source_mix

BLOCK = 10


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len((text or "").encode().split())
    sources = sorted(word_counts, key=lambda name: (name is None, name))
    remaining_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    targets = {}
    while remaining_weights:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            name
            for name, weight in remaining_weights.items()
            if words_per_weight * weight > 2 * word_counts[name]
        ]
        for name in capped or list(remaining_weights):
            targets[name] = min(
                words_per_weight * remaining_weights.pop(name), 2 * word_counts[name]
            )
    return targets


def assert_targets_met(result_df, rows):
    targets = compute_expected_targets(rows)
    sampled_words = Counter()
    for row in result_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 4 + ["Z", "a", "é", "", "😀", "ｚ", None]
    random_rows = [
        (n, generate_text(rng, rng.randint(1, 30)), rng.choice(sources))
        for n in range(400)
    ]
    edge_cases = [
        (None, "a"),
        ("", "a"),
        (" \n", "empty"),
        ("a\x0bb\xa0c", "tiny"),
        ("w " * 9000, "long"),
    ]
    return random_rows + [(400 + n, *row) for n, row in enumerate(edge_cases)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = documents(spark, rows, "source string")
    return MixPlan.plan(docs, cyclic_weights([5, 2, 1]), 1.5, block_words=BLOCK)


def test_every_source_meets_its_capped_target(mix, rows):
    assert_targets_met(mix.taken(), rows)
    assert collect_sorted_rows(mix.taken(), "doc_id") == [(n,) for n, *_ in rows]


def test_slots_follow_van_der_corput_sequence(mix):
    segments_by_slot = defaultdict(list)
    for slot, *segment in collect_sorted_rows(
        mix.schedule, "slot", "offset", "length", "source"
    ):
        segments_by_slot[slot].append(segment)
    for segments in segments_by_slot.values():
        ends = list(accumulate(length for _, length, _ in segments))
        assert [offset for offset, *_ in segments] == [0, *ends[:-1]] and ends[
            -1
        ] <= BLOCK

    source_order = [segments[0][2] for segments in segments_by_slot.values()]
    block_counts = Counter(source_order)
    sources = sorted(block_counts, key=lambda name: (name is not None, name))
    upper_bounds = list(accumulate(map(block_counts.get, sources)))
    num_bits = (len(source_order) - 1).bit_length()
    points = (int(f"{slot:0{num_bits}b}"[::-1], 2) for slot in range(1 << num_bits))
    assert source_order == [
        sources[bisect_right(upper_bounds, point)]
        for point in points
        if point < len(source_order)
    ]
    for name, count in block_counts.items():
        discrepancy = accumulate(
            (source == name) - count / len(source_order) for source in source_order
        )
        assert max(map(abs, discrepancy)) < 5


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, many_partitions, mix, rows
):
    docs = documents(spark, reversed(rows), "source string").repartition(7)
    reordered_mix = MixPlan.plan(
        docs, cyclic_weights([5, 2, 1]), 1.5, block_words=BLOCK
    )
    assert_results_equal(reordered_mix.schedule, mix.schedule)


def test_draw_upsamples_whole_rows_from_listed_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "d e f", "y"),
        (3, None, "x"),
    ]
    docs = documents(spark, rows, "source string")
    sampled_df = MixPlan.plan(docs, listed_weights({"x": 1, None: 1}), share=9).draw(
        docs
    )
    assert sampled_df.columns == docs.columns
    assert (
        collect_sorted_rows(sampled_df, "doc_id", "text")
        == [(1, "a b")] * 4 + [(None, "c")] * 2
    )


def test_draw_order_is_deterministic_for_duplicate_ids(spark):
    rows = [(None, f"text {n}", "x") for n in range(30)]
    input_dfs = [
        documents(spark, ordering, "source string") for ordering in (rows, rows[::-1])
    ]
    mix = MixPlan.plan(input_dfs[0], cyclic_weights([1]))
    first_df, second_df = (
        mix.draw(docs.repartition(num_partitions))
        for docs, num_partitions in zip(input_dfs, (2, 5))
    )
    assert first_df.collect() == second_df.collect()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], scope="function")
def test_handles_corpus_without_words(spark, rows):
    mix = MixPlan.plan(documents(spark, rows, "source string"), cyclic_weights([1]))
    assert collect_sorted_rows(mix.taken()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)


def test_source_mix_meets_targets_without_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = source_mix(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    assert_targets_met(result_df, collect_sorted_rows(docs, "doc_id", "text", "source"))
    assert "Python" not in get_executed_plan(result_df)
