"""Tests for suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import os
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.helpers import assert_results_equal, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    run_corpus_reference_query,
)
from tillhouse.llm.queries import suffix_array_dedup
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import compute_lcp_array, suffix_array


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 200, 255]), max_size=80), st.integers(1, 90))
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    order = suffix_array(data, depth)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, depth).tolist() == expected_lcp


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in rows}
    first_rank = {}
    for doc_id, text in sorted(texts, key=lambda row: rank[row[0]]):
        for start in range(len(text) - width + 1):
            first_rank.setdefault(text[start : start + width], rank[doc_id])
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if first_rank[text[start : start + width]] < rank[doc_id]:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, removal_mask) if not removed
        )


def assert_like_brute_force(spark, rows, width=50, **options):
    actual = remove_repeats(documents(spark, rows), width, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], r.kept) for r in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(50, 1 << 20), (50, 3000), (17, 20_000)]
)
def test_duplicate_passage_removal_matches_brute_force(spark, width, block_bytes):
    rng = Random(1)
    passages = [
        generate_text(rng, rng.randint(4, 30)) + " größe ñ €" for _ in range(25)
    ]
    boilerplate = generate_text(rng, 12)
    rows = []
    for doc_id in rng.sample(range(-100, 10**12), 200):
        parts = [generate_text(rng, rng.randint(0, 12)) for _ in range(3)]
        parts += [
            *rng.sample(passages, rng.randint(0, 2)),
            boilerplate * rng.randint(0, 1),
        ]
        rows.append((doc_id, "".join(rng.sample(parts, len(parts)))))
    assert_like_brute_force(spark, rows, width, block_bytes=block_bytes)


def test_edge_case_documents(spark):
    rng = Random(2)
    text = generate_text(rng, 30)
    other_text = generate_text(rng, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, text[:49]),
        (4, text[:49]),
        (5, text[:50]),
        (6, text[:50]),
        (7, text[50:80]),
        (8, text[25:80]),
        (9, other_text + other_text),
        (9, other_text + other_text),
        (None, other_text),
        (None, None),
        (10, "a" * 400),
        (11, "b" + "a" * 50 + "\0" * 70),
        (12, "\0" * 50 + "ab" * 90),
        (13, "ba" * 30),
    ]
    assert_like_brute_force(spark, rows)


def test_very_long_and_periodic_texts(spark):
    rng = Random(3)
    long_text = generate_text(rng, 60_000)
    rows = [
        (1, long_text),
        (2, "word " * 60_000),
        (3, f"x{long_text[70_000:300_000]}y" + "word " * 11),
    ]
    assert_like_brute_force(spark, rows, block_bytes=100_000)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_like_brute_force(spark, rows)


def test_documents_are_scanned_once(spark, data_root):
    plan = get_executed_plan(suffix_array_dedup(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1


def test_suffix_array_dedup_matches_reference_query(spark, data_root):
    actual = suffix_array_dedup(spark, str(data_root / "sf0.001")).toArrow()
    assert_results_equal(
        actual, run_corpus_reference_query("suffix_array_dedup", data_root / "sf0.001")
    )
    assert max(collect_sorted_rows(actual, "n_spans")) > (1,)
