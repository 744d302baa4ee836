"""Tests for the Jaccard join and its R-tree against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_results_equal, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    run_corpus_reference_query,
    generate_words,
)
from tillhouse.llm import jaccard
from tillhouse.llm.count_tree import CountTree
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.queries import jaccard_join
from tillhouse.llm.shingles import shingle_sets


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(rows, threshold_pct=80):
    doc_shingles = sorted((doc_id, shingles(text)) for doc_id, text in rows)
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(doc_shingles, 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def brute_force_components(rows, threshold_pct=80):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for pair in brute_force_similar_pairs(rows, threshold_pct):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sort_rows(
        (doc_id, len(shingles(text)), labels[doc_id]) for doc_id, text in rows
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for replacement in generate_words(rng, num_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build dense, star and chain clusters and shared passages, with many near-threshold pairs."""
    rng = Random(1)
    dense_base = generate_text(rng, 120)
    star_centre = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain_words = generate_words(rng, 400)
    texts = [apply_random_edits(rng, dense_base, rng.randint(0, 3)) for _ in range(90)]
    texts += [
        star_centre,
        *(apply_random_edits(rng, star_centre, 2) for _ in range(40)),
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 25))}" for _ in range(50)]
    texts += [generate_text(rng, rng.randint(1, 50)) for _ in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 150))) for _ in range(30)]
    texts += [None, "", " \t\n", "One two", "one\x0b TWO\n", "two one"]
    texts += ["É x", "é x", "a\xa0b", "a b"]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7",
        "1 2 3 4",
        "1 2 3 4 \0",
    ]
    return list(zip(rng.sample(range(-1000, 10**12), len(texts)), texts))


def test_tree_keeps_all_similar_pairs_and_prunes_most_others(corpus):
    rows = [
        (n, text) for n, text in enumerate(text for _, text in corpus if shingles(text))
    ]
    tokens, offsets = shingle_sets(pa.array([text for _, text in rows]))
    indices = np.arange(len(rows))
    cells = np.arange(len(rows)) % 2
    tree = CountTree(tokens, offsets, cells, np.diff(offsets))
    batches = tree.candidates(indices, indices, 80, np.less)
    candidate_pairs = {pair for batch in batches for pair in zip(*batch)}
    assert {
        (a, b) for a, b in brute_force_similar_pairs(rows) if cells[a] == cells[b]
    } <= candidate_pairs
    assert all(cells[a] == cells[b] for a, b in candidate_pairs)
    assert len(candidate_pairs) < len(rows) ** 2 / 4 / 10


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=9000, tile_shingles=500),
        JaccardJoin(percent=55),
    ],
    ids=["whole", "tiled", "loose"],
)
def test_connected_components_match_brute_force(spark, corpus, join):
    components_df = join.components(documents(spark, corpus))
    assert collect_sorted_rows(components_df) == brute_force_components(
        corpus, join.percent
    )


def test_links_and_equivalence_classes_match_brute_force(spark, corpus):
    pairs_df, members_df = JaccardJoin(tile_shingles=3000).links(
        documents(spark, corpus)
    )
    class_by_doc = dict(collect_sorted_rows(members_df, "doc_id", "class_id"))
    expected = brute_force_similar_pairs(corpus)
    class_links = {
        (*sorted(map(class_by_doc.get, pair)), similarity)
        for pair, similarity in expected.items()
    }
    assert collect_sorted_rows(pairs_df) == sort_rows(
        link for link in class_links if link[2] < 1
    )
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert collect_sorted_rows(members_df, "doc_id", "n_links") == sort_rows(
        (n, degrees[n]) for n in class_by_doc
    )


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    rng = Random(2)
    assignment_counts = []
    original_cells = jaccard._cells
    text = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, text, 1)) for n in range(1500)]

    def cells_spy(assignments_df, texts):
        assignment_counts.append(assignments_df.count())
        return original_cells(assignments_df, texts)

    # The spy is resolved on the driver when the plan is built; tasks never call it.
    monkeypatch.setattr(jaccard, "_cells", cells_spy)
    components_df = JaccardJoin(tile_shingles=5000).components(documents(spark, rows))
    assert set(collect_sorted_rows(components_df, "component_id")) == {(0,)}
    assert sum(assignment_counts) < 10 * len(rows)


def test_deduplicate_handles_nulls_duplicate_rows_and_long_texts(spark):
    rng = Random(3)
    long_text = generate_text(rng, 150_000)
    short_text = generate_text(rng, 40)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 900)),
        (3, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (5, short_text),
        (5, short_text),
        (None, short_text),
        (6, short_text),
        (None, None),
        (7, None),
        (8, None),
    ]
    docs = documents(spark, rows)
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (1,),
        (3,),
        (5,),
        (7,),
        (8,),
        (None,),
        (None,),
    ]


def test_handles_empty_corpus(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_jaccard_join_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_results_equal(
        jaccard_join(spark, str(data_dir)),
        run_corpus_reference_query("jaccard_join", data_dir),
    )
