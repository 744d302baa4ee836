"""Tests for CRF inference against brute force and toxicity detection on held-out documents."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tillhouse.llm.crf import forward_backward
from tillhouse.llm.queries import read_table, toxicity
from tillhouse.llm.toxicity import ToxicityModel

# Made-up insults.
INSULTS = ["grunk", "snarfle", "blort", "zwerk"]


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 3, 11)
    transitions = rng.normal(0, 2, (2, 2))
    is_start = np.isin(np.arange(11), [0, 4, 5])
    expected = np.zeros((2, 2, 11))
    for tags in map(np.array, product((0, 1), repeat=11)):
        prev_tags = np.where(is_start, 0, np.roll(tags, 1))
        weight = np.exp(emissions @ tags + transitions[prev_tags, tags].sum())
        expected[prev_tags, tags, np.arange(11)] += weight
    log_partition, pair_marginals = forward_backward(emissions, transitions, is_start)
    assert log_partition == pytest.approx(np.log(expected[..., 0].sum()))
    assert pair_marginals == pytest.approx(expected / expected[..., 0].sum())


def generate_toxic_text(rng, length):
    words = generate_words(rng, length) + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, labels):
    return add_conflicting_columns(make_df(spark, labels, "doc_id long, toxic int"))


def predict_toxicity(spark, model, texts):
    predictions = documents(spark, enumerate(texts)).select("doc_id", model.judge())
    return [result for _, result in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on documents where a third are near-duplicates of one toxic text with a rare word."""
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 40) if n % 4 else generate_toxic_text(rng, 40))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    duplicated_text = generate_toxic_text(rng, 60) + " harmless"
    rows += [(n, f"{duplicated_text} {generate_text(rng, 1)}") for n in range(400, 600)]
    labels += [(n, 1) for n in range(400, 600)]
    rows += [(600, None), (601, ""), (None, "no id"), (602, "no label"), rows[1]]
    labels += [(600, 1), (601, 0), (None, 1), (602, None), (999, 1), (0, 0)]
    return ToxicityModel.fit(
        documents(spark, rows), make_labels_df(spark, labels), sample_bytes=60_000
    )


def test_span_offsets_locate_toxic_words(spark, model):
    text = "Größe 😀 bace difo GRUNK blort, guha jeki snarfle"
    (prediction,) = predict_toxicity(spark, model, [text])
    assert [text[span.start : span.end] for span in prediction.spans] == [
        "GRUNK blort",
        "snarfle",
    ]
    assert prediction.score > 0.9


def test_no_false_positives_on_edge_cases_or_words_from_duplicated_text(spark, model):
    long_text = generate_text(Random(3), 200_000)
    texts = [None, "", "42", "harmless " * 3, long_text, long_text + " zwerk" * 9]
    *clean, toxic = predict_toxicity(spark, model, texts)
    assert all(
        0 <= prediction.score < 0.5 and not prediction.spans for prediction in clean
    )
    assert toxic.score > 0.5 and toxic.spans[0].start == len(long_text) + 1


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs = documents(
        spark, [(1, "bace"), (1, "bace"), (None, None), (2, "grunk difo blort")]
    )
    clean_docs = model.drop_toxic(docs)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "score") == [
        (1, "extra"),
        (1, "extra"),
        (None, "extra"),
    ]


def test_fit_on_annotated_spans(spark):
    rng = Random(4)
    rows = [("bace", None), (None, [])]
    for n in range(200):
        prefix = generate_text(rng, 9)
        phrase = f"you {rng.choice(INSULTS)}" if n % 3 == 0 else "you"
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}] * (
            n % 3 == 0
        )
        rows.append((f"{prefix} {phrase} {generate_text(rng, 9)}", spans))
    schema = "text string, spans array<struct<start: long, end: long>>"
    model = ToxicityModel.fit_spans(make_df(spark, rows, schema))
    toxic, clean = predict_toxicity(
        spark, model, ["bace you blort difo", "bace you difo"]
    )
    assert [span[:2] for span in toxic.spans] == [(5, 14)] and not clean.spans
    assert clean.score < 0.5 < toxic.score


@pytest.mark.parametrize("rows", [[], [(1, "only a clean text")]])
def test_predicts_clean_when_fit_without_toxic_examples(spark, rows):
    model = ToxicityModel.fit(documents(spark, rows), make_labels_df(spark, [(1, 0)]))
    assert all(
        prediction.score < 0.5
        for prediction in predict_toxicity(spark, model, [None, "grunk " * 50_000])
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    sums = [F.sum(col("toxic") * col("predicted")), F.sum("toxic"), F.sum("predicted")]
    true_positives, actual_positives, predicted_positives = (
        predictions.filter("held_out").agg(*sums).first()
    )
    assert (
        true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.9
    )
