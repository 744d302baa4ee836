"""Tests for language identification: tokenization, Viterbi decoding, spans and accuracy."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, generate_text
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.language import LanguageModel, viterbi_decode
from tillhouse.llm.queries import language_id, read_table
from tillhouse.llm.words import SCRIPTS, TokenizedTexts

# Three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka ta ma ri no su ki".split(),
    "bb": "sch en ber ung ta ri ö".split(),
    "cc": "на по ско ли де жи".split(),
}


def test_tokenizer_splits_on_script_changes_and_keeps_combining_marks():
    tokens = TokenizedTexts.of(
        pa.array(["Élan 42 e\u0301!", "\u0301", "", "abcДом 😀漢字"])
    )
    vocabulary = tokens.spellings()
    assert [vocabulary[word_id] for word_id in tokens.kinds] == [
        "élan",
        "e\u0301",
        "abc",
        "дом",
        "漢字",
    ]
    assert [SCRIPTS[script] for script in tokens.scripts][2:] == [
        "Latin",
        "Cyrillic",
        "Han",
    ]
    assert tokens.bounds.tolist() == [0, 2, 2, 2, 5]
    assert list(zip(tokens.starts, tokens.ends)) == [
        (0, 4),
        (8, 10),
        (0, 3),
        (3, 6),
        (8, 10),
    ]


def test_viterbi_path_matches_brute_force():
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 2])
    scores = np.random.default_rng(1).normal(0, 2, (3, offsets[-1]))

    def score_path(path, start):
        num_switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[state, start + n] for n, state in enumerate(path))
            - 1.5 * num_switches
        )

    decoded = viterbi_decode(scores, offsets, 1.5)
    for start, end in pairwise(offsets):
        best_path = max(
            product(range(3), repeat=end - start),
            key=lambda path: score_path(path, start),
        )
        assert tuple(decoded[start:end]) == best_path


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    rows = [
        (1, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in list(SYLLABLES) * 10
    ]
    rows += [(None, None, "aa"), (2, "no label", None), (3, "123", "dd")]
    return LanguageModel.fit(documents(spark, rows, "lang string"))


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_splits_multilingual_text_into_spans(spark, model):
    rng = Random(3)
    segments = [
        (lang, generate_text(rng, n, SYLLABLES[lang]))
        for lang, n in zip(SYLLABLES, (15, 60, 1))
    ]
    text = " - ".join(segment for _, segment in segments)
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "bb" and 0.6 < prediction.score < 0.95


def test_handles_non_alphabetic_unseen_script_and_long_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    long_text = "katama " * 40_000 + "schenberung " * 30_000
    *non_alpha_preds, greek_pred, long_pred = predict_languages(
        spark, model, [None, "", "12 + 3 😀", "αβγ", long_text]
    )
    assert [tuple(pred) for pred in non_alpha_preds] == [("und", 0.0, [])] * 3
    assert greek_pred.lang in model.languages and greek_pred.score < 0.6
    assert (long_pred.lang, long_pred.spans[-1].end) == ("bb", len(long_text) - 1)


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [], "lang string")
    model = LanguageModel.fit(empty_df)
    assert empty_df.select(model.identify()).collect() == []
    assert tuple(predict_languages(spark, model, ["some words"])[0]) == (
        "und",
        0.0,
        [(0, 10, "und")],
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = language_id(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy_expr = avg((col("lang") == col("lang_pred")).cast("int"))
    accuracy, min_score, max_score = (
        predictions_df.filter("held_out")
        .agg(accuracy_expr, F.min("score"), F.max("score"))
        .first()
    )
    assert accuracy > 0.95 and 0 <= min_score <= max_score <= 1
