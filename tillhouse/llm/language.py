"""Span-level language identification for mixed-language text.

Each word's candidate languages are limited to those that use its script, then scored on the word's
character n-grams. Viterbi decoding assigns a language to each word, applying a penalty for every
language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from tillhouse.llm.documents import valid_text
from tillhouse.llm.words import SCRIPTS, CHUNK_BYTES, TokenizedTexts, apply_to_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0
MIN_SCRIPT_SHARE = 0.02
_NGRAM_ORDER = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING = 0.02
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log odds for each hashed n-gram, and a mask of the scripts each language allows."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit a model on n-gram and script counts from the full `text` of each row with a `lang`.

        The model uses 1 MB per language regardless of corpus size. Raises `ValueError` if there
        are more than `MAX_LANGUAGES`. Languages whose texts contain no letters are skipped.
        Duplicate rows are all counted, other columns are ignored, and empty input produces a model
        with no languages.
        """
        labelled = docs.select(col("lang").cast("string"), valid_text()).dropna()
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        counts = labelled.mapInArrow(
            _count_features, "lang string, feature long, count double"
        )
        counts = (
            counts.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = pc.unique(counts["lang"]).sort()
        count_matrix = np.zeros((len(languages), _NUM_FEATURES + len(SCRIPTS)))
        lang_ids = pc.index_in(counts["lang"], languages).to_numpy()
        count_matrix[lang_ids, counts["feature"].to_numpy()] = counts[
            "count"
        ].to_numpy()
        parts = np.hsplit(count_matrix, [_NUM_FEATURES])
        ngram_freqs, script_freqs = (
            part / part.sum(axis=1, keepdims=True) for part in parts
        )

        # Smooth each language toward the cross-language mean so that unseen n-grams are neutral.
        mean_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1)
        lift = np.divide(
            ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
        )
        weights = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) / _NGRAM_ORDER
        uses_script = script_freqs >= MIN_SCRIPT_SHARE
        candidates = uses_script | ~uses_script.any(axis=0)
        return cls(tuple(languages.to_pylist()), weights.astype(np.float32), candidates)

    def identify(self, switch_penalty: float = SWITCH_PENALTY) -> Column:
        """Return a struct column of `lang`, `score` and `spans`, computed over the full `text`.

        Each span has character offsets `start` and `end` (exclusive), and a `lang`. The overall
        language is the one whose spans contain the most letters, with ties broken by name. The
        score is that fraction of the letters times the language's probability over them. Null
        texts, texts with no letters, and all texts under an empty model get `und`, a score of 0
        and no spans.
        """
        model = self if self.languages else _EMPTY_MODEL
        spans_schema = "spans array<struct<start: long, end: long, lang: string>>"
        return apply_to_words(
            lambda words: model._label(words, switch_penalty),
            f"lang string, score double, {spans_schema}",
            CHUNK_BYTES // (1 + len(self.languages) // 16),
        )

    def _label(self, words: TokenizedTexts, penalty: float) -> pa.Array:
        scores = self._word_scores(words)[:, words.kinds]
        path = viterbi_decode(scores, words.bounds, penalty)
        text_ids = segment_ids(words.bounds)
        num_texts = len(words.bounds) - 1
        num_langs = len(self.languages)

        letter_counts = np.bincount(
            text_ids * num_langs + path,
            words.ends - words.starts,
            num_texts * num_langs,
        )
        letter_counts = letter_counts.reshape(num_texts, num_langs)
        best_lang = letter_counts.argmax(axis=1)
        is_best_lang = path == best_lang[text_ids]
        log_scores = np.array(
            [np.bincount(text_ids, row * is_best_lang, num_texts) for row in scores],
            float,
        )
        probability = np.exp(
            log_scores[best_lang, np.arange(num_texts)]
            - np.logaddexp.reduce(log_scores)
        )
        coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

        lang_names = pa.array(self.languages)
        run_offsets = find_run_offsets(text_ids, path)
        predicted_lang = pc.if_else(
            coverage > 0, lang_names.take(best_lang), UNDETERMINED
        )
        score = pc.if_else(
            pc.equal(predicted_lang, UNDETERMINED), 0.0, coverage * probability
        )
        spans = words.spans(
            run_offsets[:-1],
            run_offsets[1:] - 1,
            lang=lang_names.take(path[run_offsets[:-1]]),
        )
        return pa.StructArray.from_arrays(
            [predicted_lang, score, spans], ["lang", "score", "spans"]
        )

    def _word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return a score matrix with one row per language and one column per distinct word."""
        scores = np.where(self.candidates[:, words.scripts], 0, _EXCLUDED_SCORE)
        candidate_langs = np.flatnonzero((scores == 0).any(axis=1))
        for features, word_ids in _hash_ngrams(words):
            for lang_id in candidate_langs:
                weights = self.weights[lang_id][features]
                scores[lang_id] += np.bincount(word_ids, weights, len(words.scripts))
        return scores.astype(np.float32)


_EMPTY_MODEL = LanguageModel(
    (UNDETERMINED,), np.zeros((1, 0)), np.zeros((1, len(SCRIPTS)), bool)
)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each sequence's highest-scoring state path, subtracting `penalty` per state change.

    Rows of `scores` are states, and `offsets` splits its columns into sequences. The Viterbi
    algorithm is vectorized across sequences: step t processes the t-th column of every sequence
    that is long enough.
    """
    lengths = np.diff(offsets)
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = lengths_to_offsets(active_counts)
    time_major_order = offsets[np.argsort(-lengths)][
        concat_ranges(0, active_counts)
    ] + segment_ids(step_offsets)
    trellis = np.ascontiguousarray(scores[:, time_major_order])
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            active_counts[1:].tolist(),
        )
    )

    for prev_start, start, count in steps:
        prev_scores = trellis[:, prev_start : prev_start + count]
        trellis[:, start : start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    states = trellis.argmax(axis=0)
    columns = np.arange(len(time_major_order))
    keeps_state = trellis >= trellis.max(axis=0) - penalty
    for prev_start, start, count in reversed(steps):
        prev_slice = slice(prev_start, prev_start + count)
        current_states = states[start : start + count]
        np.copyto(
            states[prev_slice],
            current_states,
            where=keeps_state[current_states, columns[prev_slice]],
        )

    path = np.empty_like(states)
    path[time_major_order] = states
    return path


def _hash_ngrams(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-gram hashes, word ids) for each n-gram order over the space-padded distinct words."""
    lengths = np.diff(words.letter_bounds)
    offsets = lengths_to_offsets(lengths + 2)
    word_ids = segment_ids(offsets)
    padded = np.full(len(word_ids) + _NGRAM_ORDER, ord(" "), np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = words.letters
    remaining_chars = offsets[1:][word_ids] - np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    for shift in range(_NGRAM_ORDER):
        hashes = (hashes + padded[shift : shift + len(word_ids)]) * GOLDEN_GAMMA
        in_bounds = remaining_chars > shift
        yield (hashes[in_bounds] >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        ), word_ids[in_bounds]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-grams first, followed by letters per script."""
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_FEATURES + len(SCRIPTS)))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang[lang]
            for chunk in iter_text_chunks(texts, CHUNK_BYTES):
                words = TokenizedTexts.of(texts[chunk])
                word_counts = np.bincount(words.kinds)
                letter_counts = word_counts * np.diff(words.letter_bounds)
                counts[_NUM_FEATURES:] += np.bincount(
                    words.scripts, letter_counts, len(SCRIPTS)
                )
                for features, word_ids in _hash_ngrams(words):
                    counts[:_NUM_FEATURES] += np.bincount(
                        features, word_counts[word_ids], _NUM_FEATURES
                    )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        columns = [pa.repeat(lang, len(feature_ids)), feature_ids, counts[feature_ids]]
        yield pa.record_batch(columns, ["lang", "feature", "count"])
