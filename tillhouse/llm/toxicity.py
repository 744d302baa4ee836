"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF is trained on word labels. When only document labels are available, word labels are derived
first: a word in a toxic document is labelled toxic if it matches a *cue*, a word or word prefix
that is strongly associated with toxic documents across the labelled corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    octet_length,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.functions.text import extract_words as words_in
from tillhouse.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from tillhouse.llm.crf import CrfTagger, minimise
from tillhouse.llm.documents import document_id, valid_text
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.words import CHUNK_BYTES, TokenizedTexts, apply_to_words
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.storage.scratch import TempWorkspace

SAMPLE_BYTES = 3 << 20
THRESHOLD = 0.5
MIN_CUE_PRECISION = 0.7
MIN_CUE_EVIDENCE = 8.0
_CUE_LETTERS = (4, 5, 6, 7)
_SKETCH_SHINGLES = 15
# Without training data, the score crosses 0.5 at about one high-confidence toxic word.
_DEFAULT_CALIBRATION = (0.0, 2.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word `tagger` and the logistic `calibration` that maps its output to scores."""

    tagger: CrfTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> ToxicityModel:
        """Train on the `docs` that have a 0 or 1 label in `labels` (`doc_id`, `toxic`).

        Cues are selected from word counts over all labelled documents. The CRF and its calibration
        are fitted on whole documents, sampled by text hash up to `sample_bytes` per class.

        An id with multiple labels is toxic if any label is. Rows without an id, a label or any
        words are ignored, as are near-duplicates of earlier documents and extra columns. With no
        toxic examples (e.g. empty inputs), the model classifies no text as toxic.
        """
        doc_labels = labels.groupBy(document_id()).agg(
            (F.max("toxic").cast("int") > 0).alias("toxic")
        )
        with TempWorkspace() as workspace:
            doc_labels = broadcast_if_small(
                workspace.store("flags", doc_labels.dropna())
            )
            labelled_docs = docs.select(document_id(), valid_text()).join(
                doc_labels, "doc_id"
            )
            labelled_docs = workspace.store("labelled", labelled_docs)
            original_ids = broadcast_if_small(
                workspace.store("originals", _find_original_doc_ids(labelled_docs))
            )
            labelled_docs = labelled_docs.join(original_ids, "doc_id", "left_semi")

            sample = workspace.store(
                "sample", _stratified_sample(labelled_docs, sample_bytes)
            )
            cues = find_cues(workspace.store("words", word_counts(labelled_docs)))
            candidate_words = sample.filter("toxic").select(
                explode(words_in("text")).alias("word")
            )
            cue_matches = _explode_candidate_cues(candidate_words.distinct()).join(
                cues, "cue", "left_semi"
            )
            lexicon = {
                row.word for row in cue_matches.select("word").distinct().collect()
            }
            examples = _collect_sorted(sample)

        words = TokenizedTexts.of(examples["text"])
        is_cue = np.array([word in lexicon for word in words.spellings()], bool)
        in_toxic_doc = examples["toxic"].to_numpy()[segment_ids(words.bounds)]
        return cls._from_tags(examples, words, is_cue[words.kinds] & in_toxic_doc)

    @classmethod
    def fit_spans(
        cls, annotated_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> ToxicityModel:
        """Train on each `text` and its toxic `spans` (`start`, exclusive `end`, in characters).

        Rows with null spans are dropped. Sampling works as in `fit`.
        """
        is_toxic = (size("spans") > 0).alias("toxic")
        labelled_docs = annotated_docs.dropna(subset="spans").select(
            valid_text(), "spans", is_toxic
        )
        examples = _collect_sorted(_stratified_sample(labelled_docs, sample_bytes))
        words = TokenizedTexts.of(examples["text"])
        tags = np.zeros(len(words.kinds), bool)
        for doc_start, doc_end, spans in zip(
            words.bounds, words.bounds[1:], examples["spans"].to_pylist()
        ):
            starts = words.starts[doc_start:doc_end]
            ends = words.ends[doc_start:doc_end]
            for span in spans:
                tags[doc_start:doc_end] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
        return cls._from_tags(examples, words, tags)

    def judge(self) -> Column:
        """Return a struct with the toxicity `score` (0 to 1) and toxic `spans` of each full `text`.

        A span is a maximal run of words with toxic probability above 0.5. It has character offsets
        `start` and exclusive `end`, and its words' mean `probability`. Null text is treated as empty.
        """
        spans_field = "spans array<struct<start: long, end: long, probability: double>>"
        return apply_to_words(self._judge, f"score double, {spans_field}")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        return docs.filter(self.judge()["score"] < threshold)

    @classmethod
    def _from_tags(
        cls, examples: pa.Table, words: TokenizedTexts, tags: np.ndarray
    ) -> ToxicityModel:
        tagger = CrfTagger.fit(words, tags)
        features = _calibration_features(words, tagger.marginals(words))
        labels, weights = examples["toxic"].to_numpy(), 1 / examples["rate"].to_numpy()
        weights = weights * len(weights) / max(weights.sum(), 1)
        prior = np.array(_DEFAULT_CALIBRATION)

        def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ coefficients
            deviation = coefficients - prior
            loss = (
                weights @ (np.logaddexp(0, logits) - labels * logits)
                + deviation @ deviation / 2
            )
            return loss, weights * (_sigmoid(logits) - labels) @ features + deviation

        return cls(
            tagger, minimise(loss_and_gradient, prior, 1 / (1 + weights @ features**2))
        )

    def _judge(self, words: TokenizedTexts) -> pa.Array:
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(_calibration_features(words, marginals) @ self.calibration)
        run_offsets = find_run_offsets(segment_ids(words.bounds), marginals > 0.5)
        run_means = np.add.reduceat(marginals, run_offsets[:-1]) / np.diff(run_offsets)
        is_toxic = run_means > 0.5
        spans = words.spans(
            run_offsets[:-1][is_toxic],
            run_offsets[1:][is_toxic] - 1,
            probability=run_means[is_toxic],
        )
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def word_counts(labelled_docs: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` documents per `word`, with the min (`low`) and max (`high`) toxic id."""
    toxic_id = when(col("toxic"), col("doc_id"))
    doc_words = labelled_docs.withColumn(
        "word", explode(array_distinct(words_in("text")))
    )
    return doc_words.groupBy("word").agg(
        count_if("toxic").alias("toxic"),
        count_if(~col("toxic")).alias("clean"),
        F.min(toxic_id).alias("low"),
        F.max(toxic_id).alias("high"),
    )


def find_cues(counts: DataFrame) -> DataFrame:
    """Select each `cue` (a word, or a prefix followed by `*`) from materialized `word_counts`.

    A cue occurs in multiple toxic documents and few clean ones. Its log-likelihood ratio against
    the toxic base rate over all (document, word) pairs must be at least `MIN_CUE_EVIDENCE`.
    """
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    precision = toxic_count / (toxic_count + clean_count)
    clean_term = coalesce(clean_count * log((1 - precision) / (1 - base_rate)), lit(0))
    log_ratio = toxic_count * (log(precision) - math.log(base_rate)) + clean_term
    is_predictive = (precision >= max(MIN_CUE_PRECISION, base_rate)) & (
        log_ratio >= MIN_CUE_EVIDENCE
    )
    is_cue = is_predictive & (F.min("low") < F.max("high"))
    cues = (
        _explode_candidate_cues(counts)
        .groupBy("cue")
        .agg(is_cue.alias("is_cue"), log_ratio.alias("evidence"))
    )
    return cues.filter("is_cue").drop("is_cue")


def _explode_candidate_cues(words: DataFrame) -> DataFrame:
    """Explode each `word` into one row per candidate `cue`: the word itself and its prefixes."""
    prefixes = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _CUE_LETTERS
    ]
    return words.withColumn("cue", explode(array("word", *prefixes))).dropna(
        subset="cue"
    )


def _find_original_doc_ids(labelled_docs: DataFrame) -> DataFrame:
    """Return the ids of documents where at least half of the shingles occur in no earlier document.

    Without this deduplication, every rare word in a heavily duplicated toxic document would qualify
    as a cue. The fraction is estimated from a bottom-k sketch of each document's shingle hashes.
    """
    sketches = labelled_docs.mapInArrow(
        _compute_sketches, "doc_id long, size long, shingle long"
    )
    first_occurrences = sketches.groupBy("shingle").agg(
        F.min(struct("doc_id", "size")).alias("holder")
    )
    counts = first_occurrences.groupBy("holder.doc_id", "holder.size").count()
    return counts.filter(2 * col("count") >= col("size")).select("doc_id")


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES):
            shingles, offsets = shingle_sets(batch["text"][chunk])
            sizes = np.minimum(np.diff(offsets), _SKETCH_SHINGLES)
            doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), sizes)
            min_hashes = shingles[concat_ranges(offsets[:-1], sizes)].view(np.int64)
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": sizes.repeat(sizes), "shingle": min_hashes}
            )


def _stratified_sample(labelled_docs: DataFrame, max_class_bytes: int) -> DataFrame:
    """Sample whole rows up to `max_class_bytes` of text per class, adding the class's sampling `rate`."""
    text_bytes = octet_length("text").cast("long") + 1
    eligible_docs = labelled_docs.filter(text_bytes <= max_class_bytes // 4)
    bytes_by_class = dict(
        eligible_docs.groupBy("toxic").agg(F.sum(text_bytes)).collect()
    )
    toxic_rate, clean_rate = (
        min(1, max_class_bytes / bytes_by_class.get(label, 1))
        for label in (True, False)
    )
    rate = when(col("toxic"), float(toxic_rate)).otherwise(float(clean_rate))
    sample_key = pmod(xxhash64("text"), 1 << 52) / (1 << 52)
    # Hash sampling only approximates the byte limit; a running total over the small sample enforces it.
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = eligible_docs.filter(sample_key < rate).withColumns(
        {"rate": rate, "sum": F.sum(text_bytes).over(running_window)}
    )
    return sample.filter(col("sum") <= max_class_bytes).drop("sum")


def _collect_sorted(sample: DataFrame) -> pa.Table:
    return sample.toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, log toxic word count and log total word count.

    The marginals are squared so that small per-word probabilities don't accumulate in long texts.
    """
    lengths = np.diff(words.bounds)
    toxic_counts = np.bincount(segment_ids(words.bounds), marginals**2, len(lengths))
    return np.column_stack(
        (np.ones(len(lengths)), np.log(toxic_counts + 0.1), np.log1p(lengths))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
