"""A linear-chain conditional random field that tags words as inside or outside a span."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import hash_slices, iter_chunk_ranges
from tillhouse.llm.words import TokenizedTexts

PREFIX_LETTERS = (3, 4, 5, 6, 7)
SUFFIX_LETTERS = 4
_L2_PENALTY = 0.1
_ITERATIONS = 40
_LBFGS_HISTORY_SIZE = 6
_CHUNK_WORDS = 1 << 14
_RARE_LOG_ODDS = -8.0
_EXTREME_LOG_ODDS = 50.0


@dataclass(frozen=True)
class CrfTagger:
    """A CRF model: hashed word `features`, their `weights` for the "inside" tag, and `transitions`."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: TokenizedTexts, tags: np.ndarray) -> CrfTagger:
        """Fit by maximising the regularised likelihood of `tags`, one binary label per word."""
        features, feature_indices = np.unique(
            _extract_features(words), return_inverse=True
        )
        feature_indices, tags = feature_indices.reshape(
            -1, len(PREFIX_LETTERS) + 2
        ), tags.astype(int)
        is_first = _first_word_mask(words.bounds)
        observed_transitions = np.bincount(
            2 * np.where(is_first, 0, np.roll(tags, 1)) + tags, minlength=4
        )
        prior = np.concatenate(([0, _RARE_LOG_ODDS] * 2, np.zeros(len(features))))

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            word_sums = np.repeat(
                np.bincount(words.kinds, values), feature_indices.shape[1]
            )
            return np.bincount(feature_indices.ravel(), word_sums)

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = params[4:][feature_indices].sum(axis=1)[words.kinds]
            transitions = params[:4].reshape(2, 2)
            log_partition, expected_transitions, marginals = compute_expectations(
                emissions, transitions, words.bounds
            )
            nll = log_partition - emissions @ tags - params[:4] @ observed_transitions
            gradients = (
                expected_transitions.ravel() - observed_transitions,
                sum_by_feature(marginals - tags),
            )
            deviation = params - prior
            return (
                nll + _L2_PENALTY / 2 * deviation @ deviation,
                np.concatenate(gradients) + _L2_PENALTY * deviation,
            )

        frequencies = np.concatenate(
            ([len(tags)] * 4, sum_by_feature(np.ones(len(tags))))
        )
        fitted_params = minimise(
            compute_loss_and_gradient, prior, 1 / (1 + frequencies / 100)
        )
        return cls(features, fitted_params[4:], fitted_params[:4].reshape(2, 2))

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's probability of being inside a span, given its whole text."""
        features = _extract_features(words)
        feature_indices = (
            pc.index_in(features.ravel(), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        emissions = (
            np.append(self.weights, 0)[feature_indices]
            .reshape(features.shape)
            .sum(axis=1)
        )
        return compute_expectations(
            emissions[words.kinds], self.transitions, words.bounds
        )[2]


def compute_expectations(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, expected transition counts and per-word "inside" marginals."""
    log_partition = 0.0
    expected_transitions = np.zeros((2, 2))
    marginals = np.empty(len(emissions))
    is_first = _first_word_mask(offsets)
    for start, end in iter_chunk_ranges(offsets, _CHUNK_WORDS):
        chunk = slice(offsets[start], offsets[end])
        chunk_log_partition, pair_marginals = forward_backward(
            emissions[chunk], transitions, is_first[chunk]
        )
        log_partition = log_partition + chunk_log_partition
        expected_transitions = expected_transitions + pair_marginals.sum(axis=2)
        marginals[chunk] = pair_marginals[:, 1].sum(axis=0)
    return log_partition, expected_transitions, marginals


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function and pairwise marginals indexed by [previous tag, tag, word].

    The texts are concatenated, and `is_first` marks the first word of each. The tag before a first
    word is treated as outside, which makes the texts independent of each other.
    """
    potentials = np.repeat(np.exp(transitions)[..., None], len(emissions), axis=2)
    potentials[1][:, is_first] = potentials[0][:, is_first]
    potentials[:, 1] *= np.exp(
        np.clip(emissions, -_EXTREME_LOG_ODDS, _EXTREME_LOG_ODDS)
    )
    forward_scores = _forward_scan(potentials)[:, None, :-1] * potentials
    pair_marginals = (
        forward_scores
        * _forward_scan(potentials.transpose(1, 0, 2)[..., ::-1])[:, -2::-1]
    )
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    pair_marginals[0][:, is_first] += pair_marginals[1][:, is_first]
    pair_marginals[1][:, is_first] = 0
    return np.log(forward_scores.sum(axis=(0, 1))).sum(), pair_marginals


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS.

    `loss_fn` returns the loss and its gradient. `scale` estimates the inverse Hessian's diagonal.
    """
    (loss, gradient), history = loss_fn(params), []
    for _ in range(_ITERATIONS):
        if np.abs(gradient * scale).max() < 1e-5:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (scale * grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step = direction / max(1, np.abs(direction).max() / 2)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _forward_scan(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised forward messages before each 2 x 2 potential matrix and after the last.

    Adjacent matrices are multiplied in pairs and scanned recursively, so the number of array
    operations is logarithmic in the text length.
    """
    num_steps = potentials.shape[2]
    messages = np.full((2, num_steps + 1), 0.5)
    if num_steps:
        pair_products = np.einsum(
            "ijn,jkn->ikn", potentials[..., : num_steps - 1 : 2], potentials[..., 1::2]
        )
        messages[:, ::2] = _forward_scan(pair_products / pair_products.sum(axis=(0, 1)))
        odd_messages = np.einsum(
            "in,ijn->jn", messages[:, :num_steps:2], potentials[..., ::2]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def _first_word_mask(offsets: np.ndarray) -> np.ndarray:
    is_first = np.zeros(offsets[-1] + 1, bool)
    is_first[offsets] = True
    return is_first[:-1]


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return hashed whole-word, suffix and prefix features for each distinct word."""
    starts = words.letter_bounds[:-1]
    lengths = np.diff(words.letter_bounds)
    suffix_lengths = np.minimum(lengths, SUFFIX_LETTERS)
    slices = [(starts, lengths), (starts + lengths - suffix_lengths, suffix_lengths)]
    slices += [
        (starts, np.minimum(lengths, prefix_length)) for prefix_length in PREFIX_LETTERS
    ]
    data = words.letters.view(np.uint8)
    char_bytes = words.letters.itemsize
    hashes = [
        hash_slices(data, start * char_bytes, length * char_bytes)
        for start, length in slices
    ]
    return np.column_stack(hashes) + np.arange(len(slices), dtype=np.uint64)
