"""A linear-chain conditional random field over hashed word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    PackedSequences,
    distinct,
    expand_counts,
    counts_to_offsets,
)
from wattledger.llm.words import Words, uint64_windows, keep_first_bytes

FEATURE_BITS = 17

_AFFIX_BYTES = (1, 2, 4)
_GRAM_BYTES = 3


@dataclass(frozen=True)
class Lexicon:
    """Maps each frequent word to a hash of the set of languages it is frequent in."""

    words: KeyIndex
    memberships: np.ndarray

    def membership(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.memberships, np.uint64(0))[self.words.find(hashes)]


@dataclass(frozen=True)
class Features:
    """Hashed feature indices per word: one per ``fixed`` template, plus its n-grams (``grams``)."""

    fixed: list[np.ndarray]
    grams: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, words: Words, indices: np.ndarray, lexicon: Lexicon) -> Features:
        """Extract affix, lexicon and byte trigram features for the words at ``indices``."""
        windows = uint64_windows(words.folded)
        starts = words.starts[indices]
        ends = words.ends[indices]
        lengths = ends - starts
        values = [lexicon.membership(words.hashes[indices])]
        for size in _AFFIX_BYTES:
            sizes = np.minimum(size, lengths)
            values += [
                keep_first_bytes(windows[pos], sizes) for pos in (starts, ends - sizes)
            ]
        counts = np.maximum(lengths - _GRAM_BYTES + 1, 1)
        word_idx, offsets = expand_counts(counts)
        gram_sizes = np.minimum(_GRAM_BYTES, lengths)[word_idx]
        grams = keep_first_bytes(windows[starts[word_idx] + offsets], gram_sizes)
        fixed = [
            _hash_feature(value, template)
            for template, value in enumerate(values, start=1)
        ]
        return cls(fixed, _hash_feature(grams, 0), counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each word and label."""
        starts = counts_to_offsets(self.gram_counts)[:-1]
        scores = np.add.reduceat(weights.take(self.grams, axis=0), starts)
        for features in self.fixed:
            scores += weights.take(features, axis=0)
        return scores

    def gradient(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the word ``residuals`` summed per feature."""
        features = np.concatenate([self.grams, *self.fixed])
        per_gram = residuals.repeat(self.gram_counts, axis=0)
        expanded = np.concatenate([per_gram, *[residuals] * len(self.fixed)])
        unique_idx, inverse = distinct(features)
        return features[unique_idx], np.stack(
            [np.bincount(inverse, col) for col in expanded.T], 1
        )


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's posterior label marginals and its forward (filtering) messages.

    ``potentials`` has one row per word, for concatenated sequences of the given ``lengths``. Both
    it and ``transitions`` are exponentiated scores. Messages are normalised at every step to stay
    numerically stable on sequences of any length.
    """
    packing = PackedSequences.of(lengths)
    bounds = packing.bounds
    emissions = potentials.take(packing.pack(np.arange(len(potentials))), axis=0)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    ones = np.ones_like(transitions)
    transposed = transitions.T.copy()
    steps = list(zip(bounds, bounds[1:], bounds[2:]))
    for prev_start, start, stop in steps:
        message = forward[start:stop]
        message *= forward[prev_start : prev_start + stop - start].dot(transitions)
        message /= message.dot(ones)
    for prev_start, start, stop in reversed(steps):
        message = (backward[start:stop] * emissions[start:stop]).dot(transposed)
        np.divide(
            message,
            message.dot(ones),
            out=backward[prev_start : prev_start + stop - start],
        )
    backward *= forward
    backward /= backward.dot(ones)
    return packing.unpack(backward), packing.unpack(forward)


def exponentiate(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


class Crf:
    """Feature and transition weights, learned by AdaGrad on the conditional log-likelihood."""

    def __init__(self, num_labels: int):
        self.weights = np.zeros((1 << FEATURE_BITS, num_labels), np.float32)
        self.transitions = np.zeros((num_labels, num_labels), np.float32)

    def fit(
        self, batches, learning_rate: float = 0.2, weight_decay: float = 0.02
    ) -> Crf:
        """Train on ``(features, labels, sequence lengths)`` batches with L2 ``weight_decay``."""
        sum_sq = np.ones_like(self.weights)
        transition_sum_sq = np.ones_like(self.transitions)
        for features, labels, lengths in batches:
            residuals, transition_grad = self.gradients(
                features.scores(self.weights), labels, lengths
            )
            active, gradient = features.gradient(residuals)
            gradient -= weight_decay * self.weights[active]
            sum_sq[active] += gradient**2
            self.weights[active] += learning_rate * gradient / np.sqrt(sum_sq[active])
            transition_sum_sq += transition_grad**2
            self.transitions += (
                learning_rate * transition_grad / np.sqrt(transition_sum_sq)
            )
        return self

    def gradients(
        self, scores: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission and transition gradients as observed minus expected counts."""
        transitions = np.exp(self.transitions)
        posterior, forward = forward_backward(
            exponentiate(scores), transitions, lengths
        )
        one_hot = np.eye(len(transitions), dtype=np.float32)[labels]
        non_initial = np.flatnonzero(expand_counts(lengths)[1])
        incoming = forward[non_initial - 1]
        expected = transitions * (
            incoming.T @ (posterior[non_initial] / (incoming @ transitions))
        )
        return (
            one_hot - posterior,
            one_hot[non_initial - 1].T @ one_hot[non_initial] - expected,
        )


def _hash_feature(values: np.ndarray, template: int) -> np.ndarray:
    mixed = ((values << np.uint64(8)) + np.uint64(template)) * GOLDEN_GAMMA
    return (mixed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
