"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import GOLDEN_GAMMA, distinct, mix64, counts_to_offsets
from wattledger.llm.words import Words, lower

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, weighted by relative frequency within each text.

    Text ``t`` has the entries ``bounds[t]:bounds[t + 1]``, and ``owners`` maps entries to texts.
    """

    keys: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build shingles of ``shingle_size`` lowercased words.

        A shorter text produces a single shingle, or none if it has no words.
        """
        words = Words.of(texts, lower)
        text_ids = words.owners
        indices = np.arange(len(text_ids))
        remaining = words.bounds[1:][text_ids] - indices
        keys = words.hashes.copy()
        for offset in range(1, shingle_size):
            keys *= GOLDEN_GAMMA
            keys[:-offset] += words.hashes[offset:] * (remaining[:-offset] > offset)
        is_valid = (remaining >= shingle_size) | (indices == words.bounds[text_ids])
        keys = mix64(keys[is_valid])
        text_ids = text_ids[is_valid]
        totals = np.bincount(text_ids, minlength=len(texts))
        indices, inverse = distinct(keys + text_ids.view(np.uint64) * GOLDEN_GAMMA)
        text_ids = text_ids[indices]
        bounds = counts_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return cls(
            keys[indices], np.bincount(inverse) / totals[text_ids], text_ids, bounds
        )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return the low 32 bits of the earliest-arriving shingle for each text and register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival goes to a random
    register. Two texts collide in a register with probability equal to their probability Jaccard
    similarity. Sampling for a shingle stops once its arrival time exceeds those in all its text's
    registers, which usually happens on the first arrival.
    """
    # Pack the arrival time in the high bits and the shingle in the low, so one min updates both.
    registers = np.full(
        (len(shingles.bounds) - 1, n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    keys = shingles.keys
    text_ids = shingles.owners
    rates = shingles.weights
    elapsed, n_draws = np.zeros(len(keys)), 0
    while len(keys):
        draw_ids = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(keys + draw_ids * GOLDEN_GAMMA)
        intervals = -np.log(((bits >> _HALF_BITS).view(np.int64) + 0.5) / 2.0**32)
        arrivals = (
            elapsed + intervals.cumsum(axis=0)
            if len(draw_ids) > 1
            else elapsed + intervals
        )
        times = (arrivals / rates).astype(np.float32).view(np.uint32).astype(np.uint64)
        packed = (times << _HALF_BITS) | (keys & _LOW_HALF_MASK)
        slots = (((bits & _LOW_HALF_MASK) * np.uint64(n_registers)) >> _HALF_BITS).view(
            np.int64
        )
        np.minimum.at(
            registers.ravel(), (text_ids * n_registers + slots).ravel(), packed.ravel()
        )
        active = np.flatnonzero(packed[-1] < registers.max(axis=1)[text_ids])
        keys = keys[active]
        text_ids = text_ids[active]
        rates = rates[active]
        elapsed = arrivals[-1, active]
        n_draws += len(draw_ids)
    return registers & _LOW_HALF_MASK


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per text and band. Keys match when all the band's registers match."""
    hashes = mix64(
        signatures + (np.arange(signatures.shape[1], dtype=np.uint64) << _HALF_BITS)
    )
    return hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def pack_two_bit_signatures(signatures: np.ndarray) -> np.ndarray:
    """Truncate each register to two bits and pack 32 registers into each int64."""
    low_bits = signatures.reshape(len(signatures), -1, 32) & np.uint64(3)
    return (low_bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2).view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the exact similarity of two texts from the weights of their shared shingles.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i), which
    equals the standard Jaccard similarity when no shingle repeats. Sorting by x / y determines
    which term of each maximum is larger.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - x.cumsum()
    y_prefix_sum = 1 - y.sum() + y.cumsum()
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
