"""Word-level content-defined chunking with a Gear rolling hash.

A boundary depends only on the surrounding words, so an insertion affects only nearby boundaries and
a repeated passage produces the same chunks wherever it appears. Boundaries are placed at the
minimum hash in a sliding window (winnowing), rather than where the hash matches a mask, which could
leave a passage with no boundary. The hash depends on at most the last 8 words, so every passage
spanning 8 words plus two windows contains a complete chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import GOLDEN_GAMMA, expand_counts, mix64, counts_to_offsets
from wattledger.llm.words import Words

# Chunks are at most one window long, and half a window on average.
WINDOW_WORDS = 20
MIN_CHUNK_WORDS = 6

_GEAR_BITS = 16
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_POSITION_FACTORS = mix64(np.arange(1, WINDOW_WORDS + 1, dtype=np.uint64)) | np.uint64(
    1
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, using recursive doubling."""
    hashes, span = _GEAR.take(data), 1
    while span < _GEAR_BITS:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Chunk ``i`` spans words ``starts[i]:ends[i]``.

    Text ``t`` has chunks ``bounds[t]:bounds[t + 1]``. A chunk short enough to match by chance is
    extended to overlap the next one.
    """

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Chunks:
        is_boundary = np.zeros(len(words.hashes) + 1, bool)
        is_boundary[words.bounds] = is_boundary[_window_minima(words) + 1] = True
        offsets = np.flatnonzero(is_boundary)
        starts = offsets[:-1]
        ends = np.maximum(offsets[1:], offsets[:-1] + MIN_CHUNK_WORDS)
        within_text = (
            ends <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        )
        starts = starts[within_text]
        ends = ends[within_text]
        chunk_idx, positions = expand_counts(ends - starts)
        terms = (
            words.hashes[starts[chunk_idx] + positions] * _POSITION_FACTORS[positions]
        )
        digests = mix64(np.add.reduceat(terms, counts_to_offsets(ends - starts)[:-1]))
        return cls(
            starts, ends, digests.view(np.int64), np.searchsorted(starts, words.bounds)
        )


def _window_minima(words: Words) -> np.ndarray:
    """Return the index of the rightmost minimum end-of-word hash in each window within a text."""
    rolling = np.append(np.uint16(0), gear_hashes(words.folded))
    text_idx = words.owners
    text_starts = words.offsets[text_idx]
    shifts = np.minimum(words.ends - text_starts, _GEAR_BITS)
    # The hash resets for each text, so subtract the contribution of the preceding text.
    hashes = (rolling[words.ends] - (rolling[text_starts] << shifts)) & (
        (1 << _GEAR_BITS) - 1
    )
    minima = (hashes << 32) - np.arange(len(hashes))
    span = 1
    while step := min(span, WINDOW_WORDS - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return -minima[text_idx[: len(minima)] == text_idx[WINDOW_WORDS - 1 :]] & 0xFFFFFFFF
