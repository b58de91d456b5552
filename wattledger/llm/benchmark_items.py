"""Array representations of benchmark items, and overlap checks for detecting contamination."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    expand_counts,
    mix64,
    counts_to_offsets,
)
from wattledger.llm.words import Words, letters_and_digits

# The subsequence search uses one bit of a 64-bit integer for each word of a segment.
SEGMENT_WORDS = 64

_TRAILING_WORDS = 3


@dataclass(frozen=True)
class ItemSegments:
    """Benchmark items, with long items split into evenly sized segments.

    Segment ``s`` is ``words[s, :lengths[s]]``. ``answers`` holds the word hashes of each segment's
    answer as bytes.
    """

    item_ids: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    answers: list[bytes]

    @classmethod
    def of(cls, items: pa.Table, min_words: int, overlap: int = 0) -> ItemSegments:
        """Segment the (``item_id``, ``text``, ``answer``) rows with at least ``min_words`` words.

        An item without an answer is treated as a cloze, with its trailing words as the answer.
        Consecutive segments share ``overlap`` words, so every n-gram of ``overlap + 1`` words is
        fully contained in some segment.
        """
        texts = Words.of(items["text"].combine_chunks(), letters_and_digits)
        answers = Words.of(items["answer"].combine_chunks(), letters_and_digits)
        spans = texts.counts - overlap
        min_segments = np.maximum(-(-spans // (SEGMENT_WORDS - overlap)), 1)
        n_segments = np.where(texts.counts >= max(min_words, 1), min_segments, 0)
        rows, ordinals = expand_counts(n_segments)
        starts, ends = (
            (ordinals + step) * spans[rows] // n_segments[rows] for step in (0, 1)
        )
        lengths = ends - starts + overlap
        segment_idx, positions = expand_counts(lengths)
        words = np.zeros((len(rows), SEGMENT_WORDS), np.uint64)
        words[segment_idx, positions] = texts.hashes[
            (texts.bounds[rows] + starts)[segment_idx] + positions
        ]
        answer_hashes = [
            answers.hashes[answers.bounds[row] : answers.bounds[row + 1]].tobytes()
            or segment[:length][-_TRAILING_WORDS:].tobytes()
            for row, segment, length in zip(rows, words, lengths)
        ]
        return cls(
            items["item_id"].combine_chunks().take(rows), words, lengths, answer_hashes
        )

    def end_to_end(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word hashes of all segments and their boundary offsets."""
        return self.words[
            np.arange(SEGMENT_WORDS) < self.lengths[:, None]
        ], counts_to_offsets(self.lengths)

    def match_masks(self, segment_idx: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching segment positions for each word of each window.

        Windows are zero-padded rows of word hashes.
        """
        matches = windows[:, :, None] == self.words[segment_idx][:, None, :]
        masks = np.packbits(matches, axis=2, bitorder="little").view("<u8")[:, :, 0]
        return masks * (windows != 0)


@dataclass(frozen=True)
class NgramIndex:
    """An inverted index: n-gram ``i`` occurs in segments ``pieces[bounds[i]:bounds[i + 1]]``."""

    lengths: list[int]
    runs: KeyIndex
    bounds: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, segments: ItemSegments, ngram_size: int) -> NgramIndex:
        """Index all n-grams of ``ngram_size`` words. Shorter segments are indexed whole."""
        sizes = np.minimum(segments.lengths, ngram_size)
        hashes, bounds = segments.end_to_end()
        segment_idx, positions = expand_counts(segments.lengths - sizes + 1)
        keys = np.zeros(len(segment_idx), np.uint64)
        for length in (lengths := np.unique(sizes).tolist()):
            mask = sizes[segment_idx] == length
            keys[mask] = _hash_ngrams(hashes, length)[
                (bounds[segment_idx] + positions)[mask]
            ]
        ngrams, counts = np.unique(keys, return_counts=True)
        return cls(
            lengths,
            KeyIndex(ngrams),
            counts_to_offsets(counts),
            segment_idx[np.argsort(keys)],
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``hashes`` and the segment index of every n-gram match."""
        positions, segment_idx = [], []
        for length in self.lengths:
            ngram_idx = self.runs.find(_hash_ngrams(hashes, length))
            ngram_idx = ngram_idx[starts := np.flatnonzero(ngram_idx >= 0)]
            hits, offsets = expand_counts(
                self.bounds[ngram_idx + 1] - self.bounds[ngram_idx]
            )
            positions.append(starts[hits])
            segment_idx.append(self.pieces[self.bounds[ngram_idx[hits]] + offsets])
        return np.concatenate(positions), np.concatenate(segment_idx)


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    keys = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        keys *= GOLDEN_GAMMA
        keys += hashes[offset : offset + len(keys)]
    return mix64(keys)


def common_subsequence_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the LCS length of each window and its segment, using Hyyrö's bit-vector algorithm."""
    unmatched = np.full(len(masks), np.iinfo(np.uint64).max, np.uint64)
    for column in masks.T:
        matched = unmatched & column
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched).astype(np.int64)


def has_common_run(masks: np.ndarray, length: int) -> np.ndarray:
    """Return whether each window shares ``length`` consecutive words with its segment."""
    runs = masks
    for _ in range(length - 1):
        runs = runs[:, :-1] & (runs[:, 1:] >> np.uint64(1))
    return runs.any(axis=1)
