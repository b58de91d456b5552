"""Array helpers for executor-side code: hashing, ragged arrays and a hash table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= _MULTIPLIERS[0]
    keys ^= keys >> np.uint64(27)
    keys *= _MULTIPLIERS[1]
    keys ^= keys >> np.uint64(31)
    return keys


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position of each distinct key, and the factorized code of every key."""
    codes, uniques = pd.factorize(keys)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(keys))
    return positions, codes


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive ``values`` into Arrow lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class KeyIndex:
    """A linear-probing hash table that maps distinct, well-mixed 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._mask = (4 << len(keys).bit_length()) - 1
        self._slots = np.full(self._mask + 1, -1, np.int32)
        pending = np.arange(len(keys))
        slots = keys.view(np.int64) & self._mask
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) & self._mask

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each unsigned key, or -1 if it is missing."""
        slots = keys.view(np.int64) & self._mask
        positions = self._slots.take(slots)
        pending = np.flatnonzero(
            (positions >= 0) & (self._keys.take(positions) != keys)
        )
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            positions[pending] = probed = self._slots.take(slots)
            collided = np.flatnonzero(
                (probed >= 0) & (self._keys.take(probed) != keys[pending])
            )
            pending = pending[collided]
            slots = slots[collided]
        return positions


@dataclass(frozen=True)
class PackedSequences:
    """Variable-length sequences in time-major layout, for vectorizing a recurrence across them.

    Step ``t`` is ``bounds[t]:bounds[t + 1]`` of the packed layout. It holds element ``t`` of every
    sequence that has one, longest sequence first, so each step's sequences are a prefix of the
    previous step's. Element ``i`` of the concatenated sequences is packed at ``places[i]``.
    """

    places: np.ndarray
    bounds: list[int]

    @classmethod
    def of(cls, lengths: np.ndarray) -> PackedSequences:
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        sequence_idx, steps = expand_counts(lengths)
        bounds = counts_to_offsets(np.bincount(steps))
        return cls(bounds[steps] + ranks[sequence_idx], bounds.tolist())

    def pack(self, values: np.ndarray) -> np.ndarray:
        packed = np.empty_like(values)
        packed[self.places] = values
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        return packed.take(self.places, axis=0)
