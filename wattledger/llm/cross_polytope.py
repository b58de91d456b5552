"""Cross-polytope hashing with fast pseudo-random rotations and multiprobe.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import expand_counts

_ROTATION_ROUNDS = 3
_HASHES_PER_TABLE = 2


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (size must be a power of 2)."""
    size = len(columns)
    result = columns / np.float32(np.sqrt(len(columns)))
    for level in range(size.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hash tables keyed by the nearest signed axis under each of two rotations.

    Vectors are hashed by their direction from ``centre``, so that a common offset does not skew
    the data into a few buckets.
    """

    centre: np.ndarray
    signs: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, tables: int, seed: int = 0) -> CrossPolytopeLSH:
        padded_dim = 1 << (len(centre) - 1).bit_length()
        shape = (_ROTATION_ROUNDS, padded_dim, _HASHES_PER_TABLE, tables, 1)
        return cls(
            centre, np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        )

    @property
    def tables(self) -> int:
        return self.signs.shape[3]

    @property
    def axes(self) -> int:
        return 2 * self.signs.shape[1]

    @property
    def buckets(self) -> int:
        return self.axes**_HASHES_PER_TABLE

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in each table. IDs are unique across tables."""
        first, second = self._closeness(vectors).argmax(axis=0)
        return (first * self.axes + second).T + np.arange(self.tables) * self.buckets

    def probes(self, vector: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets per table whose two axes are closest to ``vector``."""
        cosines = self._closeness(vector[None])[..., 0].transpose(1, 2, 0)
        axes = np.argsort(-cosines, axis=2, kind="stable")
        ranked = np.take_along_axis(cosines, axes, axis=2)
        # For axes ranked i and j, i * j pairs are at least as close, so skip i * j > num_probes.
        first, second = expand_counts(
            np.minimum(num_probes // np.arange(1, self.axes + 1), self.axes)
        )
        costs = -(ranked[0][:, first] + ranked[1][:, second])
        best = np.argpartition(costs, num_probes - 1, axis=1)[:, :num_probes]
        tables = np.arange(self.tables)[:, None]
        buckets = (
            axes[0][tables, first[best]] * self.axes + axes[1][tables, second[best]]
        )
        return (buckets + tables * self.buckets).ravel()

    def _closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return cosine similarity to each signed axis, shaped (axis, rotation, table, vector)."""
        centred = vectors / 2 - self.centre / 2
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1)
        rotated = np.zeros((self.signs.shape[1], 1, 1, len(vectors)), np.float32)
        rotated[: len(self.centre), 0, 0] = centred.T
        for signs in self.signs:
            rotated = hadamard(rotated * signs)
        return np.concatenate([rotated, -rotated])
