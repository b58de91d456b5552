"""Sparse matrix products and randomised SVD of a row-distributed matrix.

See Halko, Martinsson and Tropp, "Finding structure with randomness" (2011).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import PackedSequences

_OVERSAMPLING = 8
_EPSILON = 1e-7
_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, accumulating the n-th entries of a block of rows at once."""
        row_nnz = np.bincount(self.rows, minlength=self.height)
        packing = PackedSequences.of(row_nnz)
        columns = packing.pack(self.columns)
        values = packing.pack(self.values)[:, None]
        row_order = np.argsort(-row_nnz, kind="stable")
        product = np.zeros((self.height, dense.shape[1]), np.float32)
        for offset in range(0, np.count_nonzero(row_nnz), _ROWS_PER_STEP):
            block_rows = row_order[offset : offset + _ROWS_PER_STEP]
            block_sum = np.zeros((len(block_rows), dense.shape[1]), np.float32)
            for start, stop in zip(
                packing.bounds[: row_nnz[block_rows[0]]], packing.bounds[1:]
            ):
                entries = slice(
                    start + offset, min(start + offset + _ROWS_PER_STEP, stop)
                )
                terms = dense.take(columns[entries], axis=0)
                terms *= values[entries]
                block_sum[: len(terms)] += terms
            product[block_rows] = block_sum
        return product

    def add_gram_times(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``out`` in place, where ``A`` is this matrix."""
        used_cols, columns = np.unique(self.columns, return_inverse=True)
        order = np.argsort(columns)
        transposed = SparseMatrix(
            columns[order], self.rows[order], self.values[order], len(used_cols)
        )
        out[used_cols] += transposed.times(self.times(dense))


def make_gaussian_matrix(n_features: int, rank: int) -> np.ndarray:
    shape = (n_features, min(n_features, rank + _OVERSAMPLING))
    return np.random.default_rng(0).standard_normal(shape, np.float32)


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    test_matrix: np.ndarray,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of a matrix A and its right singular vectors as columns.

    ``gram_matmul(X)`` computes ``A.T @ A @ X`` in one pass over the rows. Each pass is a power
    iteration that moves the random ``test_matrix`` towards the dominant subspace. The last pass
    also gives the Nystrom approximation of ``A.T @ A``, which is cheap to decompose, so projecting
    A needs no extra pass.
    """
    sketch = test_matrix
    for _ in range(passes):
        basis = _thin_svd(sketch)[1]
        sketch = gram_matmul(basis)
    singular_values, vectors = _thin_svd(sketch @ _inverse_root(basis, sketch)[1])
    return singular_values[:rank], np.ascontiguousarray(vectors[:, :rank])


def _thin_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and left singular vectors of a tall matrix without copying it."""
    singular_values, transform = _inverse_root(matrix, matrix)
    return singular_values, matrix @ transform


def _inverse_root(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``sqrt(w)`` and ``V / sqrt(w)`` for eigenpairs of the symmetric ``left.T @ right``."""
    blocks = (
        slice(start, start + _ROWS_PER_STEP)
        for start in range(0, len(left), _ROWS_PER_STEP)
    )
    eigvals, eigvecs = np.linalg.eigh(
        sum(np.float64(left[rows].T) @ right[rows] for rows in blocks)
    )
    top_indices = np.flatnonzero(eigvals > _EPSILON * eigvals[-1])[::-1]
    sqrt_eigvals = np.sqrt(eigvals[top_indices])
    return sqrt_eigvals, np.float32(eigvecs[:, top_indices] / sqrt_eigvals)
