"""The leading eigenpairs of a small symmetric matrix (Golub and Van Loan, *Matrix Computations*, sections 8.3 and 8.4).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then isolates the requested
eigenvalues, and inverse iteration computes their eigenvectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_SMALLEST_PIVOT = 1e-290
_BISECTIONS = 110
_INVERSE_ITERATIONS = 4
# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors must be orthogonalised.
_CLUSTER_GAP = 1e-3


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order and their unit eigenvectors as columns, with largest-magnitude entry positive."""

    values: np.ndarray
    vectors: np.ndarray


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and its off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return float(
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diagonal_entry, off_diagonal_squared in zip(
            self.diagonal, [0.0, *self.beside**2], strict=True
        ):
            pivots = diagonal_entry - shifts - off_diagonal_squared / pivots
            pivots[np.abs(pivots) < _SMALLEST_PIVOT] = _SMALLEST_PIVOT
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, n: int) -> np.ndarray:
        """Return the ``n`` largest eigenvalues in descending order, each bisected to machine precision."""
        n_smaller = len(self.diagonal) - 1 - np.arange(n)
        low = np.full(n, -2 * self.norm)
        high = np.full(n, 2 * self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            if not ((low < middle) & (middle < high)).any():
                break
            is_too_high = self.count_below(middle) > n_smaller
            low = np.where(is_too_high, low, middle)
            high = np.where(is_too_high, middle, high)
        return low

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Return orthonormal eigenvector columns for eigenvalues in descending order, including repeated ones."""
        vectors = np.random.default_rng(0).uniform(
            -1, 1, (len(values), len(self.diagonal))
        )
        cluster_start = 0
        for index, value in enumerate(values):
            if index and values[index - 1] - value > _CLUSTER_GAP * self.norm:
                cluster_start = index
            cluster_basis = vectors[cluster_start:index]
            vector = vectors[index]
            for _ in range(_INVERSE_ITERATIONS):
                # Perturb the shift so that all eigenvectors of a repeated eigenvalue are amplified equally.
                vector = self._solve_shifted(value + 10 * _EPSILON * self.norm, vector)
                # Orthogonalise twice: one pass can cancel nearly all of the vector; a second removes rounding error.
                for _ in range(2):
                    vector -= (cluster_basis @ vector) @ cluster_basis
                vector /= np.linalg.norm(vector)
            vectors[index] = vector
        return vectors.T

    def _solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting.

        Each row is stored as three entries starting at the diagonal, followed by its right-hand side.
        """
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs_values = rhs.tolist()
        upper = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs_values[0])
        for i in range(1, len(diagonal)):
            next_row = (
                off_diagonal[i - 1],
                diagonal[i],
                off_diagonal[i],
                rhs_values[i],
            )
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            factor = next_row[0] / row[0] if row[0] else 0.0
            row = (
                next_row[1] - factor * row[1],
                next_row[2] - factor * row[2],
                0.0,
                next_row[3] - factor * row[3],
            )

        reversed_solution = [0.0, 0.0]
        min_pivot = _EPSILON * (self.norm or 1.0)
        for pivot, superdiag1, superdiag2, rhs_value in reversed([*upper, row]):
            divisor = math.copysign(max(abs(pivot), min_pivot), pivot)
            reversed_solution.append(
                (
                    rhs_value
                    - superdiag1 * reversed_solution[-1]
                    - superdiag2 * reversed_solution[-2]
                )
                / divisor
            )
        return np.array(reversed_solution[:1:-1])


def leading_eigenpairs(matrix: np.ndarray, n: int) -> Eigenpairs:
    """Return the ``n`` largest eigenvalues of a symmetric matrix and their eigenvectors, or all if it has fewer."""
    if not len(matrix):
        return Eigenpairs(np.zeros(0), np.zeros((0, 0)))
    scale = np.abs(matrix).max() or 1.0
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    values = tridiagonal.largest_eigenvalues(min(n, len(matrix)))
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
    )
    return Eigenpairs(scale * values, vectors * np.sign(largest_entries))


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the Householder vectors used in the reduction.

    Each reflection zeroes one column below the subdiagonal and acts on the last ``len(reflector)`` coordinates.
    """
    work, reflectors = matrix.astype(np.float64), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        reflector = subcolumn.copy()
        subcolumn[0] = -math.copysign(math.hypot(*subcolumn), subcolumn[0])
        reflector[0] -= subcolumn[0]
        reflector /= math.hypot(*reflector)
        update_vector = submatrix @ reflector
        update_vector -= (reflector @ update_vector) * reflector
        submatrix -= np.column_stack([reflector, update_vector]) @ (
            2 * np.array([update_vector, reflector])
        )
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors
