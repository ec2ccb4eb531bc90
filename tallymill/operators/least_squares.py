"""Least squares regression from sums of cross-products.

For rows z = (1, features..., target), the Gram matrix (the sum of z z') determines the fit and its errors. These sums
are additive, so one aggregation serves every group, fold, prefix or resample, and only the sums leave the executors.
Each matrix is stored as an array holding its upper triangle. Values are centred to preserve precision when features
differ in scale by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, covar_pop, expr, lit

from tallymill.functions.columns import quoted
from tallymill.runtime.arrays import lists_to_matrix, matrix_to_lists

# Features are considered collinear if their correlation matrix has an eigenvalue below this threshold.
_RANK_TOLERANCE = 1e-11

_ERRORS_SCHEMA = "struct<n: bigint, sse: double, sst: double>"
_FIT_SCHEMA = (
    f"coefficients array<double>, train {_ERRORS_SCHEMA}, test {_ERRORS_SCHEMA}"
)


class FitErrors(NamedTuple):
    """Row count, residual sum of squares and total sum of squares for each fit."""

    n: np.ndarray
    sse: np.ndarray
    sst: np.ndarray

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one struct per fit, replacing NaN with null."""
        return pa.StructArray.from_arrays(
            [pa.array(metric, from_pandas=True) for metric in self], self._fields
        )


def n_sums(n_variables: int) -> int:
    """Return the length of the cross-product array for a constant and ``n_variables`` variables."""
    return (n_variables + 1) * (n_variables + 2) // 2


def sum_of_products(columns: Sequence[str]) -> Column:
    """Build an aggregate expression that sums the cross-products of a constant and ``columns``."""
    pairs = combinations_with_replacement(["1D", *map(quoted, columns)], 2)
    return expr(
        f"array({', '.join(f'sum({first} * {second})' for first, second in pairs)})"
    )


def sum_of_products_about_mean(variables: Sequence[Column]) -> Column:
    """Compute :func:`sum_of_products` centred on each group's mean, in a single pass."""
    n = count("*").cast("double")
    has_variance = [
        (F.min(variable) < F.max(variable)).cast("double") for variable in variables
    ]
    pairs = combinations_with_replacement(range(len(variables)), 2)
    scatter = (
        covar_pop(variables[i], variables[j]) * n * has_variance[i] * has_variance[j]
        for i, j in pairs
    )
    return array(n, *[lit(0.0)] * len(variables), *scatter)


def row_products(variables: np.ndarray) -> np.ndarray:
    """Return the cross-products of each matrix row, in the same order as :func:`sum_of_products`."""
    with_constant = np.column_stack([np.ones(len(variables)), variables])
    i, j = np.triu_indices(with_constant.shape[1])
    return with_constant[:, i] * with_constant[:, j]


def to_matrices(sums: np.ndarray, n_variables: int) -> np.ndarray:
    """Unpack upper triangles into symmetric matrices. Null sums from an empty set of rows become zeros."""
    matrices = np.empty((len(sums), n_variables + 1, n_variables + 1))
    i, j = np.triu_indices(n_variables + 1)
    matrices[:, i, j] = matrices[:, j, i] = np.where(np.isnan(sums[:, :1]), 0.0, sums)
    return matrices


def get_sum_indices(n_variables: int, selected: Sequence[int]) -> list[int]:
    """Return the indices of the ``selected`` variables' sums in the cross-product array for all ``n_variables``."""
    index_matrix = to_matrices(np.arange(n_sums(n_variables))[None], n_variables)[0]
    with_constant = [0, *(index + 1 for index in selected)]
    return [
        int(index_matrix[pair])
        for pair in combinations_with_replacement(with_constant, 2)
    ]


def solve(matrices: np.ndarray) -> np.ndarray:
    """Return the intercept and slopes that predict each Gram matrix's last variable, or NaN if they are not unique."""
    n, means, scatter = _compute_moments(matrices)
    n_slopes = means.shape[1] - 1
    centred_ss = np.diagonal(scatter, axis1=1, axis2=2)[:, :-1]
    raw_ss = np.diagonal(matrices, axis1=1, axis2=2)[:, 1:-1]
    full_rank = (
        (n > n_slopes)
        & np.isfinite(scatter).all(axis=(1, 2))
        & (centred_ss > _RANK_TOLERANCE * raw_ss).all(1)
    )

    scale = np.sqrt(np.where(full_rank[:, None], centred_ss, 1.0))
    correlation = scatter[:, :-1, :-1] / (scale[:, :, None] * scale[:, None, :])
    correlation[~full_rank] = np.eye(n_slopes)
    full_rank &= (np.linalg.eigvalsh(correlation) > _RANK_TOLERANCE).all(axis=1)
    correlation[~full_rank] = np.eye(n_slopes)

    slopes = (
        np.linalg.solve(correlation, (scatter[:, :-1, -1] / scale)[:, :, None])[:, :, 0]
        / scale
    )
    intercept = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    return np.where(full_rank[:, None], np.column_stack([intercept, slopes]), np.nan)


def compute_errors(matrices: np.ndarray, solutions: np.ndarray) -> FitErrors:
    """Evaluate each solution against its Gram matrix, which may come from training or held-out data."""
    n, means, scatter = _compute_moments(matrices)
    residual_coefs = np.column_stack([-solutions[:, 1:], np.ones(len(solutions))])
    bias = (residual_coefs * means).sum(axis=1) - solutions[:, 0]
    sse = (
        np.einsum("fi,fij,fj->f", residual_coefs, scatter, residual_coefs) + n * bias**2
    )
    sst = np.where(
        scatter[:, -1, -1] > _RANK_TOLERANCE * matrices[:, -1, -1],
        scatter[:, -1, -1],
        0.0,
    )
    return FitErrors(n.round().astype(np.int64), np.maximum(sse, 0.0), sst)


def uncentre_coefficients(solutions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Convert solutions fitted on centred data to coefficients for the original variables."""
    intercept = (
        solutions[:, 0]
        + centres[..., -1]
        - (solutions[:, 1:] * centres[..., :-1]).sum(axis=1)
    )
    return np.column_stack([intercept, solutions[:, 1:]])


def fit_from_sums(
    n_variables: int, centre: Column, train: Column, test: Column | None = None
) -> Column:
    """Fit one least squares model per row of cross-product sums, on the executors.

    Returns a struct of ``coefficients`` and the ``train`` and ``test`` errors (``n``, ``sse``, ``sst``).
    Coefficients and ``sse`` are null where the fit is not unique.
    """

    @arrow_udf(_FIT_SCHEMA)
    def fit_batch(
        centres: pa.Array, train_sums: pa.Array, test_sums: pa.Array
    ) -> pa.Array:
        width = n_sums(n_variables)
        gram_matrices = [
            to_matrices(lists_to_matrix(sums, width), n_variables)
            for sums in (train_sums, test_sums)
        ]
        solutions = solve(gram_matrices[0])
        coefficients = uncentre_coefficients(
            solutions, lists_to_matrix(centres, n_variables)
        )
        errors = (
            compute_errors(matrices, solutions).to_arrow() for matrices in gram_matrices
        )
        columns = [
            matrix_to_lists(coefficients, nulls=np.isnan(solutions[:, 0])),
            *errors,
        ]
        return pa.StructArray.from_arrays(columns, ["coefficients", "train", "test"])

    return fit_batch(centre, train, train if test is None else test)


def _compute_moments(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, totals = matrices[:, 0, 0], matrices[:, 0, 1:]
    means = totals / np.maximum(n, 1.0)[:, None]
    return n, means, matrices[:, 1:, 1:] - totals[:, :, None] * means[:, None, :]
