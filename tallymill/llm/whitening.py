"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Executors sum the vectors, then the cross-products of their deviations from the mean. Only those sums are collected to
the driver, which computes the components (see :mod:`tallymill.llm.symmetric_eigen`) and broadcasts the projection.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, count, forall, when, zeroifnull

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.symmetric_eigen import leading_eigenpairs
from tallymill.runtime import files
from tallymill.runtime.arrays import ArraySumAggregator, slice_batches, matrix_to_lists
from tallymill.runtime.sizes import ResultTooLargeError
from tallymill.sources.tables import Results

# A component is treated as constant if its variance is below this fraction of the largest variance, per dimension.
_ROUNDING_TOLERANCE = 4 * np.finfo(np.float64).eps
_VALUES_PER_SLICE = 2**21
_MATRIX_ROWS_PER_KEY = 64
_MODEL_FILENAME = "whitening.json"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model holding the leading principal components of ``n`` vectors.

    Vectors that are null or contain a null, NaN or infinite element are excluded from the fit and transform to null.
    Vectors are zero-padded or truncated to the fitted dimensions. Zero-variance components cannot be scaled and are
    dropped, so an empty table or a single vector yields no components. Components with equal variances form an
    arbitrary orthogonal basis of their eigenspace, which is the same for all rows.

    Attributes:
        totals: the element-wise sum of the vectors; exact for integers while it stays below 2^53.
        components: a (dimension, component) matrix of unit eigenvectors of the covariance.
        variances: the corresponding eigenvalues in descending order, with divisor ``n``.
        total_variance: the trace of the covariance.
    """

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int,
        column: str = "embedding",
        max_dimensions: int = 4096,
    ) -> WhiteningModel:
        """Fit on all valid vectors, including duplicates; use :func:`deduplicate_vectors` to count each once.

        The input is scanned three times. Each task holds a covariance matrix in memory, so vectors longer than
        ``max_dimensions`` raise :class:`ResultTooLargeError`.
        """
        valid_df = _filter_valid_vectors(df, column)
        n, n_dims = valid_df.agg(
            count("*"), zeroifnull(F.max(array_size("vector")))
        ).first()
        if n_dims > max_dimensions:
            raise ResultTooLargeError(
                f"vectors of {n_dims:,} dimensions exceed max_dimensions"
            )
        totals, covariance = (
            _compute_moments(ArraySumAggregator(valid_df), n, n_dims)
            if n_dims
            else (np.zeros(0), np.zeros((0, 0)))
        )
        variances, components = leading_eigenpairs(covariance, n_components)
        has_variance = (
            variances
            > _ROUNDING_TOLERANCE * n_dims * variances.max(initial=0)
            + _ROUNDING_TOLERANCE**2 * (totals / (n or 1)) @ totals
        )
        return cls(
            n,
            totals,
            components[:, has_variance],
            variances[has_variance],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def transform(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Add or replace ``output_column`` with each row's whitened coordinates. Requires no shuffle."""
        mean = self.totals / (self.n or 1)
        projection = self.components / np.sqrt(self.variances)
        broadcast_params = df.sparkSession.sparkContext.broadcast((mean, projection))

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            coordinates = np.vstack(
                [
                    (matrix - mean) @ projection
                    for matrix in _iter_matrix_batches(vectors, len(mean))
                ]
            )
            return matrix_to_lists(
                coordinates, nulls=vectors.is_null().to_numpy(zero_copy_only=False)
            )

        return df.withColumn(
            output_column,
            whiten(
                when(is_valid_vector(column), as_column(column).cast("array<double>"))
            ),
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty.

        On the training vectors this measures rounding error. On other vectors it measures distribution drift.
        """
        n_components = len(self.variances)
        valid_df = _filter_valid_vectors(df, column)
        if not n_components or not (n := valid_df.count()):
            return 0.0
        _, covariance = _compute_moments(
            ArraySumAggregator(self.transform(valid_df, "vector", "vector")),
            n,
            n_components,
        )
        return float(np.abs(covariance - np.eye(n_components)).max())

    def save(self, store: Results) -> None:
        """Save the model so that the same transform can be applied to new vectors."""
        store.write_text(
            _MODEL_FILENAME, json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, store: Results) -> WhiteningModel:
        """Load a model written by :meth:`save`."""
        saved = json.loads(files.read_text(store.spark, store.path(_MODEL_FILENAME)))
        totals = np.array(saved["totals"])
        variances = np.array(saved["variances"])
        components = np.reshape(saved["components"], (len(totals), len(variances)))
        return cls(saved["n"], totals, components, variances, saved["total_variance"])


def is_valid_vector(column: ColumnOrName) -> Column:
    """Return whether a vector is non-null and all its elements are finite."""
    return forall(
        as_column(column), lambda x: F.abs(x.cast("double")) < math.inf
    ).eqNullSafe(True)


def deduplicate_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Materialize the distinct valid vectors so that heavily duplicated vectors do not bias a fit."""
    distinct_df = (
        df.filter(is_valid_vector(column)).select(as_column(column)).distinct()
    )
    return Results.in_scratch(df.sparkSession, "whitening").write(
        "distinct", distinct_df
    )


def _filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_valid_vector(column)).select(
        as_column(column).cast("array<double>").alias("vector")
    )


def _compute_moments(
    aggregator: ArraySumAggregator, n: int, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and covariance. Vectors are centred before multiplying to avoid precision loss on large means."""
    totals = aggregator.run(
        lambda batch: (
            (0, matrix.sum(axis=0))
            for matrix in _iter_matrix_batches(batch["vector"], n_dims)
        ),
        n_dims,
    )[0]

    def compute_cross_products(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for matrix in _iter_matrix_batches(batch["vector"], n_dims):
            matrix -= totals / n
            yield from enumerate(
                np.split(
                    matrix.T @ matrix,
                    range(_MATRIX_ROWS_PER_KEY, n_dims, _MATRIX_ROWS_PER_KEY),
                )
            )

    row_blocks = aggregator.run(compute_cross_products, n_dims**2)
    return (
        totals,
        np.concatenate([row_blocks[key] for key in sorted(row_blocks)]).reshape(
            n_dims, n_dims
        )
        / n,
    )


def _iter_matrix_batches(vectors: pa.Array, n_dims: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, truncated or zero-padded to ``n_dims`` columns."""
    for batch in slice_batches(
        [pa.record_batch({"vector": vectors})], _VALUES_PER_SLICE // max(n_dims, 1)
    ):
        lengths = batch["vector"].value_lengths().fill_null(0).to_numpy()
        values = batch["vector"].flatten().to_numpy()
        is_present = np.arange(n_dims) < lengths[:, None]
        matrix = np.zeros((len(batch), n_dims))
        matrix[is_present] = values[
            ((lengths.cumsum() - lengths)[:, None] + np.arange(n_dims))[is_present]
        ]
        yield matrix
