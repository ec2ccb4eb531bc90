"""Support vector classifiers trained with Newton's method, using distributed aggregation of derivatives.

The decision function is a combination of kernels centred on a fixed number of training rows, the landmarks (Williams
and Seeger 2001), so its size is independent of row count and category cardinality. The cubic kernel also has an exact
solver (see :mod:`tallymill.learning.cubic`). Each pass over the data runs one iteration for every candidate in every
trial (see :mod:`tallymill.learning.hinge`).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.learning import cubic
from tallymill.learning.features import FeatureSpace
from tallymill.learning.hinge import Descent, Stage
from tallymill.learning.scoring import apply_parts
from tallymill.operators.ranking import top_n_per_group
from tallymill.runtime.arrays import (
    ArraySumAggregator,
    slice_batches,
    lists_to_matrix,
    split_by_key,
)
from tallymill.runtime.parallel import estimate_num_partitions
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import create_small_df

KERNELS = ("linear", "rbf", "poly", "sigmoid")

_SCHEDULE = (Stage(0.5, 0.03), Stage(0.1, 0.03), Stage(0.02, 0.001))
_MODEL_PARTS_SCHEMA = (
    "trial int, candidate int, landmarks array<double>, coefficients array<double>"
)
_EXACT_WORK_PER_ROW = 10
# All fits that share a kernel reuse its design matrix, so keep it small enough for the CPU cache.
_ROWS_PER_DESIGN_MATRIX = 2500


@dataclass
class PairwiseTerms:
    """Cached dot products and distances between rows and landmarks, shared across kernels.

    Vectors hold ``n_numbers`` numeric features, then category codes. Equal codes add 1 to a dot product, as if one-hot.
    """

    rows: np.ndarray
    landmarks: np.ndarray
    n_numbers: int

    @cached_property
    def products(self) -> np.ndarray:
        """The (landmark, row) dot products."""
        products = (
            self.landmarks[:, : self.n_numbers] @ self.rows[:, : self.n_numbers].T
        )
        for column in range(self.n_numbers, self.rows.shape[1]):
            products += self.landmarks[:, [column]] == self.rows[:, column].copy()
        return products

    @cached_property
    def closeness(self) -> np.ndarray:
        """The negated (landmark, row) squared distances."""
        return 2 * self.products - np.add.outer(
            self._squares(self.landmarks), self._squares(self.rows)
        )

    def _squares(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors[:, : self.n_numbers] ** 2).sum(axis=1) + np.isfinite(
            vectors[:, self.n_numbers :]
        ).sum(axis=1)


class Kernel(NamedTuple):
    """Kernel function of the dot product s or distance d: s, exp(-gamma d^2), (gamma s)^3 or tanh(gamma s)."""

    name: str
    gamma: float
    n_landmarks: int
    n_numbers: int

    def design(self, terms: PairwiseTerms) -> np.ndarray:
        """Build the design matrix: one column of kernel values per landmark, then an intercept column of ones."""
        design_t = np.empty((len(terms.landmarks) + 1, len(terms.rows)))
        values, design_t[-1] = design_t[:-1], 1
        np.multiply(
            terms.closeness if self.name == "rbf" else terms.products,
            self.gamma,
            out=values,
        )
        if self.name == "rbf":
            np.exp(values, out=values)
        elif self.name == "poly":
            values *= values * values
        elif self.name == "sigmoid":
            np.tanh(values, out=values)
        return design_t.T

    def penalty(self, landmarks: np.ndarray) -> np.ndarray:
        """Return the regularization matrix for the decision function's squared norm. The intercept is unpenalized."""
        gram = self.design(PairwiseTerms(landmarks, landmarks, self.n_numbers))[:, :-1]
        if self.name == "sigmoid":
            # The sigmoid kernel has negative eigenvalues, which would make the objective unbounded below.
            eigenvalues, eigenvectors = np.linalg.eigh(gram)
            gram = (eigenvectors * np.abs(eigenvalues)) @ eigenvectors.T
        return np.pad(gram, (0, 1))


@dataclass(frozen=True)
class SupportVectors:
    """Hyperparameters for a binary support vector classifier. The score is the signed decision value.

    Attributes:
        n_landmarks: number of kernel terms in the decision function; all rows still contribute to the loss. The linear
            kernel is exact if this is at least the number of numeric features plus category levels. None selects the
            exact cubic solver, suitable for up to about thirty numeric features or a few hundred levels.
        max_passes: maximum number of passes over the data before an unconverged fit raises ``ConvergenceError``.
    """

    c: float = 1.0
    gamma: float = 1.0
    kernel: str = "rbf"
    n_landmarks: int | None = 100
    max_passes: int = 200

    def __post_init__(self) -> None:
        values = self.c, self.gamma, self.n_landmarks, self.max_passes
        if (
            self.kernel not in KERNELS
            or min(value for value in values if value is not None) <= 0
        ):
            raise ValueError(
                f"settings must be positive and the kernel one of {KERNELS}: {self}"
            )
        if self.n_landmarks is None and self.kernel != "poly":
            raise ValueError("only the cubic kernel can do without landmarks")

    def function(self, n_numeric: int) -> Kernel:
        """Return the kernel. The linear kernel ignores gamma, so candidates differing only in gamma share a fit."""
        return Kernel(
            self.kernel,
            1.0 if self.kernel == "linear" else self.gamma,
            self.n_landmarks,
            n_numeric,
        )


class _FitState(NamedTuple):
    trial: int
    kernel: Kernel
    c: float
    landmarks: np.ndarray
    descent: Descent


def fit(
    df: DataFrame,
    space: FeatureSpace,
    candidates: Mapping[int, SupportVectors],
    seed: int,
) -> DataFrame:
    """Train all candidates and return one model part per trial and candidate."""
    examples = space.examples(df, space.features(), seed)
    parts = []
    if approximate := {
        candidate: settings
        for candidate, settings in candidates.items()
        if settings.n_landmarks
    }:
        parts += _fit_on_landmarks(examples, space, approximate)
    if exact := {
        candidate: settings
        for candidate, settings in candidates.items()
        if not settings.n_landmarks
    }:
        parts += _fit_exact(examples, space, exact)
    return create_small_df(df.sparkSession, parts, _MODEL_PARTS_SCHEMA)


def score(
    df: DataFrame,
    keep_cols: Sequence[str],
    space: FeatureSpace,
    parts: DataFrame,
    candidates: Mapping[int, SupportVectors],
) -> DataFrame:
    """Return ``keep_cols`` for each row, with each ``candidate``'s ``score`` and ``prediction``."""
    n_columns = space.layout.n_columns
    n_numeric = len(space.problem.numbers)
    has_exact = any(settings.n_landmarks is None for settings in candidates.values())
    feature_map = (
        cubic.CubicFeatures.of(n_numeric, space.n_levels) if has_exact else None
    )

    def compute_decisions(
        vectors: pa.Array, trial_parts: Sequence[SimpleNamespace]
    ) -> dict[int, np.ndarray]:
        features = lists_to_matrix(vectors, n_columns)
        terms_cache = {}
        designs = {}
        decisions = {}
        for part in trial_parts:
            kernel = candidates[part.candidate].function(n_numeric)
            if kernel.n_landmarks is None:
                decisions[part.candidate] = feature_map.decide(
                    features, part.coefficients
                )[:, None]
                continue
            if kernel not in designs:
                terms = PairwiseTerms(
                    features, part.landmarks.reshape(-1, n_columns), n_numeric
                )
                designs[kernel] = kernel.design(
                    terms_cache.setdefault(part.landmarks.tobytes(), terms)
                )
            decisions[part.candidate] = designs[kernel] @ part.coefficients[:, None]
        return decisions

    decision = col("outputs")[0]
    scored = apply_parts(
        df.select("trial", *keep_cols, space.features()),
        "features",
        parts,
        ["trial"],
        compute_decisions,
    )
    return scored.withColumns(
        {"score": decision, "prediction": (decision > 0).cast("int")}
    )


def _fit_on_landmarks(
    examples: DataFrame, space: FeatureSpace, candidates: Mapping[int, SupportVectors]
) -> Iterator[tuple]:
    n_columns = space.layout.n_columns
    sort_keys = ["trial", "hash"]
    n_partitions = estimate_num_partitions(
        examples.sparkSession, space.n_rows, work_per_row=len(candidates)
    )
    examples = materialize(
        examples.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            sort_keys
        )
    )
    sampled = _sample_landmarks(
        examples,
        n_columns,
        max(settings.n_landmarks for settings in candidates.values()),
    )

    # Deduplicate identical landmark arrays so that each is serialized only once per pass.
    equivalents = _get_equivalent_settings(candidates)
    distinct_landmarks = {}
    fits = {}
    n_features = len(space.problem.numbers) + sum(space.n_levels)
    for trial, (settings, _) in product(space.trials, equivalents.values()):
        use_basis = settings.kernel == "linear" and n_features <= settings.n_landmarks
        landmarks = (
            _unit_vectors(space)
            if use_basis
            else sampled[trial][: settings.n_landmarks]
        )
        landmarks = distinct_landmarks.setdefault(landmarks.tobytes(), landmarks)
        optimizer = Descent(
            str(settings),
            _SCHEDULE,
            settings.max_passes,
            [np.zeros(len(landmarks) + 1)],
        )
        kernel = settings.function(len(space.problem.numbers))
        fits[trial, settings] = _FitState(
            trial, kernel, settings.c, landmarks, optimizer
        )

    aggregator = ArraySumAggregator(examples)
    while active_fits := [state for state in fits.values() if not state.descent.done]:
        _run_newton_step(aggregator, active_fits, n_columns)
    for trial, (candidate, (settings, scale)) in product(
        space.trials, equivalents.items()
    ):
        landmarks = fits[trial, settings].landmarks
        coefficients = fits[trial, settings].descent.best
        yield trial, candidate, landmarks.ravel(), np.append(
            coefficients[:-1] / scale, coefficients[-1]
        )


def _get_equivalent_settings(
    candidates: Mapping[int, SupportVectors],
) -> dict[int, tuple[SupportVectors, float]]:
    """Map each candidate to equivalent settings to fit, and the ratio of its kernel to the fitted kernel.

    Scaling a kernel gives the same decisions as scaling ``c``, so all cubic candidates can share one gamma.
    """
    gammas, cache, equivalents = {}, {}, {}
    for candidate, svm in candidates.items():
        gamma = (
            gammas.setdefault(svm.kernel, svm.gamma)
            if svm.kernel in ("linear", "poly")
            else svm.gamma
        )
        scale = (svm.gamma / gamma) ** 3 if svm.kernel == "poly" else 1
        settings = replace(svm, c=svm.c * scale, gamma=gamma)
        equivalents[candidate] = (
            cache.setdefault(
                replace(settings, c=float(f"{settings.c:.13g}")), settings
            ),
            scale,
        )
    return equivalents


def _fit_exact(
    examples: DataFrame, space: FeatureSpace, candidates: Mapping[int, SupportVectors]
) -> Iterator[tuple]:
    """Fit exact cubic models. Sorting by category limits level combinations per task; the hash splits skewed keys."""
    feature_map = cubic.CubicFeatures.of(len(space.problem.numbers), space.n_levels)
    columns_by_cardinality = feature_map.n_numbers + np.argsort(
        np.negative(space.n_levels), kind="stable"
    )
    sort_keys = [
        "trial",
        *(col("features")[column] for column in columns_by_cardinality.tolist()),
        "hash",
    ]
    n_partitions = estimate_num_partitions(
        examples.sparkSession, space.n_rows, _EXACT_WORK_PER_ROW * len(candidates)
    )
    aggregator = ArraySumAggregator(
        materialize(
            examples.repartitionByRange(
                max(n_partitions, 2), *sort_keys
            ).sortWithinPartitions(sort_keys)
        )
    )

    fits = {
        (trial, candidate): cubic.CubicFit.start(
            trial, settings.c, settings.gamma, settings.max_passes, feature_map
        )
        for trial, (candidate, settings) in product(space.trials, candidates.items())
    }
    while active_fits := [state for state in fits.values() if not state.descent.done]:
        cubic.advance(aggregator, active_fits, feature_map)
    return ((*key, [], state.descent.best) for key, state in fits.items())


def _unit_vectors(space: FeatureSpace) -> np.ndarray:
    """Return one standard basis vector per numeric feature and per category level."""
    column_values = [*([1] for _ in space.problem.numbers), *map(range, space.n_levels)]
    origin = [0.0] * len(space.problem.numbers) + [np.nan] * len(space.n_levels)
    return np.array(
        [
            [*origin[:i], x, *origin[i + 1 :]]
            for i, values in enumerate(column_values)
            for x in values
        ]
    )


def _sample_landmarks(
    examples: DataFrame, n_columns: int, n_landmarks: int
) -> dict[int, np.ndarray]:
    sampled = (
        top_n_per_group(examples, ["trial"], ["hash"], n_landmarks)
        .toArrow()
        .sort_by("rank")
    )
    trials = sampled["trial"].to_numpy()
    features = lists_to_matrix(sampled["features"], n_columns)
    return {trial: features[trials == trial] for trial in set(trials.tolist())}


def _run_newton_step(
    aggregator: ArraySumAggregator, fits: Sequence[_FitState], n_columns: int
) -> None:
    """Aggregate each fit's loss, gradient and Hessian at its latest iterate, then solve for the next Newton step."""
    fit_groups = defaultdict(dict)
    for index, state in enumerate(fits):
        fit_groups[state.trial].setdefault(state.kernel, []).append(index)

    def compute_derivatives(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for (trial,), rows in split_by_key(batch, ["trial"]):
            for chunk in (
                slice_batches([rows], _ROWS_PER_DESIGN_MATRIX)
                if trial in fit_groups
                else ()
            ):
                yield from evaluate_chunk(
                    trial,
                    lists_to_matrix(chunk["features"], n_columns),
                    2.0 * chunk["label"].to_numpy() - 1,
                )

    def evaluate_chunk(
        trial: int, features: np.ndarray, signed_labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        terms_cache = {}
        for kernel, indices in fit_groups[trial].items():
            terms = PairwiseTerms(
                features, fits[indices[0]].landmarks, kernel.n_numbers
            )
            design = kernel.design(
                terms_cache.setdefault(terms.landmarks.tobytes(), terms)
            )
            upper_mask = _upper_triangle_mask(design.shape[1])
            for index in indices:
                # All fits start from zero, so those sharing a kernel have the same sums on the first pass.
                if index == indices[0] or len(fits[index].descent.path) > 1:
                    loss, gradient, hessian = fits[index].descent.derivatives(
                        design, signed_labels
                    )
                yield index, np.concatenate([[loss], gradient, hessian[upper_mask]])

    def solve_newton_step(index: int, totals: np.ndarray) -> np.ndarray:
        _, kernel, c, landmarks, optimizer = fits[index]
        coefs = optimizer.path[-1]
        penalty = kernel.penalty(landmarks)
        loss, loss_gradient, triangle = np.split(c * totals, [1, 1 + len(coefs)])
        loss_hessian = np.empty_like(penalty)
        loss_hessian[_upper_triangle_mask(len(coefs))] = loss_hessian.T[
            _upper_triangle_mask(len(coefs))
        ] = triangle
        gradient = penalty @ coefs + loss_gradient
        hessian = penalty + loss_hessian
        # Landmarks may be duplicates, so add a small ridge term to keep the Hessian nonsingular.
        step = -np.linalg.solve(
            hessian + np.diag(1e-12 * hessian.diagonal() + 1e-300), gradient
        )
        return np.concatenate(
            [loss + coefs @ penalty @ coefs / 2, [-gradient @ step], step]
        )

    n_elements = sum((len(state.landmarks) + 3) ** 2 // 2 for state in fits)
    for index, result in aggregator.run(
        compute_derivatives, n_elements, solve_newton_step
    ).items():
        fits[index].descent.update(result[0], result[1], result[2:])


def _upper_triangle_mask(size: int) -> np.ndarray:
    return ~np.tri(size, k=-1, dtype=bool)
