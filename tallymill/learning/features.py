"""Encode table rows as scaled numeric features, bin indices and category codes for classifiers.

A categorical feature is logically one-hot encoded but stored as one code, so its cardinality can reach the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    lit,
    posexplode,
    raise_error,
    when,
)

from tallymill.functions.columns import as_column
from tallymill.functions.numbers import to_double_array, is_finite
from tallymill.functions.randomness import seeded_hash
from tallymill.learning.trees import CellLayout
from tallymill.operators.encoding import Vocabulary
from tallymill.operators.quantiles import count_values
from tallymill.operators.ranking import with_running_sums
from tallymill.runtime.arrays import lists_to_matrix, matrix_to_lists
from tallymill.runtime.parallel import run_concurrently
from tallymill.sources.tables import Results

VOCABULARY = "vocabulary"

_EDGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Problem:
    """Training columns. Each row must have a unique ``key``, no missing features, and a zero-based ``label``.

    Trees can split between any two values of a numeric feature with at most ``n_bins`` distinct values. Features with
    more are discretized into ``n_bins`` quantile bins.
    """

    key: str
    label: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    n_classes: int = 2
    n_bins: int = 256

    def __post_init__(self) -> None:
        if not self.numbers or self.n_bins < 2:
            raise ValueError(
                "at least one feature must be a number, with two bins or more"
            )


@dataclass(frozen=True)
class TrialStats:
    """Statistics for one training set: its row count, and the range and bin edges of each numeric feature."""

    n_rows: int
    lowest: Sequence[float]
    highest: Sequence[float]
    edges: Sequence[Sequence[float]]

    def scale(self, features: np.ndarray) -> np.ndarray:
        """Min-max scale features to 0..1 without clipping. A zero range is treated as 1."""
        ranges = np.subtract(self.highest, self.lowest)
        return (features - self.lowest) / np.where(ranges > 0, ranges, 1.0)

    def bin(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices. Values within rounding error of an edge go in the lower bin, regardless of scale."""
        bins = []
        for values, edges, min_value in zip(
            features.T, self.edges, self.lowest, strict=True
        ):
            min_bin_width = np.diff([min_value, *edges]).min(initial=np.inf)
            bins.append(
                np.searchsorted(np.add(edges, _EDGE_TOLERANCE * min_bin_width), values)
            )
        return np.column_stack(bins)


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted feature encoding: numeric features, then categorical features with the ``n_levels`` seen in training."""

    problem: Problem
    vocabulary: Vocabulary
    n_levels: Sequence[int]
    trials: Mapping[int, TrialStats]

    @classmethod
    def fit(cls, df: DataFrame, problem: Problem, store: Results) -> FeatureSpace:
        """Compute training statistics for each trial and write the category vocabulary to ``store``."""
        vocabulary, trial_stats = run_concurrently(
            df.sparkSession,
            lambda: Vocabulary(
                store.write(VOCABULARY, Vocabulary.fit(df, problem.categories).table)
            ),
            lambda: _compute_trial_stats(df, problem),
        )
        return cls(
            problem, vocabulary, vocabulary.sizes(problem.categories), trial_stats
        )

    @property
    def n_rows(self) -> int:
        """Total row count across all training sets."""
        return sum(stats.n_rows for stats in self.trials.values())

    @property
    def largest_trial(self) -> int:
        """Row count of the largest training set."""
        return max(stats.n_rows for stats in self.trials.values())

    @property
    def layout(self) -> CellLayout:
        """Histogram cell layout that fits every trial, with an extra cell per categorical feature for unseen levels."""
        n_edges = np.max(
            [list(map(len, stats.edges)) for stats in self.trials.values()], axis=0
        )
        return CellLayout.of([n + 1 for n in (*n_edges, *self.n_levels)], len(n_edges))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the category code columns required by :meth:`features` and :meth:`bins`."""
        return self.vocabulary.encode(df, self._codes)

    def features(self) -> Column:
        """Build the ``features`` column: numeric values scaled per trial, then category codes (NaN if unseen)."""
        return self._encode(TrialStats.scale, [np.nan] * len(self.n_levels)).alias(
            "features"
        )

    def bins(self) -> Column:
        """Build the ``bins`` column of per-feature bin indices. Scaling preserves order, so trees do not need it."""
        return (
            self._encode(TrialStats.bin, self.n_levels).cast("array<int>").alias("bins")
        )

    def examples(self, df: DataFrame, inputs: Column, seed: int) -> DataFrame:
        """Return training examples with each row's ``trial``, seeded ``hash``, validated ``label`` and ``inputs``."""
        row_hash = seeded_hash(seed, "example", self.problem.key)
        label = as_column(self.problem.label).cast("int")
        max_label = self.problem.n_classes - 1
        validated = when(label.between(0, max_label), label).otherwise(
            raise_error(f"labels must be 0 to {max_label}")
        )
        return self.with_codes(df).select(
            "trial", row_hash.alias("hash"), validated.alias("label"), inputs
        )

    @property
    def _codes(self) -> dict[str, str]:
        return {
            name: f"_code_{index}" for index, name in enumerate(self.problem.categories)
        }

    def _encode(
        self, transform: Callable[..., np.ndarray], unseen_codes: Sequence[float]
    ) -> Column:
        n_numeric = len(self.problem.numbers)
        trial_stats = self.trials

        @arrow_udf("array<double>")
        def encode(trials: pa.Array, values: pa.Array) -> pa.Array:
            trials = trials.to_numpy()
            values = lists_to_matrix(values, n_numeric).copy()
            if not np.isfinite(values).all():
                raise ValueError(
                    "a feature is missing; screen or impute such rows first"
                )
            for trial in trial_stats.keys() & set(np.unique(trials)):
                values[trials == trial] = transform(
                    trial_stats[trial], values[trials == trial]
                )
            return matrix_to_lists(values)

        codes = map(
            coalesce, self._codes.values(), (lit(float(code)) for code in unseen_codes)
        )
        return concat(
            encode("trial", to_double_array(self.problem.numbers)), array(*codes)
        )


def _compute_trial_stats(df: DataFrame, problem: Problem) -> dict[int, TrialStats]:
    """Compute statistics for each trial. Bins use exact ranks, so they are independent of partitioning."""
    keys = ["trial", "number"]
    values = df.select(
        "trial", posexplode(to_double_array(problem.numbers)).alias("number", "value")
    )
    counts = count_values(values.filter(is_finite("value")), keys).withColumn(
        "one", lit(1)
    )
    sums = {"last_rank": "n_values", "place": "one"}
    totals = {"n": "n_values", "n_distinct": "one"}
    quantile_bin = floor(
        problem.n_bins * (col("last_rank") - col("n_values") / 2) / col("n")
    )
    bin_id = when(col("n_distinct") <= problem.n_bins, col("place")).otherwise(
        quantile_bin
    )
    bounds = F.min("value").alias("lo"), F.max("value").alias("hi")
    bins_df = (
        with_running_sums(counts, ["value"], sums, keys, totals)
        .groupBy(*keys, bin_id, "n")
        .agg(*bounds)
    )
    trial_stats = {}
    for trial, trial_bins in groupby(sorted(bins_df.collect()), lambda row: row.trial):
        bins_by_feature = [
            list(bins) for _, bins in groupby(trial_bins, lambda row: row.number)
        ]
        trial_stats[trial] = TrialStats(
            n_rows=bins_by_feature[0][0].n,
            lowest=[bins[0].lo for bins in bins_by_feature],
            highest=[bins[-1].hi for bins in bins_by_feature],
            edges=[
                [(lower.hi + upper.lo) / 2 for lower, upper in pairwise(bins)]
                for bins in bins_by_feature
            ],
        )
    return trial_stats
