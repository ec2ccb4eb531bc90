"""Exact-size folds, splits and resamples. Each requires a unique ``key`` and is deterministic given the key and seed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tallymill.functions.numbers import floor_div
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.operators.joins import join_null_safe
from tallymill.operators.ranking import HashOrder, with_hash_position
from tallymill.runtime.scratch import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class SplitScheme:
    """Holdout percentages and the rounding rule for a train/validation/test split.

    By default the test size is rounded up, then the validation size is computed from the remaining rows and rounded
    up. With ``test_takes_rest``, the training and validation sizes are rounded down instead.
    """

    validation_percent: int
    test_percent: int
    test_takes_rest: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.validation_percent, self.test_percent) < 0
            or self.validation_percent + self.test_percent >= 100
        ):
            raise ValueError(
                "held-out percentages must not be negative and must leave rows to train on"
            )

    def cuts(self, n_rows: int) -> tuple[int, int]:
        """Return the split boundaries for ``n_rows`` as ``(n_train, n_train + n_validation)``."""
        if self.test_takes_rest:
            n_train = (
                n_rows * (100 - self.validation_percent - self.test_percent) // 100
            )
            return n_train, n_train + n_rows * self.validation_percent // 100
        n_train_val = n_rows - math.ceil(Fraction(n_rows * self.test_percent, 100))
        n_validation = math.ceil(
            Fraction(n_train_val * self.validation_percent, 100 - self.test_percent)
        )
        return n_train_val - n_validation, n_train_val


def split_rows(
    df: DataFrame, key: str, scheme: SplitScheme, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``subset`` column: train, validation or test. The split is not stratified and does not shuffle the rows."""
    return df.withColumn("subset", _build_subset_columns(df, key, [scheme], seed)[0])


def split_rows_by_schemes(
    df: DataFrame,
    key: str,
    schemes: Mapping[str, SplitScheme],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split as in :func:`split_rows` for each named ``scheme``, using the same random order for all of them."""
    subsets = zip(
        schemes,
        _build_subset_columns(df, key, list(schemes.values()), seed),
        strict=True,
    )
    assignments = (
        struct(lit(name).alias("scheme"), subset.alias("subset"))
        for name, subset in subsets
    )
    return df.select("*", inline(array(*assignments)))


def assign_repeated_folds(
    df: DataFrame, key: str, n_folds: int, n_repetitions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a ``fold`` per ``repetition`` for repeated k-fold cross-validation.

    Each repetition uses a new random order, in which ``position`` runs from 1 to ``n_rows``. Folds are contiguous
    ranges of positions, and the first ``n_rows % n_folds`` folds have one extra row.
    """
    repeated_df = df.withColumn(
        "repetition", explode(sequence(lit(1), lit(n_repetitions)))
    )
    ranked_df = with_hash_position(
        repeated_df,
        seeded_hash(seed, "folds", "repetition", key),
        key,
        by=["repetition"],
    )
    offset = col("position") - 1
    n_large_folds = col("n_rows") % n_folds
    size = floor_div(col("n_rows"), n_folds)
    small_fold_index = floor_div(offset - n_large_folds, greatest(size, lit(1)))
    fold_index = when(
        offset < n_large_folds * (size + 1), floor_div(offset, size + 1)
    ).otherwise(small_fold_index)
    return ranked_df.withColumn("fold", (fold_index + 1).cast("int"))


def fold_size(fold: Column, n_rows: Column, n_folds: int) -> Column:
    """Return the number of rows that :func:`assign_repeated_folds` assigns to ``fold``."""
    return floor_div(n_rows, n_folds) + (fold <= n_rows % n_folds).cast("long")


def assign_stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column so that fold sizes differ by at most one, both overall and within each label.

    Rows are ordered by label, then randomly within each label, and assigned to folds round-robin.
    """
    ranked_df = with_hash_position(
        df, seeded_hash(seed, "strata", key), key, by, strata=[label]
    )
    return ranked_df.withColumn(
        "fold", ((col("position") - 1) % n_folds + 1).cast("int")
    ).drop("position", "n_rows")


def resample_counts(
    df: DataFrame,
    key: str,
    n_replicates: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per bootstrap ``replicate``, with its sample count in ``times_drawn``.

    A group of n rows is sampled exactly n times with replacement: each row generates one draw by hashing to a
    position. Draws are aggregated by position before the join.
    """
    ranked_df = materialize(
        with_hash_position(df, seeded_hash(seed, "urn", key), key, by)
    )
    repeated_df = ranked_df.withColumn(
        "replicate", explode(sequence(lit(1), lit(n_replicates)))
    )
    draw = pmod(seeded_hash(seed, "draw", *by, "replicate", key), "n_rows") + 1
    counts_df = repeated_df.groupBy(*by, "replicate", draw.alias("position")).agg(
        F.count("*").alias("times_drawn")
    )
    joined_df = join_null_safe(
        repeated_df, counts_df, [*by, "replicate", "position"], "left"
    )
    return joined_df.select(
        "replicate", *df.columns, coalesce("times_drawn", lit(0)).alias("times_drawn")
    )


def _build_subset_columns(
    df: DataFrame, key: str, schemes: Sequence[SplitScheme], seed: int
) -> list[Column]:
    order = HashOrder(df, seeded_hash(seed, "split", key), key)
    boundaries = [scheme.cuts(order.n_rows) for scheme in schemes]
    in_first_n = order.among_first({count for pair in boundaries for count in pair})
    return [
        when(in_first_n[a], TRAIN).when(in_first_n[b], VALIDATION).otherwise(TEST)
        for a, b in boundaries
    ]
