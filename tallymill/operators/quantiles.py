"""Per-group quantiles of the non-null ``value`` column.

Spark's ``percentile`` holds all of a group's distinct values in one buffer. This module instead aggregates rows to
value counts in a single scan, then ranks the distinct values across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tallymill.functions.aggregates import has_multiple_values
from tallymill.functions.quantile_rules import RankRule, interpolate, linear_rank
from tallymill.operators.cleaning import BY_COLUMN
from tallymill.operators.ranking import with_running_sums
from tallymill.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(
    values: DataFrame, by: Sequence[str] = BY_COLUMN, weight: str | None = None
) -> DataFrame:
    """Count each distinct ``value`` per group as ``n_values`` and materialize the result.

    Rows are weighted by the ``weight`` column, if given. Duplicates are aggregated before the shuffle, so frequent
    values do not cause skew.
    """
    return materialize(
        values.groupBy(*by, "value").agg(
            (F.sum(weight) if weight else count("*")).alias("n_values")
        )
    )


def rank_counts(counts: DataFrame, by: Sequence[str] = BY_COLUMN) -> DataFrame:
    """Add the cumulative count ``last_rank``, group count ``n`` and sum ``total`` to :func:`count_values` output."""
    with_sums = counts.withColumn("_sum", col("value") * col("n_values"))
    totals = {"n": "n_values", "total": "_sum"}
    return with_running_sums(
        with_sums, ["value"], {"last_rank": "n_values"}, by, totals
    ).drop("_sum")


def summarize_counts(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = BY_COLUMN,
    rule: RankRule = linear_rank,
) -> DataFrame:
    """Summarize :func:`count_values` output as one row per group, with an exact quantile for each named probability.

    The result also includes each group's ``n``, ``mean``, ``std_pop``, ``std_sample``, ``min`` and ``max``.
    """
    value, n = col("value"), col("n")
    mean = col("total") / n

    def value_at_rank(rank: Column) -> Column:
        lower, upper = (
            F.min(when(col("last_rank") >= min_rank, value))
            for min_rank in (floor(rank), rank)
        )
        return interpolate(lower, upper, rank)

    sum_of_squares = F.sum(col("n_values") * (value - mean) ** 2) * has_multiple_values(
        value
    ).cast("double")
    return (
        rank_counts(counts, by)
        .groupBy(*by, n)
        .agg(
            F.max(mean).alias("mean"),
            sqrt(sum_of_squares / n).alias("std_pop"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std_sample"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            *(
                value_at_rank(rule(n, p)).alias(name)
                for name, p in probabilities.items()
            ),
        )
    )


def exact_quantiles(
    values: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = BY_COLUMN,
    rule: RankRule = linear_rank,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its count ``n`` and an exact quantile column for each named probability."""
    return summarize_counts(
        count_values(values, by, weight), probabilities, by, rule
    ).select(*by, "n", *probabilities)


def sketched_quantiles(
    values: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = BY_COLUMN,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass, with a rank error of at most ``rank_error * n``."""
    # Use half the error budget for the sketch and reserve the other half for merging sketches across tasks.
    approx_quantiles = percentile_approx(
        "value", list(probabilities.values()), math.ceil(2 / rank_error)
    )
    aggregated = values.groupBy(*by).agg(
        count("*").alias("n"), approx_quantiles.alias("_quantiles")
    )
    return aggregated.select(
        *by,
        "n",
        *(col("_quantiles")[i].alias(name) for i, name in enumerate(probabilities)),
    )
