"""Fit distributions to the finite ``value`` column per group and measure goodness of fit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    inline,
    lead,
    least,
    lit,
    log1p,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallymill.functions.aggregates import population_std
from tallymill.functions.distributions import (
    lognormal_cdf,
    lognormal_density,
    normal_cdf,
)
from tallymill.functions.quantile_rules import CENTRAL_95
from tallymill.operators.cleaning import BY_COLUMN
from tallymill.operators.histograms import equal_width_bins
from tallymill.operators.joins import join_group_stats
from tallymill.operators.quantiles import count_values, summarize_counts

# Z-score for a two-sided 95% normal interval.
_Z_95 = 1.96

# Search bounds for the gap between the log-normal location and the minimum value, in multiples of the range.
# The likelihood is unbounded as the gap approaches zero.
_GAP_LIMITS = (0.001, 10.0)
_GRID_POINTS = 64
_GRID_PASSES = 2


def fit_mean_model(values: DataFrame, by: Sequence[str] = BY_COLUMN) -> DataFrame:
    """Fit a baseline model that predicts each group's mean, with normal and empirical 95% bounds."""
    percentiles = dict(
        zip(("percentile_low", "percentile_high"), CENTRAL_95, strict=True)
    )
    mean = col("mean")
    margin = _Z_95 * col("std_pop")
    normal_bounds = (mean - margin).alias("normal_low"), (mean + margin).alias(
        "normal_high"
    )
    summary = summarize_counts(count_values(values, by), percentiles, by)
    return summary.select(
        *by, "n", mean, "std_pop", "std_sample", *normal_bounds, *percentiles
    )


def fit_normal(values: DataFrame, by: Sequence[str] = BY_COLUMN) -> DataFrame:
    """Return each group's count ``n``, ``mean``, population ``std``, minimum ``lo`` and maximum ``hi``."""
    return values.groupBy(*by).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        population_std("value").alias("std"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )


def fit_lognormal(
    values: DataFrame, by: Sequence[str] = BY_COLUMN, loc: float | None = None
) -> DataFrame:
    """Fit ``shape``, ``loc`` and ``scale`` by maximum likelihood for each group with at least three distinct values.

    Shape and scale have a closed form for a given ``loc``. If ``loc`` is not fixed, a grid search finds it: each pass
    over the distinct values narrows the interval where the slope of the likelihood changes sign. If it is fixed,
    groups with a value at or below it are excluded. The result also includes the minimum ``lo`` and maximum ``hi``.
    """
    counts = count_values(values, by)
    summary = counts.groupBy(*by).agg(
        count("*").alias("n_distinct"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        _weighted_mean(col("value")).alias("mean"),
    )
    group_stats = summary.filter(col("n_distinct") >= 3).drop("n_distinct")
    if loc is None:
        group_stats = _with_best_gap(counts, group_stats, by)
    else:
        group_stats = group_stats.filter(col("lo") > loc).withColumn(
            "log_gap", F.log(col("lo") - loc)
        )
    fits = _profile_likelihood(join_group_stats(counts, group_stats, by), by)
    return fits.select(
        *by, "lo", "hi", "shape", (col("lo") - exp("log_gap")).alias("loc"), "scale"
    )


def compute_lognormal_density(fits: DataFrame, n_points: int = 100) -> DataFrame:
    """Evaluate the ``density`` of each :func:`fit_lognormal` fit at evenly spaced ``x`` across the observed range."""
    x = col("lo") + col("point") * (col("hi") - col("lo")) / (n_points - 1)
    density = lognormal_density(x, col("shape"), col("loc"), col("scale"))
    points = fits.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
    return points.withColumns({"x": x, "density": density}).drop("lo", "hi")


def compute_normal_and_uniform_errors(
    values: DataFrame, n_bins: int, by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Run :func:`compute_fit_errors` for normal and uniform models on each non-constant group."""
    lo, hi = col("lo"), col("hi")
    model_cdfs = {
        "normal": lambda x: normal_cdf(x, col("mean"), col("std")),
        "uniform": lambda x: least(try_divide(x - lo, hi - lo), lit(1.0)),
    }
    return compute_fit_errors(
        values, fit_normal(values, by).filter(lo < hi), model_cdfs, n_bins, by
    )


def compute_lognormal_errors(
    values: DataFrame, n_bins: int, by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Run :func:`compute_fit_errors` for the log-normal model on each group that can be fitted."""
    model_cdfs = {
        "lognormal": lambda x: lognormal_cdf(x, col("shape"), col("loc"), col("scale"))
    }
    return compute_fit_errors(values, fit_lognormal(values, by), model_cdfs, n_bins, by)


def compute_fit_errors(
    values: DataFrame,
    fits: DataFrame,
    model_cdfs: Mapping[str, Callable[[Column], Column]],
    n_bins: int,
    by: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Compare observed and expected proportions per model and equal-width bin, and sum the absolute errors.

    ``model_cdfs`` maps each model name to a CDF parameterized by the columns of ``fits``. All models are scored the
    same way, both per bin and cumulatively, so their errors are comparable.
    """
    binned = equal_width_bins(values, n_bins, by).join(fits, list(by))
    lower = col("lower_edge")
    upper = col("lower_edge") + col("width")
    edge_cdfs = [
        struct(
            lit(name).alias("model"),
            cdf(lower).alias("below"),
            cdf(upper).alias("model_cumulative"),
        )
        for name, cdf in model_cdfs.items()
    ]
    comparison = binned.select(
        *by, "bin", "share", "cumulative_share", inline(array(*edge_cdfs))
    ).select(
        *by,
        "model",
        "bin",
        col("share").alias("observed_share"),
        col("cumulative_share").alias("observed_cumulative"),
        (col("model_cumulative") - col("below")).alias("model_share"),
        "model_cumulative",
    )

    def sum_abs_errors(metric: str) -> Column:
        return F.sum(F.abs(col(f"model_{metric}") - col(f"observed_{metric}"))).over(
            Window.partitionBy(*by, "model")
        )

    return comparison.withColumns(
        {
            "bin_error": sum_abs_errors("share"),
            "cumulative_error": sum_abs_errors("cumulative"),
        }
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("n_values") * value) / F.sum("n_values")


def _profile_likelihood(counts_with_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the optimal shape and scale, the log-likelihood and its slope for each ``log_gap``, or log(lo - loc).

    Logarithms are taken relative to the mean to preserve precision when the location is far from the data.
    """
    shifted_mean = col("mean") - col("lo") + exp("log_gap")
    relative_diff = (col("value") - col("mean")) / shifted_mean
    log, inverse = col("log"), col("inverse")
    mean_log = _weighted_mean(log)
    mean_inverse = _weighted_mean(inverse)
    variance = _weighted_mean(log * log) - mean_log * mean_log
    covariance = _weighted_mean(log * inverse) - mean_log * mean_inverse
    return (
        counts_with_stats.withColumns(
            {
                "log": log1p(relative_diff),
                "inverse": -relative_diff / (1 + relative_diff),
            }
        )
        .groupBy(*by, "lo", "hi", "mean", "log_gap")
        .agg(
            sqrt(variance).alias("shape"),
            (shifted_mean * exp(mean_log)).alias("scale"),
            (-F.log(shifted_mean) - mean_log - F.log(variance) / 2).alias("likelihood"),
            (-1 - mean_inverse - try_divide(covariance, variance)).alias("slope"),
        )
    )


def _with_best_gap(
    counts: DataFrame, group_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    lower = col("near")
    upper = col("far")
    slope = col("slope")
    next_slope = col("next_slope")
    limits = [F.log((col("hi") - col("lo")) * limit) for limit in _GAP_LIMITS]
    brackets = group_stats.withColumns({"near": limits[0], "far": limits[1]})
    grid_window = Window.partitionBy(*by).orderBy("log_gap")
    for _ in range(_GRID_PASSES):
        steps = explode(sequence(lit(0), lit(_GRID_POINTS - 1)))
        grid_counts = join_group_stats(counts, brackets, by).withColumn("step", steps)
        log_gap = lower + (upper - lower) * col("step") / (_GRID_POINTS - 1)
        grid = _profile_likelihood(
            grid_counts.withColumn("log_gap", log_gap), by
        ).withColumns(
            {
                "next_gap": lead("log_gap").over(grid_window),
                "next_slope": lead("slope").over(grid_window),
                "is_first": row_number().over(grid_window) == 1,
            }
        )
        crosses_zero = (slope > 0) & (next_slope <= 0)
        is_boundary_max = (col("is_first") & (slope <= 0)) | (
            next_slope.isNull() & (slope >= 0)
        )
        step_to_root = (col("next_gap") - col("log_gap")) * try_divide(
            slope, slope - next_slope
        )
        peak = struct(
            col("log_gap").alias("near"),
            when(crosses_zero, col("next_gap")).otherwise(col("log_gap")).alias("far"),
            (col("log_gap") + when(crosses_zero, step_to_root).otherwise(0.0)).alias(
                "log_gap"
            ),
        )
        best = (
            grid.filter(crosses_zero | is_boundary_max)
            .groupBy(group_stats.columns)
            .agg(max_by(peak, "likelihood").alias("peak"))
        )
        brackets = best.select(*group_stats.columns, "peak.*")
    return brackets.drop("near", "far")
