"""Poisson bootstrap intervals for means, regression coefficients and predictions.

Resamples are never materialized. A row's weight in each replicate is a Poisson(1) draw seeded by the hash of its key,
so a single pass yields the cross-product sums of all replicates, and only those sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallymill.functions.aggregates import elementwise_sum
from tallymill.functions.numbers import all_finite
from tallymill.functions.quantile_rules import (
    CENTRAL_95,
    plotting_rank,
    quantile_of_sorted,
)
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.functions.text import map_values
from tallymill.operators import least_squares
from tallymill.operators.joins import join_null_safe
from tallymill.operators.regression import (
    CentredFormula,
    Formula,
    LinearModel,
    error_metrics,
)
from tallymill.runtime.arrays import (
    columns_to_matrix,
    slice_batches,
    coalesce_batches,
    lists_to_matrix,
    matrix_to_lists,
    split_by_key,
)
from tallymill.runtime.draws import draw_poisson_counts
from tallymill.runtime.sizes import create_small_df

N_REPLICATES = 1000
_ERROR_METRICS = ["sigma", "r_squared"]
_ROWS_PER_BLOCK = 128
_ROWS_PER_PARTIAL_SUM = 200_000


def bootstrap_sums(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_replicates: int = N_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the cross-product ``sums`` (see :func:`least_squares.sum_of_products`) per group and ``replicate``."""
    n_sums = least_squares.n_sums(len(columns))

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _ROWS_PER_PARTIAL_SUM):
            for _, group in split_by_key(table, by):
                sums = np.zeros((n_replicates, n_sums))
                for block in slice_batches(group.to_batches(), _ROWS_PER_BLOCK):
                    weights = draw_poisson_counts(
                        block["_hash"].to_numpy(), range(n_replicates)
                    ).astype(np.float64)
                    sums += weights.T @ least_squares.row_products(
                        columns_to_matrix(block, columns)
                    )
                group_keys = {
                    name: pa.repeat(group[name][0], n_replicates) for name in by
                }
                replicates = np.arange(1, n_replicates + 1, dtype=np.int32)
                yield pa.record_batch(
                    {
                        **group_keys,
                        "replicate": replicates,
                        "sums": matrix_to_lists(sums),
                    }
                )

    hashed_df = df.select(
        *by, seeded_hash(seed, "bootstrap", key).alias("_hash"), *columns
    )
    schema = hashed_df.select(
        *by, lit(0).alias("replicate"), lit(None).cast("array<double>").alias("sums")
    ).schema
    partial_sums = hashed_df.mapInArrow(sum_batches, schema)
    return partial_sums.groupBy(*by, "replicate").agg(
        elementwise_sum("sums", n_sums).alias("sums")
    )


def compute_percentile_interval(
    replicates: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's 95% percentile interval (``low``, ``high``) using plotting positions.

    Each group's replicates are collected into one array, so their number must be bounded.
    """
    sorted_df = replicates.groupBy(*by).agg(
        sort_array(collect_list(value_column)).alias("ordered")
    )
    low, high = (
        quantile_of_sorted(col("ordered"), p, plotting_rank) for p in CENTRAL_95
    )
    return sorted_df.select(*by, low.alias("low"), high.alias("high"))


def bootstrap_means(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    n_replicates: int = N_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``mean`` of ``value`` per group and replicate. The mean of an empty resample is null."""
    sums = bootstrap_sums(df, key, ["value"], by, n_replicates, seed)
    return sums.select(
        *by, "replicate", try_divide(col("sums")[1], col("sums")[0]).alias("mean")
    )


def compute_mean_intervals(
    df: DataFrame, means: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``n`` and ``mean``, with a 95% confidence interval from :func:`bootstrap_means`."""
    observed = df.groupBy(*by).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    bounds = (
        least(greatest(bound, "lo"), "hi").alias(bound) for bound in ("low", "high")
    )
    return join_null_safe(
        observed, compute_percentile_interval(means, "mean", by), by
    ).select(*by, "n", "mean", *bounds)


def bootstrap_fits(
    df: DataFrame,
    key: str,
    formulas: Sequence[Formula],
    n_replicates: int = N_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit each formula on the same resamples, using only rows that are complete for every formula.

    Returns one ``value`` per ``model`` (the formula's 1-based index), ``replicate`` and ``item`` (a coefficient, sigma
    or r_squared). The value is null if the fit has no unique solution.
    """
    combined = Formula.covering(formulas)
    complete_df = combined.complete_rows(df)
    centred = CentredFormula.of(complete_df, combined)
    sums = bootstrap_sums(
        centred.with_variables(complete_df),
        key,
        centred.names,
        n_replicates=n_replicates,
        seed=seed,
    )

    def fit(formula: Formula) -> Column:
        subformula, sum_indices = centred.narrowed(formula)
        return subformula.fit(
            expr(f"array({', '.join(f'sums[{i}]' for i in sum_indices)})")
        )

    fits = sums.withColumn("fits", array(*map(fit, formulas))).select(
        "replicate", posexplode("fits")
    )
    fit_stats = fits.select(
        (col("pos") + 1).alias("model"), "replicate", "col.coefficients", "col.train.*"
    )
    return _unpivot_fit_stats(fit_stats, formulas, ["model", "replicate"])


def compute_fit_intervals(
    models: Sequence[LinearModel], refits: DataFrame
) -> DataFrame:
    """Return the ``estimate`` per ``model`` and ``item``, with a 95% interval from :func:`bootstrap_fits`."""
    rows = [
        (model_id, model.coefficients, model.n, model.sse, model.sst)
        for model_id, model in enumerate(models, 1)
    ]
    schema = "model int, coefficients array<double>, n bigint, sse double, sst double"
    estimates = _unpivot_fit_stats(
        create_small_df(refits.sparkSession, rows, schema),
        [model.formula for model in models],
        ["model"],
    )
    intervals = estimates.join(
        compute_percentile_interval(refits, "value", ["model", "item"]),
        ["model", "item"],
        "left",
    )
    bounds = (
        when(col("value").isNotNull(), col(bound)).alias(bound)
        for bound in ("low", "high")
    )
    return intervals.select("model", "item", col("value").alias("estimate"), *bounds)


def screen_terms(intervals: DataFrame, expected_signs: Mapping[str, int]) -> DataFrame:
    """Flag a term for removal if its sign is unexpected and its interval contains zero.

    ``intervals`` is the output of :func:`compute_fit_intervals` for a single model.
    """
    expected_sign = map_values("item", expected_signs)
    has_expected_sign = signum("estimate") == expected_sign
    is_removable = ~has_expected_sign & lit(0.0).between(col("low"), col("high"))
    return intervals.filter(
        expected_sign.isNotNull() & col("estimate").isNotNull()
    ).select(
        col("item").alias("term"),
        col("estimate").alias("coefficient"),
        expected_sign.alias("expected_sign"),
        has_expected_sign.alias("sign_expected"),
        "low",
        "high",
        when(is_removable, "remove").otherwise("keep").alias("decision"),
    )


def predict_with_intervals(
    train_df: DataFrame,
    key: str,
    model: LinearModel,
    new_df: DataFrame,
    n_replicates: int = N_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``prediction``, ``low`` and ``high`` to the new rows that ``model``, fitted on ``train_df``, can score.

    Each replicate refits on a resample, predicts, and adds one of its own residuals. The result is a linear function,
    so the replicates form one small coefficient matrix that every task applies to its rows.
    """
    formula = model.formula
    predictions = new_df.filter(all_finite(formula.predictors)).withColumn(
        "prediction", model.prediction()
    )
    if model.coefficients is None:
        return predictions.withColumns(
            {"low": col("prediction"), "high": col("prediction")}
        ).filter(lit(False))
    coefficients = _refit_with_residual_noise(
        formula.complete_rows(train_df), key, model, n_replicates, seed
    )
    n_terms = len(formula.terms)

    @arrow_udf("array<double>")
    def compute_bounds(terms: pa.Array) -> pa.Array:
        if not len(coefficients):
            return pa.nulls(len(terms), pa.list_(pa.float64()))
        blocks = np.split(
            lists_to_matrix(terms, n_terms),
            range(_ROWS_PER_BLOCK, len(terms), _ROWS_PER_BLOCK),
        )
        intervals = [
            np.quantile(
                block @ coefficients[:, 1:].T + coefficients[:, 0], CENTRAL_95, axis=1
            ).T
            for block in blocks
        ]
        return matrix_to_lists(np.concatenate(intervals))

    bounds_df = predictions.withColumn(
        "_bounds", compute_bounds(array(*formula.variables()[:-1]))
    )
    return bounds_df.withColumns(
        {"low": col("_bounds")[0], "high": col("_bounds")[1]}
    ).drop("_bounds")


def _refit_with_residual_noise(
    df: DataFrame, key: str, model: LinearModel, n_replicates: int, seed: int
) -> np.ndarray:
    """Return each full-rank refit's coefficients, adding a random residual from its resample to the intercept.

    Sampling a random member of a Poisson resample is equivalent to sampling any row and adding one more copy of it to
    the resample. This avoids a second pass to find the members.
    """
    centred = CentredFormula.of(df, model.formula)
    size = model.formula.size
    sums_df = bootstrap_sums(
        centred.with_variables(df),
        key,
        centred.names,
        n_replicates=n_replicates,
        seed=seed,
    )
    sums = lists_to_matrix(
        sums_df.toArrow().sort_by("replicate")["sums"], centred.n_sums
    )

    shuffled_df = (
        centred.with_variables(df)
        .orderBy(seeded_hash(seed, "residual", key), key)
        .select(centred.names)
    )
    candidates = np.array(shuffled_df.take(n_replicates))
    _, sample_idx = np.unique(
        np.random.default_rng(seed).integers(model.n, size=n_replicates),
        return_inverse=True,
    )
    samples = candidates[sample_idx]

    solutions = least_squares.solve(
        least_squares.to_matrices(sums + least_squares.row_products(samples), size)
    )
    residuals = (
        samples[:, -1]
        - solutions[:, 0]
        - (solutions[:, 1:] * samples[:, :-1]).sum(axis=1)
    )
    solutions[:, 0] += residuals
    return least_squares.uncentre_coefficients(
        solutions[~np.isnan(residuals)], np.array(centred.centre)
    )


def _unpivot_fit_stats(
    fits: DataFrame, formulas: Sequence[Formula], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each fit's error metrics and coefficients into (``item``, ``value``) rows."""
    names = element_at(
        lit([formula.coefficient_names for formula in formulas]), col("model")
    )
    metrics = error_metrics(struct("n", "sse", "sst"), F.size(names))
    items = concat(lit(_ERROR_METRICS), names)
    values = concat(
        array(*(metrics[name] for name in _ERROR_METRICS)),
        coalesce("coefficients", array()),
    )
    return fits.select(
        *id_columns, inline(arrays_zip(items, values)).alias("item", "value")
    )
