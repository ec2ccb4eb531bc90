"""Tests for statistical operator options and edge cases not covered by the study datasets."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators import bootstrap, distributions, histograms, sampling
from tallymill.operators.cleaning import unpivot_finite_values
from tallymill.operators.encoding import list_levels, with_indicator_columns
from tallymill.operators.lowess import lowess
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.regression import Formula, LinearModel, fit_linear_model
from tallymill.runtime.sizes import create_small_df
from tests import brute_force
from tests.support import assert_same_rows


def make_values_df(spark, values):
    return unpivot_finite_values(create_small_df(spark, zip(values), "x double"), ["x"])


def make_noisy_linear_df(spark, n_rows=200):
    rng = np.random.default_rng(0)
    x = rng.normal(size=n_rows)
    return spark.createDataFrame(
        pd.DataFrame(
            {"id": range(n_rows), "x": x, "y": 2 * x + rng.normal(size=n_rows)}
        )
    )


def test_exact_quantiles_with_high_cardinality_and_a_hot_value(spark, as_if_large):
    values = np.append(np.random.default_rng(0).standard_cauchy(400), np.zeros(200))
    quantiles_df = exact_quantiles(
        make_values_df(spark, values), {"low": 0.01, "middle": 0.5, "top": 1}
    )
    assert_same_rows(quantiles_df, [("x", 600, *np.quantile(values, [0.01, 0.5, 1]))])


def test_histogram_with_explicit_edges_matches_numpy(spark):
    values = [-1, 0, 0.5, 1, 7, 8, 9]
    edges = [0, 1, 2, 5, 8]
    bins_pdf = (
        histograms.bin_by_edges(make_values_df(spark, values), edges)
        .orderBy("bin")
        .toPandas()
    )
    assert list(bins_pdf.n_values) == list(np.histogram(values, edges)[0])
    assert np.allclose(bins_pdf.density, np.histogram(values, edges, density=True)[0])


def test_fractional_bin_widths(spark):
    bins_df = histograms.freedman_diaconis_bins(
        make_values_df(spark, range(1, 11)), whole_widths=False
    )
    assert_same_rows(
        bins_df.select("bin", "width", "n_values"),
        [(index, 10.2 / 10 ** (1 / 3), 5) for index in (0, 1)],
    )


@pytest.mark.parametrize("loc", [None, -40.0])
def test_lognormal_fit_recovers_known_parameters(spark, loc):
    values = -40 + np.random.default_rng(0).lognormal(np.log(12), 0.5, 5000)
    fit = distributions.fit_lognormal(make_values_df(spark, values), loc=loc).first()
    assert (fit.shape, fit.loc, fit.scale) == pytest.approx((0.5, -40, 12), rel=0.05)


def test_lognormal_location_matches_brute_force_across_distribution_shapes(spark):
    rng = np.random.default_rng(0)
    samples = {
        "left_skewed": -rng.lognormal(size=300),
        "nearly_symmetric": rng.lognormal(sigma=0.05, size=3000),
        "piled_at_minimum": np.append(np.zeros(100), rng.lognormal(size=200)),
        "three_values": np.array([1.0, 2.0, 4.0]),
    }
    samples_pdf = pd.DataFrame(
        {name: pd.Series(values) for name, values in samples.items()}
    )
    fits_df = distributions.fit_lognormal(
        unpivot_finite_values(spark.createDataFrame(samples_pdf), list(samples))
    )
    expected = [
        (name, brute_force.fit_lognormal_location(values))
        for name, values in samples.items()
    ]
    assert_same_rows(fits_df.select("column_name", "loc"), expected, 1e-5)


def test_lowess_is_exact_across_ranges_with_extreme_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    x = 1e6 + np.concatenate([rng.normal(size=80), np.zeros(40), [-500, 900]])
    y = np.sin(x) + rng.standard_t(2, len(x)) / 5
    smoothed_df = lowess(
        spark.createDataFrame(pd.DataFrame({"x": x, "y": y})),
        [("y", "x")],
        Fraction(3, 4),
        refits=1,
    )
    assert_same_rows(
        smoothed_df.drop("y_column", "x_column"),
        brute_force.lowess(x, y, 3 / 4, refits=1),
        1e-6,
    )


def test_lowess_with_few_points_and_ties(spark):
    rng = np.random.default_rng(0)
    columns = {}
    for i in range(24):
        n_points = 1 + i
        columns[f"x{i}"] = pd.Series(
            rng.integers(2 + i % 6, size=n_points) * (0.1 if i % 2 else 1.0)
        )
        columns[f"y{i}"] = pd.Series(rng.standard_t(1, n_points))
    pdf = pd.DataFrame(columns)
    column_pairs = [(f"y{i}", f"x{i}") for i in range(24)]
    expected = [
        (y, x, *row)
        for y, x in column_pairs
        for row in brute_force.lowess(*pdf[[x, y]].dropna().to_numpy().T)
    ]
    assert_same_rows(lowess(spark.createDataFrame(pdf), column_pairs), expected, 1e-6)


def test_linear_model_round_trips_and_collinear_terms_yield_no_coefficients(
    spark, results
):
    df = make_noisy_linear_df(spark).withColumns(
        {"far": col("x") * 1e6 + 1e12, "twice": col("x") * 2}
    )
    model = fit_linear_model(df, Formula("y", ("far",)))
    assert model.coefficients[1] == pytest.approx(2e-6, rel=0.1)
    assert (
        LinearModel.from_table(results.write("model", model.to_table(spark))) == model
    )
    assert fit_linear_model(df, Formula("y", ("x", "twice"))).coefficients is None


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.split_rows(
            df, "id", sampling.SplitScheme(10, 40), seed
        ),
        lambda df, seed: sampling.assign_repeated_folds(df, "id", 10, 2, seed),
        lambda df, seed: sampling.assign_stratified_folds(
            df, "id", "label", 10, seed=seed
        ),
        lambda df, seed: sampling.resample_counts(df, "id", 2, ["label"], seed),
        lambda df, seed: bootstrap.bootstrap_means(df, "id", ["label"], 20, seed),
    ],
    ids=["split", "folds", "strata", "resample", "bootstrap"],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, request, draw
):
    df = spark.range(150).selectExpr(
        "id", "nullif(id % 3, 2) AS label", "double(id) AS value"
    )
    baseline_rows, other_seed_rows = (draw(df, seed).collect() for seed in (1, 2))
    assert set(baseline_rows) != set(other_seed_rows)
    request.getfixturevalue("as_if_large")
    assert_same_rows(draw(df.orderBy(desc("id")).repartition(5), 1), baseline_rows)


def test_split_sizes_use_exact_arithmetic():
    boundaries = [
        sampling.SplitScheme(10, percent).cuts(374) for percent in (40, 30, 20, 10)
    ]
    assert boundaries == [(186, 224), (223, 261), (261, 299), (298, 336)]
    assert sampling.SplitScheme(10, 20, test_takes_rest=True).cuts(10**18 + 9) == (
        7 * 10**17 + 6,
        8 * 10**17 + 6,
    )


def test_indicator_columns_omit_first_level_and_unseen_values(spark):
    train_df = create_small_df(spark, zip(["b.1", "a", "B", None]), "c string")
    test_df = create_small_df(spark, zip(["b.1", "new", None]), "c string")
    encoded_df = with_indicator_columns(
        test_df, list_levels(train_df, ["c"]), drop_first=True
    )
    assert encoded_df.columns == ["c_a", "c_b.1"]
    assert_same_rows(encoded_df, [(0, 1), (0, 0), (0, 0)])
