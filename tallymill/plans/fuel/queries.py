"""Standalone fuel-study reports over a directory of Parquet tables. Side outputs go to the shared scratch space."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.distributions import (
    normal_cdf,
    normal_quantile,
    normal_survival,
)
from tallymill.functions.numbers import all_finite, is_finite
from tallymill.functions.quantile_rules import plotting_rank
from tallymill.operators import (
    bootstrap,
    distributions,
    histograms,
    profiling,
    regression,
    sampling,
)
from tallymill.operators.cleaning import unpivot_finite_values, with_overall_group
from tallymill.operators.formulas import FormulaModels
from tallymill.operators.quantiles import exact_quantiles, sketched_quantiles
from tallymill.plans.fuel import models
from tallymill.plans.fuel.ingest import (
    MEASURES,
    find_missing_values,
    parse_vehicle_lines,
)
from tallymill.plans.fuel.models import FINAL_FORMULA, KEY, N_BINS
from tallymill.runtime.parallel import run_concurrently, spread
from tallymill.runtime.scratch import materialize
from tallymill.sources.tables import Results, read_table

_BY_GROUP = ["group_name"]
_PER_MILLES = (25, 250, 500, 750, 975)


def vehicle_gap_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line and column of each missing value (``?``) in raw lines that have all nine fields."""
    return find_missing_values(
        parse_vehicle_lines(read_table(spark, sf_dir, "vehicle_lines"))
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column in the vehicle and sleep tables."""
    vehicle_profile, sleep_profile = (
        profiling.profile_columns(read_table(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("vehicles", "sleep_records")
    )
    return vehicle_profile.union(sleep_profile)


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return profiling.describe_columns(_read_vehicles(spark, sf_dir), MEASURES)


def plotting_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact plotting-position quartiles and 95% bounds.

    Covers two measures with tied values (mpg and weight) and the artist listener and scrobble counts.
    """
    return _build_quantile_report(
        spark, sf_dir, ["mpg", "weight"], partial(exact_quantiles, rule=plotting_rank)
    )


def approximate_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quartiles and 95% bounds of each measure and listening count in one pass, within 0.1% rank error."""
    return _build_quantile_report(spark, sf_dir, MEASURES, sketched_quantiles)


def fd_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a relative frequency histogram of each measure using the Freedman-Diaconis bin width."""
    return histograms.freedman_diaconis_bins(_read_measures(spark, sf_dir))


def equal_width_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts, densities and the cumulative distribution of each measure over eleven equal-width bins."""
    return histograms.equal_width_bins(_read_measures(spark, sf_dir), N_BINS).drop(
        "width"
    )


def multi_resolution_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin each measure at three resolutions to distinguish the distribution's shape from binning artefacts."""
    return histograms.build_multi_resolution_bins(_read_measures(spark, sf_dir)).drop(
        "width"
    )


def box_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each measure."""
    return profiling.compute_box_plot_stats(_read_measures(spark, sf_dir))


def grouped_scatter_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, min and max of displacement and mpg, grouped by cylinder count."""
    return profiling.compute_group_extents(
        _read_vehicles(spark, sf_dir), "cylinders", ["displacement", "mpg"]
    )


def null_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean mpg with normal and empirical 95% bounds, overall and per origin."""
    return distributions.fit_mean_model(
        _mpg_by_origin(_read_vehicles(spark, sf_dir)), _BY_GROUP
    )


def normal_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute three range probabilities and the 10th percentile from a normal fit of mpg, overall and per origin."""
    mean, std = col("mean"), col("std")
    return distributions.fit_normal(
        _mpg_by_origin(_read_vehicles(spark, sf_dir)), _BY_GROUP
    ).select(
        "group_name",
        "n",
        mean,
        std,
        normal_survival(30, mean, std).alias("p_over_30"),
        (normal_cdf(20, mean, std) - normal_cdf(15, mean, std)).alias("p_15_to_20"),
        (normal_cdf(25, mean, std) - normal_cdf(20, mean, std)).alias("p_20_to_25"),
        normal_quantile(0.1, mean, std).alias("lowest_tenth"),
    )


def normal_uniform_fit_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare normal and uniform fits of mpg with the observed relative frequencies, per bin and in total."""
    return distributions.compute_normal_and_uniform_errors(
        _read_measures(spark, sf_dir, ["mpg"]), N_BINS
    ).drop("column_name")


def lognormal_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a three-parameter log-normal to mpg by maximum likelihood and evaluate its density at 100 points."""
    fit = distributions.fit_lognormal(_read_measures(spark, sf_dir, ["mpg"]))
    return distributions.compute_lognormal_density(fit).select(
        "point", "x", "density", "shape", "loc", "scale"
    )


def lognormal_fit_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the log-normal fit of mpg with the observed relative frequencies, per bin and in total."""
    return distributions.compute_lognormal_errors(
        _read_measures(spark, sf_dir, ["mpg"]), N_BINS
    ).drop("column_name", "model")


def design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the design matrix for complete cars, with intercept, squared, square root and interaction terms."""
    return models.build_design_table(_read_vehicles(spark, sf_dir))


def ols_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the final mpg model, save it for later scoring and return its coefficients."""
    model_df = Results.in_scratch(spark, "fuel").write(
        "model", _fit_final_model(_read_complete_cars(spark, sf_dir)).to_table(spark)
    )
    return model_df.select("term", "coefficient", "n")


def ols_fit_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress mpg on weight and model year for each car name with at least ten complete rows."""
    named_cars = _read_vehicles(spark, sf_dir).filter(col("car_name").isNotNull())
    formula = regression.Formula("mpg", ("weight", "model_year"))
    names = ("intercept", "weight_coefficient", "year_coefficient")
    coefficients = (
        col("coefficients")[index].alias(name) for index, name in enumerate(names)
    )
    fits = regression.fit_by_group(named_cars, formula, ["car_name"], min_rows=10)
    return fits.select("car_name", "n", *coefficients, "sigma")


def ols_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict mpg for every car with the final model and flag the cars used for training."""
    vehicles = _read_vehicles(spark, sf_dir)
    model = _fit_final_model(models.filter_complete_cars(vehicles))
    predictions = vehicles.select(
        KEY,
        model.prediction().alias("predicted_mpg"),
        all_finite(MEASURES).alias("in_fit"),
    )
    return Results.in_scratch(spark, "fuel").write("predictions", predictions)


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the final model on its training data and on a new batch of raw lines."""
    cars = _read_complete_cars(spark, sf_dir)
    lines_df = spread(read_table(spark, sf_dir, "vehicle_lines"), "line_id")
    model, new_batch_df = run_concurrently(
        spark,
        lambda: _fit_final_model(cars),
        lambda: materialize(parse_vehicle_lines(lines_df).select(*MEASURES)),
    )
    train_metrics, new_metrics = (
        regression.evaluate(df, model).select(lit(name).alias("dataset"), "*")
        for name, df in (
            ("train", cars),
            ("new", new_batch_df.filter(all_finite(MEASURES))),
        )
    )
    return train_metrics.union(new_metrics)


def formula_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the nine formula models, and return each car's design row, predicted mpg and residual per model."""
    cars = models.build_design_table(_read_vehicles(spark, sf_dir)).filter(
        col("horsepower") >= 0
    )
    fitted_models = FormulaModels.fit(cars, models.FORMULA_TEXTS)
    fitted_models.save(Results.in_scratch(spark, "fuel"))
    predicted_mpg = col("predicted").alias("predicted_mpg")
    return fitted_models.apply(cars, [KEY]).select(
        "model", KEY, "design", predicted_mpg, "residual"
    )


def ordered_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the final model's residuals by each predictor to reveal patterns the model does not capture."""
    cars = _read_complete_cars(spark, sf_dir)
    return regression.residuals_by_predictor(
        cars, KEY, _fit_final_model(cars), FINAL_FORMULA.predictors
    )


def coefficient_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify which of the seven features to drop based on each coefficient's sign and bootstrap interval."""
    return bootstrap.screen_terms(
        _bootstrap_fit_intervals(
            _read_complete_cars(spark, sf_dir), [models.FULL_FORMULA]
        ),
        models.EXPECTED_SIGNS,
    )


def balanced_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign all cars to ten exact-size folds in each of three independent repetitions."""
    folds = sampling.assign_repeated_folds(
        _read_vehicles(spark, sf_dir).select(KEY),
        KEY,
        models.N_FOLDS,
        models.N_REPETITIONS,
    )
    return folds.select("repetition", KEY, "position", "fold")


def bootstrap_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each car is drawn in each of five bootstrap samples of exactly the table's size."""
    return sampling.resample_counts(
        _read_vehicles(spark, sf_dir).select(KEY), KEY, n_replicates=5
    )


def bootstrap_mean_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for mean mpg, overall and per origin."""
    mpg = _mpg_by_origin(spread(_read_vehicles(spark, sf_dir), KEY))
    means = Results.in_scratch(spark, "fuel").write(
        "resampled_means", bootstrap.bootstrap_means(mpg, KEY, _BY_GROUP)
    )
    return bootstrap.compute_mean_intervals(mpg, means, _BY_GROUP)


def bootstrap_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95% bootstrap intervals for the final model's coefficients, sigma and R-squared."""
    return _bootstrap_fit_intervals(
        _read_complete_cars(spark, sf_dir), [FINAL_FORMULA]
    ).drop("model")


def candidate_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute coefficients, sigma and R-squared for all nine formulas, with 95% bootstrap intervals from one pass."""
    return _bootstrap_fit_intervals(
        models.build_design_table(_read_vehicles(spark, sf_dir)),
        list(models.CANDIDATE_FORMULAS.values()),
    )


def prediction_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict mpg with a 95% bootstrap interval for every car whose mpg is missing."""
    vehicles = spread(_read_vehicles(spark, sf_dir), KEY)
    cars = models.filter_complete_cars(vehicles)
    predictions = bootstrap.predict_with_intervals(
        cars, KEY, _fit_final_model(cars), vehicles.filter(~is_finite("mpg"))
    )
    return predictions.select(
        KEY, col("prediction").alias("predicted_mpg"), "low", "high"
    )


def _read_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "vehicles")


def _read_complete_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.filter_complete_cars(_read_vehicles(spark, sf_dir))


def _read_measures(
    spark: SparkSession, sf_dir: str, columns: Sequence[str] = MEASURES
) -> DataFrame:
    return unpivot_finite_values(_read_vehicles(spark, sf_dir), columns)


def _mpg_by_origin(vehicles: DataFrame) -> DataFrame:
    return with_overall_group(
        unpivot_finite_values(vehicles, ["mpg"], keep=[KEY, "origin"]),
        "origin",
        "group_name",
    )


def _fit_final_model(cars: DataFrame) -> regression.LinearModel:
    return regression.fit_linear_model(cars, FINAL_FORMULA)


def _build_quantile_report(
    spark: SparkSession, sf_dir: str, measures: Sequence[str], method: Callable
) -> DataFrame:
    counts_df = read_table(spark, sf_dir, "artist_catalog").select(
        "listeners", "scrobbles"
    )
    combined_df = (
        _read_vehicles(spark, sf_dir)
        .select(*measures)
        .unionByName(counts_df, allowMissingColumns=True)
    )
    return profiling.compute_quantiles(
        combined_df, combined_df.columns, _PER_MILLES, method
    )


def _bootstrap_fit_intervals(
    cars: DataFrame, formulas: Sequence[regression.Formula]
) -> DataFrame:
    store = Results.in_scratch(cars.sparkSession, "fuel")
    fitted_models, replicates_df = run_concurrently(
        cars.sparkSession,
        lambda: regression.fit_linear_models(cars, formulas),
        lambda: store.write(
            "resampled_fits", bootstrap.bootstrap_fits(spread(cars, KEY), KEY, formulas)
        ),
    )
    return bootstrap.compute_fit_intervals(fitted_models, replicates_df)
