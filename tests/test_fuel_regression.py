"""Test the fuel study's regressions, cross-validation and bootstraps against NumPy reference fits."""

import math

import numpy as np
import pytest

from tallymill.plans.fuel import queries
from tallymill.plans.fuel.ingest import MEASURES, parse_vehicle_lines
from tallymill.plans.fuel.models import CANDIDATE_FORMULAS, FINAL_FORMULA, FULL_FORMULA
from tallymill.sources.tables import read_table
from tests.brute_force import design, compute_regression_metrics, least_squares
from tests.support import assert_same_rows, read_pandas

TERMS = FINAL_FORMULA.terms


def read_complete_cars(data_folder):
    return read_pandas(data_folder, "vehicles").dropna(subset=list(MEASURES))


def read_cars_with_derived_terms(data_folder):
    cars = read_complete_cars(data_folder).query("horsepower >= 0")
    horsepower = cars.horsepower
    return cars.assign(
        model_year_sq=cars.model_year**2,
        horsepower_sq=horsepower**2,
        horsepower_sqrt=horsepower**0.5,
    )


def fit_final_model(data_folder):
    cars = read_complete_cars(data_folder)
    return least_squares(design(cars, TERMS), cars.mpg)


def compute_bootstrap_estimates(cars, terms):
    """Return the coefficients, sigma and R squared for the full sample and for 2,000 explicit bootstrap resamples."""
    matrix = design(cars, terms)
    target = cars.mpg.to_numpy()
    rng = np.random.default_rng(0)

    def fit_sample(indices):
        coefficients = least_squares(matrix[indices], target[indices])
        return [
            *coefficients,
            *compute_regression_metrics(matrix[indices], target[indices], coefficients)[
                1:3
            ],
        ]

    return (
        fit_sample(slice(None)),
        np.array(
            [fit_sample(rng.integers(len(cars), size=len(cars))) for _ in range(2000)]
        ).T,
    )


def assert_near_bootstrap_bounds(row, replicates):
    assert (
        np.abs(np.quantile(replicates, [0.025, 0.975]) - [row.low, row.high]).max()
        < replicates.std() / 2
    )


def read_saved_folds(results):
    """Yield the train/test split for each repetition and fold, with rows ordered by shuffled position."""
    assignment = results.read("fold_assignment").toPandas().sort_values("position")
    for (repetition, fold), test in assignment.groupby(["repetition", "fold"]):
        yield repetition, fold, assignment[
            (assignment.repetition == repetition) & (assignment.fold != fold)
        ], test


def test_coefficients_match_least_squares(spark, any_dir):
    coefficients = fit_final_model(any_dir)
    n = len(read_complete_cars(any_dir))
    values = [None] * FINAL_FORMULA.size if coefficients is None else coefficients
    expected = [
        (term, value, n)
        for term, value in zip(FINAL_FORMULA.coefficient_names, values, strict=True)
    ]
    assert_same_rows(queries.ols_fit(spark, any_dir), expected)


def test_fits_one_model_per_car_name(spark, any_dir):
    cars = read_pandas(any_dir, "vehicles").dropna(
        subset=["mpg", "weight", "model_year"]
    )
    expected = []
    for name, group in cars.groupby("car_name"):
        matrix = design(group, ["weight", "model_year"])
        coefficients = least_squares(matrix, group.mpg) if len(group) >= 10 else None
        estimates = (
            [None] * 4
            if coefficients is None
            else [
                *coefficients,
                compute_regression_metrics(matrix, group.mpg, coefficients)[1],
            ]
        )
        expected.append((name, len(group), *estimates))
    assert_same_rows(queries.ols_fit_by_group(spark, any_dir), expected)


def test_predicts_for_every_car_with_complete_predictors(spark, any_dir):
    cars = read_pandas(any_dir, "vehicles")
    coefficients = fit_final_model(any_dir)
    predictions = (
        np.full(len(cars), np.nan)
        if coefficients is None
        else design(cars, TERMS) @ coefficients
    )
    nullable_predictions = [
        None if math.isnan(value) else value for value in predictions
    ]
    expected = zip(
        cars.vehicle_id,
        nullable_predictions,
        cars[list(MEASURES)].notna().all(axis=1),
        strict=True,
    )
    assert_same_rows(queries.ols_predict(spark, any_dir), expected)


def test_regression_metrics_on_training_and_new_data(spark, varied_dir):
    new_cars = (
        parse_vehicle_lines(read_table(spark, varied_dir, "vehicle_lines"))
        .select(*MEASURES)
        .dropna()
        .toPandas()
    )
    expected = [
        (
            name,
            len(cars),
            *compute_regression_metrics(
                design(cars, TERMS), cars.mpg, fit_final_model(varied_dir)
            ),
        )
        for name, cars in (("train", read_complete_cars(varied_dir)), ("new", new_cars))
    ]
    assert_same_rows(queries.regression_metrics(spark, varied_dir), expected)


def test_residuals_are_ordered_by_each_predictor_then_id(spark, varied_dir):
    cars = read_complete_cars(varied_dir)
    cars["residual"] = cars.mpg - design(cars, TERMS) @ fit_final_model(varied_dir)
    max_abs_residual = cars.residual.abs().max()
    expected = [
        (
            name,
            car.vehicle_id,
            position,
            float(getattr(car, name)),
            car.residual,
            max_abs_residual,
        )
        for name in FINAL_FORMULA.predictors
        for position, car in enumerate(
            cars.sort_values([name, "vehicle_id"]).itertuples(), 1
        )
    ]
    assert_same_rows(queries.ordered_residuals(spark, varied_dir), expected)


def test_folds_are_contiguous_slices_of_a_permutation(spark, any_dir):
    ids = sorted(read_pandas(any_dir, "vehicles").vehicle_id)
    folds = queries.balanced_folds(spark, any_dir).toPandas().sort_values("position")
    expected_folds = [
        fold for fold, chunk in enumerate(np.array_split(ids, 10), 1) for _ in chunk
    ]
    for repetition in (1, 2, 3):
        assignment = folds[folds.repetition == repetition]
        assert sorted(assignment.vehicle_id) == ids
        assert (
            list(assignment.position) == list(range(1, len(ids) + 1))
            and list(assignment.fold) == expected_folds
        )


def test_repetitions_are_independent_of_each_other_and_of_the_ids(spark, small_dir):
    folds = queries.balanced_folds(spark, small_dir).toPandas()
    positions = folds.pivot(
        index="vehicle_id", columns="repetition", values="position"
    ).reset_index()
    assert np.abs(positions.corr().to_numpy() - np.eye(4)).max() < 0.06


def test_resample_size_equals_table_row_count(spark, any_dir):
    ids = sorted(read_pandas(any_dir, "vehicles").vehicle_id)
    draws = queries.bootstrap_sample(spark, any_dir).toPandas()
    for replicate in range(1, 6):
        resample = draws[draws.replicate == replicate]
        assert sorted(resample.vehicle_id) == ids and resample.times_drawn.sum() == len(
            ids
        )


def test_resamples_are_independent_with_out_of_bag_fraction_near_one_over_e(
    spark, small_dir
):
    draws = queries.bootstrap_sample(spark, small_dir).toPandas()
    counts = draws.pivot(index="vehicle_id", columns="replicate", values="times_drawn")
    assert (counts == 0).mean().between(0.34, 0.40).all()
    assert np.abs(counts.corr().to_numpy() - np.eye(5)).max() < 0.06


def test_bootstrap_interval_of_the_mean(spark, any_dir):
    cars = read_pandas(any_dir, "vehicles").dropna(subset="mpg")
    rows = queries.bootstrap_mean_interval(spark, any_dir).collect()
    assert len(rows) == cars.origin.nunique() + (not cars.empty)
    for row in rows:
        mpg = (
            cars.mpg
            if row.group_name == "all"
            else cars.mpg[cars.origin == int(row.group_name)]
        )
        assert (row.n, row.mean) == (len(mpg), pytest.approx(mpg.mean()))
        assert mpg.min() <= row.low <= row.high <= mpg.max()
        if row.n >= 300:
            std_error = mpg.std(ddof=0) / math.sqrt(row.n)
            assert [row.mean - row.low, row.high - row.mean] == pytest.approx(
                [1.96 * std_error] * 2, abs=std_error / 2
            )


def test_bootstrap_bounds_match_explicit_resampling(spark, small_dir):
    rows = {row.item: row for row in queries.bootstrap_ols(spark, small_dir).collect()}
    names = [*FINAL_FORMULA.coefficient_names, "sigma", "r_squared"]
    for name, estimate, replicates in zip(
        names,
        *compute_bootstrap_estimates(read_complete_cars(small_dir), TERMS),
        strict=True
    ):
        assert rows[name].estimate == pytest.approx(estimate)
        assert_near_bootstrap_bounds(rows[name], replicates)


def test_candidate_formulas_get_bounds_from_shared_resamples(spark, small_dir):
    rows = {
        (row.model, row.item): row
        for row in queries.candidate_coefficients(spark, small_dir).collect()
    }
    assert len(rows) == sum(formula.size + 2 for formula in CANDIDATE_FORMULAS.values())
    for model_id in (1, 6, 9):
        formula = CANDIDATE_FORMULAS[model_id]
        names = [*formula.coefficient_names, "sigma", "r_squared"]
        for name, estimate, replicates in zip(
            names,
            *compute_bootstrap_estimates(
                read_cars_with_derived_terms(small_dir), formula.terms
            ),
            strict=True
        ):
            assert rows[model_id, name].estimate == pytest.approx(estimate)
            assert_near_bootstrap_bounds(rows[model_id, name], replicates)


def test_term_is_removed_only_if_sign_is_unexpected_and_interval_contains_zero(
    spark, small_dir
):
    rows = {
        row.term: row for row in queries.coefficient_screen(spark, small_dir).collect()
    }
    estimates, replicates = compute_bootstrap_estimates(
        read_complete_cars(small_dir), FULL_FORMULA.terms
    )
    assert sorted(rows) == sorted(FULL_FORMULA.terms)
    for index, term in enumerate(FULL_FORMULA.terms, 1):
        row = rows[term]
        assert row.coefficient == pytest.approx(estimates[index])
        assert_near_bootstrap_bounds(row, replicates[index])
        assert row.sign_expected == (
            (row.coefficient > 0) == (term in ("model_year", "origin"))
        )
        assert (row.decision == "remove") == (
            not row.sign_expected and row.low <= 0 <= row.high
        )


def test_prediction_intervals_approximate_residual_quantiles(spark, small_dir):
    cars = read_complete_cars(small_dir)
    coefficients = fit_final_model(small_dir)
    residuals = cars.mpg - design(cars, TERMS) @ coefficients
    unlabelled = (
        read_pandas(small_dir, "vehicles")
        .dropna(subset=FINAL_FORMULA.predictors)
        .query("mpg.isna()")
    )
    intervals = queries.prediction_interval(spark, small_dir).toPandas()
    expected = zip(
        unlabelled.vehicle_id, design(unlabelled, TERMS) @ coefficients, strict=True
    )
    assert_same_rows(
        zip(intervals.vehicle_id, intervals.predicted_mpg, strict=True), expected
    )
    for bound, p in (("low", 0.025), ("high", 0.975)):
        assert (
            intervals[bound] - intervals.predicted_mpg - residuals.quantile(p)
        ).abs().max() < 0.6 * residuals.std()


@pytest.mark.parametrize(
    ("name", "figure"),
    [
        ("regression_metrics", "rmse"),
        ("ordered_residuals", "max_abs_residual"),
        ("bootstrap_ols", "low"),
        ("coefficient_screen", "term"),
        ("prediction_interval", "vehicle_id"),
    ],
)
def test_results_are_null_or_empty_without_a_unique_fit(
    spark, degenerate_dir, name, figure
):
    assert all(
        row[figure] is None
        for row in getattr(queries, name)(spark, degenerate_dir).collect()
    )
