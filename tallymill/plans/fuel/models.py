"""Model definitions for the fuel study: variable pairs, candidate formulas and expected results."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sqrt, when

from tallymill.functions.numbers import all_finite
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.operators.estimators import DenseAssembler
from tallymill.operators.regression import INTERCEPT, Formula, term_value
from tallymill.plans.fuel.ingest import MEASURES

KEY = "vehicle_id"

# (y, x) column pairs used for correlation and smoothing.
TRENDS = (
    ("mpg", "cylinders"),
    ("mpg", "displacement"),
    ("mpg", "horsepower"),
    ("mpg", "weight"),
    ("mpg", "model_year"),
    ("horsepower", "displacement"),
)

FULL_FORMULA = Formula("mpg", MEASURES[1:])
FINAL_FORMULA = Formula(
    "mpg",
    (
        "cylinders",
        "horsepower",
        "weight",
        "horsepower:weight",
        "model_year",
        "horsepower:model_year",
        "origin",
    ),
)
_REDUCED_FORMULA = Formula(
    "mpg", ("cylinders", "horsepower", "weight", "model_year", "origin")
)
CANDIDATE_FORMULAS = {
    1: FULL_FORMULA,
    2: _REDUCED_FORMULA.plus("acceleration"),
    3: _REDUCED_FORMULA,
    4: _REDUCED_FORMULA.replacing("model_year", "model_year_sq"),
    5: _REDUCED_FORMULA.replacing("horsepower", "horsepower_sq"),
    6: _REDUCED_FORMULA.replacing("horsepower", "horsepower_sqrt"),
    7: _REDUCED_FORMULA.plus("horsepower:weight"),
    8: FINAL_FORMULA,
    9: FINAL_FORMULA.plus("model_year:origin"),
}
# The same nine models as R-style formula strings.
FORMULA_TEXTS = (
    "mpg ~ cylinders + displacement + horsepower + weight + acceleration + model_year + origin",
    "mpg ~ cylinders + horsepower + weight + acceleration + model_year + origin",
    "mpg ~ cylinders + horsepower + weight + model_year + origin",
    "mpg ~ cylinders + horsepower + weight + model_year_sq + origin",
    "mpg ~ cylinders + horsepower_sq + weight + model_year + origin",
    "mpg ~ cylinders + horsepower_sqrt + weight + model_year + origin",
    "mpg ~ cylinders + horsepower + weight + horsepower:weight + model_year + origin",
    "mpg ~ cylinders + horsepower + weight + horsepower:weight + model_year + horsepower:model_year + origin",
    "mpg ~ cylinders + horsepower + weight + horsepower:weight + model_year + horsepower:model_year + origin"
    " + model_year:origin",
)

# Newer and imported cars should have higher mpg; all other coefficients should be negative.
EXPECTED_SIGNS = {
    term: 1 if term in ("model_year", "origin") else -1 for term in FULL_FORMULA.terms
}

# Target range for sigma, in mpg, at the end of the learning curves.
DESIRED_SIGMA = (2.538756, 3.046945)

# Example cars for which the study reports predictions.
EXAMPLE_CAR_SCHEMA = (
    "car string, cylinders int, horsepower int, weight int, model_year int, origin int"
)
EXAMPLE_CARS = (
    ("car_1", 6, 150, 3500, 78, 1),
    ("car_2", 4, 125, 3000, 80, 1),
    ("car_3", 8, 200, 4000, 75, 1),
)

N_BINS = 11
N_FOLDS = 10
N_REPETITIONS = 3


def build_regression_tree(max_depth: int = 5) -> Pipeline:
    """Build a decision tree that predicts mpg from the other seven measures, for comparison with the linear model."""
    assembler = DenseAssembler(inputCols=list(FULL_FORMULA.terms), outputCol="features")
    return Pipeline(
        stages=[
            assembler,
            DecisionTreeRegressor(
                labelCol="mpg", maxDepth=max_depth, seed=DEFAULT_SEED
            ),
        ]
    )


def filter_complete_cars(vehicles: DataFrame) -> DataFrame:
    """Filter to cars whose eight measures are all finite, and select the ID and those measures."""
    return vehicles.filter(all_finite(MEASURES)).select(KEY, *MEASURES)


def build_design_table(vehicles: DataFrame) -> DataFrame:
    """Build the design matrix for complete cars: measures as doubles, an intercept and all derived candidate terms."""
    horsepower = term_value("horsepower")
    model_year = term_value("model_year")
    interactions = ("horsepower:weight", "horsepower:model_year", "model_year:origin")
    return filter_complete_cars(vehicles).select(
        KEY,
        "mpg",
        lit(1.0).alias(INTERCEPT),
        *(term_value(name).alias(name) for name in FULL_FORMULA.terms),
        (model_year * model_year).alias("model_year_sq"),
        (horsepower * horsepower).alias("horsepower_sq"),
        when(horsepower >= 0, sqrt(horsepower)).alias("horsepower_sqrt"),
        *(term_value(term).alias(term.replace(":", "_x_")) for term in interactions),
    )
