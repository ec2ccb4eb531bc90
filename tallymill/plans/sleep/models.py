"""Features, labels and classifier hyperparameters for the sleep study."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.text import map_values
from tallymill.learning.boosting import BoostedTrees
from tallymill.learning.features import Problem
from tallymill.learning.forest import RandomForest
from tallymill.learning.svm import KERNELS, SupportVectors
from tallymill.learning.tuning import Grid
from tallymill.operators.sampling import SplitScheme

NUMERIC_COLUMNS = (
    "age",
    "sleep_duration",
    "quality_of_sleep",
    "physical_activity_level",
    "stress_level",
    "heart_rate",
    "daily_steps",
    "systolic",
    "diastolic",
)
CATEGORICAL_COLUMNS = ("gender", "occupation", "bmi_category")

# Fixed encodings for the binary columns. Any other disorder value is treated as unlabelled.
GENDER_CODES = {"Male": 0, "Female": 1}
DISORDER_CODES = {"Sleep Apnea": 0, "Insomnia": 1}
NO_DISORDER = "None"

PROBLEM = Problem("person_id", "label", NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)

VALIDATION_PERCENT = 10
MODEL_NAMES = ("svm", "boosted_trees", "forest")

# Tuned hyperparameters for the three models, keyed by test set percentage.
TUNED_MODELS = {
    40: (
        SupportVectors(c=0.001, gamma=10, kernel="poly"),
        BoostedTrees(n_trees=100, max_depth=5, learning_rate=0.1, l1_penalty=0.01),
        RandomForest(min_leaf=2, min_split=2),
    ),
    30: (
        SupportVectors(c=0.001, gamma=10, kernel="poly"),
        BoostedTrees(n_trees=150, max_depth=7, learning_rate=0.2, l1_penalty=0.1),
        RandomForest(min_leaf=1, min_split=5),
    ),
    20: (
        SupportVectors(c=0.1, gamma=10, kernel="poly"),
        BoostedTrees(n_trees=50, max_depth=5, learning_rate=0.2, l1_penalty=0.1),
        RandomForest(min_leaf=1, min_split=2),
    ),
    10: (
        SupportVectors(c=1, gamma=10, kernel="poly"),
        BoostedTrees(n_trees=100, max_depth=5, learning_rate=0.1, l1_penalty=0),
        RandomForest(min_leaf=1, min_split=2),
    ),
}
MAIN_TEST_PERCENT = 40

# Candidate hyperparameter values for grid search.
SVM_GRID = Grid(
    SupportVectors,
    {
        "c": (0.001, 0.01, 0.1, 1, 10),
        "gamma": (0.001, 0.01, 0.1, 1, 10),
        "kernel": KERNELS,
    },
    pivot_rows=("kernel", "gamma"),
    pivot_columns=("c",),
)
BOOSTING_GRID = Grid(
    BoostedTrees,
    {
        "learning_rate": (0.01, 0.1, 0.2),
        "max_depth": (3, 5, 7, 9, 11),
        "n_trees": (50, 100, 150, 200),
        "l1_penalty": (0, 0.01, 0.1, 1),
    },
    pivot_rows=("n_trees", "l1_penalty"),
    pivot_columns=("max_depth", "learning_rate"),
)
FOREST_GRID = Grid(
    RandomForest,
    {
        "max_depth": (None, 10, 20),
        "min_leaf": (1, 2, 4),
        "min_split": (2, 5, 10),
        "n_trees": (100, 200, 300),
    },
    pivot_rows=("n_trees", "max_depth"),
    pivot_columns=("min_split", "min_leaf"),
)
GRIDS = dict(zip(MODEL_NAMES, (SVM_GRID, BOOSTING_GRID, FOREST_GRID), strict=True))


def get_split_scheme(test_percent: int) -> SplitScheme:
    """Return the train/validation/test split scheme for the given test set percentage."""
    return SplitScheme(VALIDATION_PERCENT, test_percent)


def with_label(records_df: DataFrame) -> DataFrame:
    """Add a ``label`` column that encodes ``sleep_disorder``."""
    return records_df.withColumn("label", map_values("sleep_disorder", DISORDER_CODES))
