"""Test the classifiers against brute-force references, across partitionings, and for data leakage."""

import pickle

import numpy as np
import pandas as pd
import pytest
from tallymill.learning import forest
from tallymill.learning.boosting import BoostedTrees
from tallymill.learning.features import FeatureSpace, Problem
from tallymill.learning.forest import RandomForest
from tallymill.learning.svm import SupportVectors
from tallymill.runtime.sizes import ROWS_PER_TASK_SETTING, ResultTooLargeError

PROBLEM = Problem("id", "label", ["a", "b", "c"], ["kind"])
FAST_MODELS = [
    SupportVectors(kernel="poly"),
    BoostedTrees(n_trees=5),
    RandomForest(n_trees=5),
]


def make_people(n):
    """Generate ``n`` rows with noisy labels, a third of which have identical features."""
    rng = np.random.default_rng(0)
    people = pd.DataFrame(rng.integers(6, size=(n, 3)), columns=["a", "b", "c"])
    people["kind"] = rng.choice(["x", "y", ""], n)
    people.iloc[: n // 3] = people.iloc[0]
    signal = people.a * people.b - 6 + 4 * (people.kind == "x") + rng.normal(0, 3, n)
    return people.assign(id=np.arange(n) + 2**40, label=(signal > 0).astype("int32"))


def scale_features(people):
    features = pd.get_dummies(people.drop(columns=["id", "label"])).to_numpy(float)
    return (features - features.min(axis=0)) / np.ptp(features, axis=0)


def test_bins_are_balanced_despite_outliers_and_separate_rare_values(spark, results):
    df = spark.range(3200).selectExpr(
        "0 AS trial", "id", "if(id = 0, -1e300, id) AS wide", "int(id > 2) AS rare"
    )
    wide_edges, rare_edges = (
        FeatureSpace.fit(
            df, Problem("id", "label", ["wide", "rare"], n_bins=32), results
        )
        .trials[0]
        .edges
    )
    assert wide_edges == [100 * step - 0.5 for step in range(1, 32)] and rare_edges == [
        0.5
    ]


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (SupportVectors, {"kernel": "cubic"}),
        (SupportVectors, {"kernel": "rbf", "n_landmarks": None}),
        (BoostedTrees, {"l1_penalty": -1}),
        (RandomForest, {"n_trees": 0}),
    ],
)
def test_invalid_hyperparameters_raise_value_error(kind, arguments):
    with pytest.raises(ValueError):
        kind(**arguments)
