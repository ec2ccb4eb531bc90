"""Classifier pipeline stages, trained on a numeric feature vector and optional IndicatorEncoder category indices."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, get, lpad, size

from tallymill.functions.columns import as_column, optimizer_barrier
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.boosting import BoostedTrees
from tallymill.learning.classifiers import Classifiers, Settings
from tallymill.learning.features import Problem
from tallymill.learning.forest import RandomForest
from tallymill.learning.svm import SupportVectors
from tallymill.runtime.scratch import materialize
from tallymill.sources.tables import Results
from tallymill.stages.base import Stage, param

_INT = TypeConverters.toInt
_FLOAT = TypeConverters.toFloat
_TEXT = TypeConverters.toString


class _ColumnParams(Stage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    keyCol = param(
        "keyCol",
        "a column that tells all rows apart, from which random choices are derived",
        _TEXT,
    )
    levelsCol = param(
        "levelsCol", "the level of each category, if there are any", _TEXT
    )
    scoreCol = param(
        "scoreCol",
        "the column for the decision value, or the probability of label 1",
        _TEXT,
    )
    defaults = {"levelsCol": None, "scoreCol": "score"}

    def _inputs(self, dataset: DataFrame, **extra_cols: str) -> DataFrame:
        """Select ``key``, the ``numbers`` and ``levels`` arrays, and ``extra_cols`` aliased to their keywords."""
        levels = as_column(self["levelsCol"] or array().cast("array<int>"))
        aliased = (
            as_column(column).alias(name)
            for name, column in ({"key": self["keyCol"]} | extra_cols).items()
        )
        numeric_features = optimizer_barrier(
            vector_to_array(as_column(self["featuresCol"]))
        )
        return dataset.select(
            *aliased, levels.alias("levels"), numeric_features.alias("numbers")
        )


class _Classifier(Estimator, _ColumnParams):
    """Base classifier estimator. Labels are zero-based. Fitting fails on a missing numeric feature or label.

    Subclasses set ``kind`` to their settings class and ``fields`` to a mapping from settings field to Param name.
    """

    kind: ClassVar[type[Settings]]
    fields: ClassVar[Mapping[str, str]]

    seed = param("seed", "the seed of all random choices", _INT)
    maxBins = param(
        "maxBins", "the most places at which trees may cut a number, plus one", _INT
    )
    defaults = _ColumnParams.defaults | {
        "seed": DEFAULT_SEED,
        "maxBins": Problem.n_bins,
    }

    def __init__(self, **values: Any):
        super().__init__(**values)
        self._setDefault(
            **{name: getattr(self.kind, field) for field, name in self.fields.items()}
        )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        train_df = materialize(self._inputs(dataset, label=self["labelCol"]))
        dimension_cols = size("numbers"), size("levels"), "label"
        n_numeric, n_categorical, max_label = train_df.agg(
            *map(F.max, dimension_cols)
        ).first()
        numeric_cols = [f"number_{index}" for index in range(n_numeric or 1)]
        category_cols = [f"category_{index}" for index in range(n_categorical or 0)]
        problem = Problem(
            "key",
            "label",
            numeric_cols,
            category_cols,
            max(int(max_label or 0) + 1, 2),
            self["maxBins"],
        )
        settings = self.kind(
            **{field: self[name] for field, name in self.fields.items()}
        )
        fitted = Classifiers.fit(
            _expand_feature_arrays(train_df, problem),
            problem,
            [settings],
            seed=self["seed"],
        )
        return self._copyValues(ClassifierModel(fitted))


class SupportVectorClassifier(_Classifier):
    """See :class:`tallymill.learning.svm.SupportVectors`."""

    c = param("c", "the weight of the summed hinge loss", _FLOAT)
    gamma = param("gamma", "the scale of the kernel", _FLOAT)
    kernel = param("kernel", "linear, rbf, poly or sigmoid", _TEXT)
    numLandmarks = param(
        "numLandmarks",
        "the kernels in the decision function; None for the exact cubic one",
        _INT,
    )
    maxIter = param("maxIter", "the most passes over the rows", _INT)
    kind = SupportVectors
    fields = {
        "c": "c",
        "gamma": "gamma",
        "kernel": "kernel",
        "n_landmarks": "numLandmarks",
        "max_passes": "maxIter",
    }


class BoostedTreesClassifier(_Classifier):
    """See :class:`tallymill.learning.boosting.BoostedTrees`."""

    stepSize = param("stepSize", "the learning rate", _FLOAT)
    maxDepth = param("maxDepth", "the greatest depth of a leaf", _INT)
    numTrees = param("numTrees", "the number of trees", _INT)
    l1Penalty = param(
        "l1Penalty", "the penalty on the absolute value of each leaf", _FLOAT
    )
    l2Penalty = param(
        "l2Penalty", "the penalty on half the square of each leaf", _FLOAT
    )
    minCurvature = param(
        "minCurvature", "the least sum of second derivatives in a leaf", _FLOAT
    )
    kind = BoostedTrees
    fields = {
        "learning_rate": "stepSize",
        "max_depth": "maxDepth",
        "n_trees": "numTrees",
        "l1_penalty": "l1Penalty",
        "l2_penalty": "l2Penalty",
        "min_curvature": "minCurvature",
    }


class ForestClassifier(_Classifier):
    """See :class:`tallymill.learning.forest.RandomForest`."""

    maxDepth = param(
        "maxDepth", "the greatest depth of a leaf; None for no limit", _INT
    )
    minLeaf = param("minLeaf", "the fewest rows in a leaf", _INT)
    minSplit = param("minSplit", "the fewest rows in a node that is split", _INT)
    numTrees = param("numTrees", "the number of trees", _INT)
    maxResample = param("maxResample", "about the most rows that a tree draws", _INT)
    kind = RandomForest
    fields = {
        "max_depth": "maxDepth",
        "min_leaf": "minLeaf",
        "min_split": "minSplit",
        "n_trees": "numTrees",
        "max_resample": "maxResample",
    }


class ClassifierModel(Model, _ColumnParams):
    """A fitted classifier. Adds score and prediction columns, both null for rows with a missing numeric feature."""

    def __init__(self, classifiers: Classifiers | None = None):
        super().__init__()
        self.classifiers = classifiers

    def save_fitted(self, store: Results) -> None:
        self.classifiers.save(store)

    def load_fitted(self, store: Results) -> None:
        self.classifiers = Classifiers.load(store)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        valid_df = self._inputs(dataset).filter(
            forall("numbers", lambda value: F.abs(value) < math.inf)
        )
        predicted_df = self.classifiers.predict(
            _expand_feature_arrays(valid_df, self.classifiers.space.problem)
        )
        outputs = self["scoreCol"], self["predictionCol"]
        scored_df = predicted_df.select(
            "key", "score", col("prediction").cast("double")
        ).toDF("_key", *outputs)
        return (
            dataset.drop(*outputs)
            .join(scored_df, as_column(self["keyCol"]) == col("_key"), "left")
            .drop("_key")
        )


def create_classifier_stage(settings: Settings, **values: Any) -> Estimator:
    """Create the estimator that matches ``settings``, passing ``values`` as additional Params."""
    stage_classes = SupportVectorClassifier, BoostedTreesClassifier, ForestClassifier
    (stage_cls,) = (
        candidate for candidate in stage_classes if isinstance(settings, candidate.kind)
    )
    return stage_cls(
        **{name: getattr(settings, field) for field, name in stage_cls.fields.items()},
        **values,
    )


def _expand_feature_arrays(df: DataFrame, problem: Problem) -> DataFrame:
    """Expand the feature arrays into columns. Category indices are zero-padded so they sort correctly as strings."""
    numeric_cols = {
        name: get("numbers", index) for index, name in enumerate(problem.numbers)
    }
    category_cols = {
        name: lpad(get("levels", index), 10, "0")
        for index, name in enumerate(problem.categories)
    }
    return df.withColumns(numeric_cols | category_cols).drop("numbers", "levels")
