"""Test cross-validation and learning curves for user-supplied estimators."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import avg, col, lit, when
from tallymill.operators.sampling import assign_repeated_folds
from tallymill.plans.fuel import models


class MeanEstimator:
    def fit(self, train_df):
        mean = train_df.agg(avg("y")).first()[0]
        return SimpleNamespace(
            transform=lambda df: df.withColumn("prediction", lit(mean))
        )


def test_tree_on_dense_vectors_matches_vector_assembler_pipeline(spark):
    dense_assembler, tree = models.build_regression_tree().getStages()
    feature_cols = dense_assembler.getInputCols()
    feature_exprs = (
        f"greatest(hash(id, {seed}) % 9, 0) AS {name}"
        for seed, name in enumerate(feature_cols)
    )
    cars_df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "double(id % 17) AS mpg", *feature_exprs
    )
    assemblers = dense_assembler, VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    )
    actual, expected = (
        Pipeline(stages=[assembler, tree]).fit(cars_df).transform(cars_df).collect()
        for assembler in assemblers
    )
    assert actual == expected and all(
        len(row.features.values) == len(feature_cols) for row in actual
    )
    for missing in (None, np.nan):
        with pytest.raises(PySparkException, match="feature is missing"):
            dense_assembler.transform(
                cars_df.withColumn(
                    feature_cols[0], when(col("id") == 5, missing).otherwise(1.0)
                )
            ).collect()
