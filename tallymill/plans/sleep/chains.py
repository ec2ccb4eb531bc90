"""Spark ML pipelines for the sleep study. Each takes raw records and is fitted, saved and loaded as one unit."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.learning.classifiers import Settings
from tallymill.operators.sampling import TRAIN
from tallymill.plans.sleep import models
from tallymill.plans.sleep.ingest import PRESSURE_PATTERN, PRESSURE_COLUMNS
from tallymill.plans.sleep.models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PROBLEM
from tallymill.plans.sleep.study import split_labelled_people
from tallymill.runtime.parallel import map_concurrently, run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.sources.tables import Results
from tallymill.stages.classification import create_classifier_stage
from tallymill.stages.features import (
    ColumnSplitter,
    IndicatorEncoder,
    OrdinalEncoder,
    UnitScaler,
)
from tallymill.stages.statistics import CorrelationMatrix


def build_classifier_pipeline(settings: Settings) -> Pipeline:
    """Build a pipeline that adds ``score`` and ``prediction`` to raw records. Only fitting requires a ``label``."""
    classifier = create_classifier_stage(
        settings, keyCol=PROBLEM.key, featuresCol="scaled", levelsCol="levels"
    )
    encoder = IndicatorEncoder(inputCols=CATEGORICAL_COLUMNS)
    scaler = UnitScaler(inputCols=NUMERIC_COLUMNS)
    return Pipeline(stages=[_build_pressure_splitter(), encoder, scaler, classifier])


def build_correlation_pipeline() -> Pipeline:
    """Build a pipeline that correlates the numeric columns, one-hot categories and ordinal-encoded disorder."""
    diagnosis_sql = f"nullif(sleep_disorder, '{models.NO_DISORDER}')"
    diagnosis_stage = SQLTransformer(
        statement=f"SELECT *, {diagnosis_sql} AS diagnosis FROM __THIS__"
    )
    encoder = OrdinalEncoder(
        inputCols=["diagnosis"], outputCols=["sleep_disorder"], codeMissing=True
    )
    correlation_stage = CorrelationMatrix(
        inputCols=[*NUMERIC_COLUMNS, "sleep_disorder"], categoryCols=CATEGORICAL_COLUMNS
    )
    return Pipeline(
        stages=[_build_pressure_splitter(), diagnosis_stage, encoder, correlation_stage]
    )


def run_chains(spark: SparkSession, records: str, results_folder: str) -> DataFrame:
    """Fit and save a pipeline per tuned classifier on a Parquet table of records, then score with the reloaded models.

    The classifiers are fitted on the training set and score all labelled records. The correlation pipeline is saved
    alongside them under ``chains``, and its correlation matrix for the full table is also written.
    """
    results = Results(spark, results_folder)
    raw_df = spark.read.parquet(records)
    labelled_df = materialize(
        raw_df.join(
            split_labelled_people(raw_df).select(PROBLEM.key, "label", "subset"),
            PROBLEM.key,
        )
    )
    tuned_settings = dict(
        zip(
            models.MODEL_NAMES,
            models.TUNED_MODELS[models.MAIN_TEST_PERCENT],
            strict=True,
        )
    )

    def fit_save_and_reload(
        name: str, pipeline: Pipeline, df: DataFrame
    ) -> PipelineModel:
        pipeline.fit(df).save(results.path(f"chains/{name}"))
        return PipelineModel.load(results.path(f"chains/{name}"))

    def fit_and_score(model_name: str) -> DataFrame:
        model = fit_save_and_reload(
            model_name,
            build_classifier_pipeline(tuned_settings[model_name]),
            labelled_df.filter(col("subset") == TRAIN),
        )
        converted_columns = {
            "scaled": vector_to_array("scaled"),
            "prediction": col("prediction").cast("int"),
        }
        scored_df = (
            model.transform(labelled_df)
            .withColumns(converted_columns)
            .withColumn("model", lit(model_name))
        )
        return scored_df.select(
            "model",
            PROBLEM.key,
            "label",
            "subset",
            "hot_names",
            "scaled",
            "score",
            "prediction",
        )

    prediction_dfs, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, fit_and_score, tuned_settings),
        lambda: results.write(
            "correlations",
            fit_save_and_reload(
                "correlations", build_correlation_pipeline(), raw_df
            ).transform(raw_df),
        ),
    )
    return results.write("predictions", reduce(DataFrame.union, prediction_dfs))


def _build_pressure_splitter() -> ColumnSplitter:
    return ColumnSplitter(
        inputCol="blood_pressure",
        outputCols=PRESSURE_COLUMNS,
        piecePattern=PRESSURE_PATTERN,
    )
