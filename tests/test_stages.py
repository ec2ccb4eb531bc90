"""Tests for pipeline stages: parity with direct queries, persistence and Spark ML integration."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tallymill.cli import main
from tallymill.learning.forest import RandomForest
from tallymill.learning.svm import SupportVectors
from tallymill.plans.sleep import chains, queries, sql
from tallymill.plans.sleep.models import (
    CATEGORICAL_COLUMNS,
    MODEL_NAMES,
    NUMERIC_COLUMNS,
)
from tallymill.runtime.parallel import map_concurrently
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.tables import get_table_path
from tallymill.stages.classification import ForestClassifier
from tallymill.stages.features import (
    ColumnSplitter,
    IndicatorEncoder,
    OrdinalEncoder,
    UnitScaler,
)
from tallymill.stages.statistics import CorrelationMatrix
from tests.support import NAN, assert_matches_sql, assert_same_rows
from tests.test_learning import make_people
from tests.test_sleep_queries import read_complete_people

ROW_SCHEMA = "id int, kind string, size string, level double"


def test_saved_pipelines_match_direct_queries(spark, varied_dir, results, tmp_path):
    records_path = get_table_path(varied_dir, "sleep_records")
    scored_df = chains.run_chains(spark, records_path, results.folder)
    direct_dfs = map_concurrently(
        spark,
        lambda model: getattr(queries, f"{model}_classify")(spark, varied_dir),
        MODEL_NAMES,
    )
    for model, expected_df in zip(MODEL_NAMES, direct_dfs, strict=True):
        assert_same_rows(
            scored_df.where(scored_df.model == model).select(expected_df.columns),
            expected_df,
            1e-6,
        )
    assert_matches_sql(
        results.read("correlations"), sql.ENCODED_CORRELATION_MATRIX, varied_dir
    )

    scored_pdf = scored_df.toPandas()
    people_pdf = (
        read_complete_people(varied_dir).loc[scored_pdf.person_id].reset_index()
    )
    train_pdf = people_pdf[scored_pdf.subset == "train"]
    numeric_pdf = people_pdf[list(NUMERIC_COLUMNS)]
    train_min = train_pdf[list(NUMERIC_COLUMNS)].min()
    train_max = train_pdf[list(NUMERIC_COLUMNS)].max()
    assert np.allclose(
        list(scored_pdf.scaled), (numeric_pdf - train_min) / (train_max - train_min)
    )
    train_indicators = {
        f"{column}_{value}"
        for column in CATEGORICAL_COLUMNS
        for value in train_pdf[column]
    }
    row_indicators = zip(
        *(f"{column}_" + people_pdf[column] for column in CATEGORICAL_COLUMNS),
        strict=True,
    )
    assert list(map(list, scored_pdf.hot_names)) == [
        [name for name in names if name in train_indicators] for names in row_indicators
    ]

    main(
        [
            "apply-chain",
            results.path("chains/forest"),
            records_path,
            str(tmp_path / "everybody"),
        ]
    )
    transformed_df = spark.read.parquet(str(tmp_path / "everybody/transformed"))
    assert (
        transformed_df.count()
        == spark.read.parquet(records_path).count()
        > transformed_df.where("score >= 0").count()
    )
    labelled_df = transformed_df.join(direct_dfs[2], "person_id", "left_semi")
    assert_same_rows(
        labelled_df.select("person_id", "score"),
        direct_dfs[2].select("person_id", "score"),
    )


def test_pipelines_fit_and_save_on_empty_input(spark, data_dirs):
    assert queries.sleep_saved_stages(spark, data_dirs["empty"]).collect() == []


def test_loaded_encoders_and_scaler_use_only_training_categories_and_ranges(
    spark, tmp_path
):
    stages = [
        ColumnSplitter(inputCol="size", outputCols=["wide", "high"], separator="x"),
        OrdinalEncoder(inputCols=["kind"], outputCols=["code"]),
        IndicatorEncoder(inputCols=["kind"]),
        UnitScaler(inputCols=["wide", "high", "level"]),
    ]
    train_df = create_small_df(
        spark, [(1, "b", "2x5", None), (2, "B", "4x5", NAN)], ROW_SCHEMA
    )
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "chain"))
    test_df = create_small_df(
        spark,
        [(3, "b", "8x7", 1.0), (4, "new", "1x", 1.0), (5, None, "0x5", None)],
        ROW_SCHEMA,
    )
    rows = PipelineModel.load(str(tmp_path / "chain")).transform(test_df).collect()
    expected = [
        (3, 1, [0, 1], ["kind_b"], [1], [3, 2, NAN]),
        (4, None, [0, 0], [], [None], [NAN] * 3),
        (5, None, [0, 0], [], [None], [-1, 0, NAN]),
    ]
    actual = [
        (
            row.id,
            row.code,
            row.indicators.values,
            row.hot_names,
            row.levels,
            row.scaled.values,
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_stages_work_with_spark_ml_assembler_and_classifier(spark):
    people_df = spark.createDataFrame(make_people(200))
    assembler = VectorAssembler(
        inputCols=["scaled", "indicators"], outputCol="features", handleInvalid="keep"
    )
    stages = [
        IndicatorEncoder(inputCols=["kind"]),
        UnitScaler(inputCols=["a", "b"]),
        assembler,
    ]
    model = Pipeline(stages=[*stages, LogisticRegression(maxIter=10)]).fit(people_df)
    assert (
        model.stages[-1].numFeatures == 5
        and BinaryClassificationEvaluator().evaluate(model.transform(people_df)) > 0.9
    )


def test_train_validation_split_tunes_classifier_params(spark):
    df = spark.range(300).selectExpr("id", "id % 3 AS x", "double(id % 3 = 1) AS label")
    forest = ForestClassifier(keyCol="id", numTrees=1)
    search = TrainValidationSplit(
        estimator=Pipeline(
            stages=[VectorAssembler(inputCols=["x"], outputCol="features"), forest]
        ),
        estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, [1, 2]).build(),
        evaluator=BinaryClassificationEvaluator(rawPredictionCol="score"),
        parallelism=2,
        seed=0,
    ).fit(df)
    assert search.validationMetrics[0] < search.validationMetrics[1] == 1
    assert search.bestModel.stages[-1].classifiers.candidates == {
        1: RandomForest(max_depth=2, n_trees=1)
    }


def test_unfitted_pipeline_round_trip_preserves_params(spark, tmp_path):
    pipeline = chains.build_classifier_pipeline(
        SupportVectors(c=2, kernel="poly", n_landmarks=None)
    )
    pipeline.save(str(tmp_path / "chain"))
    for stage, loaded in zip(
        pipeline.getStages(),
        Pipeline.load(str(tmp_path / "chain")).getStages(),
        strict=True,
    ):
        assert (
            type(loaded) is type(stage)
            and loaded.explainParams() == stage.explainParams()
        )


def test_correlation_matrix_works_without_categorical_columns(spark):
    matrix_df = CorrelationMatrix(inputCols=["id", "down"]).transform(
        spark.range(5).selectExpr("id", "-id AS down")
    )
    assert_same_rows(
        matrix_df,
        [
            ("id", "id", 1.0),
            ("id", "down", -1.0),
            ("down", "id", -1.0),
            ("down", "down", 1.0),
        ],
    )
