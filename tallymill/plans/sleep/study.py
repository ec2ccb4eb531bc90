"""End-to-end sleep study pipeline and the steps it shares with the individual reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, element_at, explode, lit, when

from tallymill.functions.aggregates import has_multiple_values
from tallymill.functions.numbers import is_finite
from tallymill.functions.text import map_values
from tallymill.learning.classifiers import Classifiers
from tallymill.learning.imputation import impute_categories
from tallymill.learning.selection import select_models
from tallymill.learning.svm import SupportVectors
from tallymill.learning.tuning import (
    N_FOLDS,
    Grid,
    cross_validate,
    summarize_accuracies,
)
from tallymill.operators import profiling
from tallymill.operators.cleaning import (
    REASON_COLUMN,
    all_present,
    reject_incomplete_rows,
    replace_null_tokens,
)
from tallymill.operators.correlation import indicator_correlation_table
from tallymill.operators.encoding import (
    MAX_LEVELS,
    Vocabulary,
    indicator_names,
    list_levels,
    with_indicator_columns,
)
from tallymill.operators.joins import align_columns
from tallymill.operators.metrics import binary_scores
from tallymill.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    split_rows,
    split_rows_by_schemes,
)
from tallymill.plans.sleep import models
from tallymill.plans.sleep.ingest import ingest_sleep_records, split_blood_pressure
from tallymill.plans.sleep.models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tallymill.runtime.parallel import map_concurrently, run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import broadcast_if_small, create_small_df
from tallymill.sources.lines import OK, read_lines
from tallymill.sources.tables import Results

# Person IDs are not unique across exports, so the study uses line_id as the record key.
_PROBLEM = replace(models.PROBLEM, key="line_id")
_PREDICTION_COLUMNS = ("score", "prediction")


def run_sleep_study(
    spark: SparkSession,
    csv_folder: str,
    results_folder: str,
    line_ending: str | None = None,
) -> DataFrame:
    """Run the study on CSV exports, write the result tables and return the leaderboard (three models, four splits).

    People with neither disorder get an imputed label and are included in training. Only observed labels are used for
    evaluation, because the metrics would otherwise partly measure agreement with the imputer.
    """
    results = Results(spark, results_folder)
    records = ingest_sleep_records(read_lines(spark, csv_folder, line_ending), results)
    people = records.filter(
        all_present(records, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    ).drop("status")
    leaderboard, _ = run_concurrently(
        spark,
        lambda: _write_leaderboard(people, results),
        lambda: _write_eda_results(people, results),
    )
    return leaderboard


def select_labelled_people(records: DataFrame) -> DataFrame:
    """Return the key, label and features of typed records with one of the two disorders and no missing features."""
    people = models.with_label(split_blood_pressure(records))
    required = ["label", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    return materialize(
        people.filter(all_present(people, required)).select(
            models.PROBLEM.key, *required
        )
    )


def split_labelled_people(records: DataFrame) -> DataFrame:
    """Assign each row from :func:`select_labelled_people` to a train, validation or test ``subset``."""
    return split_rows(
        select_labelled_people(records),
        models.PROBLEM.key,
        models.get_split_scheme(models.MAIN_TEST_PERCENT),
    )


def run_model_selection(
    spark: SparkSession,
    records: str,
    results_folder: str,
    test_percents: Sequence[int] = tuple(models.TUNED_MODELS),
    grids: Mapping[str, Grid] = models.GRIDS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Tune every classifier on each split of a Parquet table, evaluate the best candidates and select among them."""
    schemes = {
        str(percent): models.get_split_scheme(percent) for percent in test_percents
    }
    people = select_labelled_people(spark.read.parquet(records))
    results = Results(spark, results_folder)
    selection = select_models(people, models.PROBLEM, schemes, grids, results, n_folds)
    return selection.select(
        col("scheme").cast("int").alias("test_percent"), *selection.columns[1:]
    )


def score_by_exact_kernel(
    people: DataFrame, c: float, gamma: float, model_store: Results
) -> DataFrame:
    """Fit and save an exact cubic-kernel SVM on all labelled rows, then score every row with no missing features.

    Scores and predictions are null unless both classes are present.
    """
    complete_df = people.filter(
        all_present(people, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    )
    label = col("label")
    has_both_classes = complete_df.agg(has_multiple_values(label)).first()[0]
    exact_svm = SupportVectors(c, gamma, "poly", n_landmarks=None)
    classifiers = Classifiers.fit(
        complete_df.filter(label.isNotNull() & lit(bool(has_both_classes))),
        models.PROBLEM,
        [exact_svm],
        model_store,
    )
    return classifiers.predict(complete_df, ["label"]).drop("candidate")


def save_models(spark: SparkSession, records: str, model_folder: str) -> DataFrame:
    """Fit and save the three tuned classifiers on a Parquet table's training split and return their holdout metrics."""
    people = split_labelled_people(spark.read.parquet(records))
    is_training = col("subset") == TRAIN
    candidates = models.TUNED_MODELS[models.MAIN_TEST_PERCENT]
    model_store = Results(spark, model_folder)
    classifiers = Classifiers.fit(
        people.filter(is_training), models.PROBLEM, candidates, model_store
    )
    predictions = with_model_names(
        classifiers.predict(people.filter(~is_training), ["subset", "label"])
    )
    return binary_scores(predictions, ["model", "subset"])


def score_delivery(
    spark: SparkSession,
    model_folder: str,
    csv_folder: str,
    results_folder: str,
    line_ending: str | None = None,
) -> DataFrame:
    """Score a folder of CSV exports with saved classifiers, without fitting anything on the new data."""
    return score_lines(
        read_lines(spark, csv_folder, line_ending),
        model_folder,
        Results(spark, results_folder),
    )


def score_lines(lines: DataFrame, model_folder: str, results: Results) -> DataFrame:
    """Return one prediction row per saved ``model`` and record, with a ``status`` of rejected, incomplete or scored.

    Also writes the rejected and incomplete lines with their reasons to ``results``, along with each model's metrics
    on the labelled lines.
    """
    classifiers = Classifiers.load(Results(results.spark, model_folder))
    key = _PROBLEM.key
    records = models.with_label(ingest_sleep_records(lines, results))
    is_ok = col("status") == OK
    complete_df, incomplete_df = reject_incomplete_rows(
        records.filter(is_ok), [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )
    # Person IDs are not unique within a delivery, so put line_id in the key column that the models expect.
    rekeyed_df = complete_df.withColumns(
        {"own_id": col("person_id"), classifiers.space.problem.key: col(key)}
    )
    scored_df = classifiers.predict(rekeyed_df, ["own_id", "label"]).toDF(
        key, "person_id", "label", "candidate", *_PREDICTION_COLUMNS
    )

    unscored_df = records.filter(~is_ok).unionByName(incomplete_df.drop(REASON_COLUMN))
    status = when(is_ok, "incomplete").otherwise("rejected").alias("status")
    candidate = explode(lit(list(classifiers.kinds))).alias("candidate")
    unscored_df = unscored_df.select(key, "person_id", "label", status, candidate)
    combined_df = scored_df.withColumn("status", lit("scored")).unionByName(
        unscored_df, allowMissingColumns=True
    )
    model = map_values("candidate", classifiers.kinds).alias("model")
    predictions = results.write(
        "predictions",
        combined_df.select(
            model, key, "person_id", "status", "label", *_PREDICTION_COLUMNS
        ),
    )
    results.write_all(
        incomplete_lines=incomplete_df, metrics=binary_scores(predictions, ["model"])
    )
    return predictions


def write_feature_table(
    people: DataFrame, key: str, results: Results, max_indicators: int = MAX_LEVELS
) -> tuple[DataFrame, dict[str, str]]:
    """Write a table with each person's numeric features, one-hot encoded categories and imputed label.

    Returns the stored table and a mapping between indicator columns and their exact ``column_value`` names. The mapping
    is stored too, because column names are case-insensitive and ``gender_Female`` would collide with ``gender_female``.
    Raises if there are more than ``max_indicators`` levels, to guard against encoding an ID column as a category.
    """
    levels = list_levels(people, CATEGORICAL_COLUMNS, max_indicators)
    name_mapping = indicator_names(levels)
    feature_dfs = [
        people.select(
            key,
            *(when(is_finite(name), col(name)).alias(name) for name in NUMERIC_COLUMNS),
        ),
        with_indicator_columns(people.select(key, *CATEGORICAL_COLUMNS), levels),
        impute_bmi_and_label(people, key).select(key, "label", "label_imputed"),
    ]
    mapping_df = create_small_df(
        results.spark, name_mapping.items(), "column_name string, indicator string"
    )
    return (
        results.write_all(
            features=align_columns(feature_dfs, key), indicator_names=mapping_df
        )["features"],
        name_mapping,
    )


def compute_category_frequencies(
    people: DataFrame, null_tokens: Sequence[str] = (models.NO_DISORDER,)
) -> DataFrame:
    """Return the count and share of each categorical value, treating disorders in ``null_tokens`` as missing."""
    cleaned_df = replace_null_tokens(people, null_tokens, ["sleep_disorder"])
    return profiling.category_frequencies(
        cleaned_df, [*CATEGORICAL_COLUMNS, "sleep_disorder"]
    )


def compute_encoded_correlations(people: DataFrame) -> DataFrame:
    """Compute correlations among numeric columns, one-hot encoded categories (first level dropped) and the disorder.

    The disorder is ordinal-encoded in code-point order, with one extra code for people who have none.
    """
    cleaned_df = replace_null_tokens(people, [models.NO_DISORDER], ["sleep_disorder"])
    vocabulary = Vocabulary(
        broadcast_if_small(Vocabulary.fit(cleaned_df, ["sleep_disorder"]).table)
    )
    code = coalesce("disorder_code", lit(vocabulary.table.count()))
    encoded_df = vocabulary.encode(
        cleaned_df, {"sleep_disorder": "disorder_code"}
    ).withColumn("sleep_disorder", code)
    return indicator_correlation_table(
        encoded_df, [*NUMERIC_COLUMNS, "sleep_disorder"], CATEGORICAL_COLUMNS
    )


def impute_bmi_and_label(people: DataFrame, key: str) -> DataFrame:
    """Impute ``bmi_category`` and then ``label``, flagging imputed values in ``bmi_imputed`` and ``label_imputed``."""
    disorder = col("sleep_disorder")
    cleaned_df = people.withColumn(
        "sleep_disorder", when(disorder.isin(*models.DISORDER_CODES), disorder)
    )
    imputed_df = impute_categories(
        cleaned_df,
        key,
        ["bmi_category", "sleep_disorder"],
        NUMERIC_COLUMNS,
        ["gender", "occupation"],
    )
    flag_renames = {
        "bmi_category_imputed": "bmi_imputed",
        "sleep_disorder_imputed": "label_imputed",
    }
    return models.with_label(imputed_df).withColumnsRenamed(flag_renames)


def with_model_names(df: DataFrame) -> DataFrame:
    """Replace the ``candidate`` index of the three tuned models with a leading ``model`` name column."""
    model_name = element_at(lit(list(models.MODEL_NAMES)), col("candidate"))
    return df.select(model_name.alias("model"), "*").drop("candidate")


def _write_eda_results(people: DataFrame, results: Results) -> None:
    results.write_all(
        correlations=lambda: compute_encoded_correlations(people),
        numeric_summary=lambda: profiling.describe_columns(people, NUMERIC_COLUMNS),
        frequencies=compute_category_frequencies(people),
        column_profile=profiling.profile_columns(people),
    )


def _write_leaderboard(people: DataFrame, results: Results) -> DataFrame:
    labelled_df = results.write(
        "labelled_people", impute_bmi_and_label(people, _PROBLEM.key)
    )
    schemes = {
        str(percent): models.get_split_scheme(percent)
        for percent in models.TUNED_MODELS
    }
    splits = results.write(
        "splits", split_rows_by_schemes(labelled_df, _PROBLEM.key, schemes)
    )

    evaluations = map_concurrently(
        results.spark,
        lambda percent: _evaluate_split(splits, percent, results),
        models.TUNED_MODELS,
    )
    predictions, accuracies = (
        reduce(DataFrame.union, dfs) for dfs in zip(*evaluations, strict=True)
    )
    stored_predictions = results.write_all(
        predictions=predictions, training_accuracy=accuracies
    )["predictions"]

    observed_df = stored_predictions.withColumn(
        "label", when(~col("label_imputed"), col("label"))
    )
    leaderboard_keys = product(
        models.TUNED_MODELS, models.MODEL_NAMES, (VALIDATION, TEST)
    )
    keys_df = create_small_df(
        results.spark, leaderboard_keys, "test_percent int, model string, subset string"
    )
    metrics = binary_scores(observed_df, keys_df.columns)
    return results.write(
        "leaderboard", keys_df.join(metrics, keys_df.columns, "left").fillna(0)
    )


def _evaluate_split(
    splits: DataFrame, test_percent: int, results: Results
) -> list[DataFrame]:
    """Return the three models' holdout predictions and their 10-fold cross-validation accuracy on the training set."""
    split_df = splits.filter(col("scheme") == str(test_percent))
    is_training = col("subset") == TRAIN
    split_store = results.subfolder(f"test_{test_percent}")
    classifiers, accuracies = cross_validate(
        split_df.filter(is_training),
        _PROBLEM,
        models.TUNED_MODELS[test_percent],
        split_store,
        refit=True,
    )
    predictions = classifiers.predict(
        split_df.filter(~is_training), ["subset", "label", "label_imputed"]
    )
    dfs = materialize(predictions), summarize_accuracies(accuracies)
    return [
        with_model_names(df).select(lit(test_percent).alias("test_percent"), "*")
        for df in dfs
    ]
