"""Standalone sleep study queries over a folder of Parquet tables. Side outputs go to the shared scratch space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when

from tallymill.functions.columns import as_column
from tallymill.functions.text import map_values
from tallymill.operators import histograms, profiling, sampling
from tallymill.operators.encoding import RangeScaler, Vocabulary
from tallymill.plans.sleep import chains, models, study
from tallymill.plans.sleep.ingest import split_blood_pressure
from tallymill.plans.sleep.models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PROBLEM
from tallymill.runtime.scratch import materialize, scratch_folder
from tallymill.sources.tables import Results, read_table, get_table_path

_KEY = PROBLEM.key
_MAIN_MODELS = dict(
    zip(models.MODEL_NAMES, models.TUNED_MODELS[models.MAIN_TEST_PERCENT], strict=True)
)


def sleep_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per numeric column, including both blood pressures."""
    return profiling.describe_columns(_load_people(spark, sf_dir), NUMERIC_COLUMNS)


def category_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of each gender, occupation, BMI category and disorder."""
    return study.compute_category_frequencies(_records(spark, sf_dir))


def category_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of all people in the normal BMI category, under either spelling."""
    return profiling.compute_category_share(
        _records(spark, sf_dir), "bmi_category", ["Normal", "Normal Weight"]
    )


def encoded_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson correlations among the numeric columns, one-hot categories and encoded disorder."""
    return study.compute_encoded_correlations(_load_people(spark, sf_dir))


def pair_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pair plot data: a 10x10 histogram for each pair of numeric columns."""
    return histograms.joint_bins(_load_people(spark, sf_dir), NUMERIC_COLUMNS)


def pivot_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean sleep duration by occupation and BMI category, pivoted on gender and disorder."""
    pivot_values = {
        "male_apnea": ("Male", "Sleep Apnea"),
        "male_insomnia": ("Male", "Insomnia"),
        "female_apnea": ("Female", "Sleep Apnea"),
        "female_insomnia": ("Female", "Insomnia"),
    }
    group_columns = ["occupation", "bmi_category"]
    pivot_columns = ["gender", "sleep_disorder"]
    return profiling.pivot_means(
        _records(spark, sf_dir),
        group_columns,
        pivot_columns,
        pivot_values,
        "sleep_duration",
    )


def ordinal_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode string columns with fixed mappings or a saved vocabulary, and also decode the vocabulary codes."""
    people_df = _records(spark, sf_dir)
    prefixes = {"occupation": "occupation", "bmi_category": "bmi"}
    vocabulary = _fit_and_save_vocabulary(people_df, list(prefixes))
    code_columns, decoded_columns = (
        {column: f"{prefix}_{suffix}" for column, prefix in prefixes.items()}
        for suffix in ("code", "decoded")
    )
    encoded_df = materialize(
        vocabulary.encode(
            people_df.select(_KEY, "gender", "sleep_disorder", *code_columns),
            code_columns,
        )
    )
    return vocabulary.decode(encoded_df, code_columns, decoded_columns).select(
        _KEY,
        map_values("gender", models.GENDER_CODES).alias("gender_code"),
        map_values("sleep_disorder", models.DISORDER_CODES).alias("disorder_code"),
        *code_columns.values(),
        *decoded_columns.values(),
    )


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the categorical columns of all records, using a saved vocabulary fitted on labelled records."""
    people_df = _load_people(spark, sf_dir)
    vocabulary = _fit_and_save_vocabulary(
        _filter_labelled(people_df), CATEGORICAL_COLUMNS
    )
    return vocabulary.one_hot(people_df, CATEGORICAL_COLUMNS).select(
        _KEY, "indicators", "hot_names"
    )


def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the numeric columns of all records, using ranges fitted on labelled records."""
    people_df = _load_people(spark, sf_dir)
    scaled_df = RangeScaler.fit(_filter_labelled(people_df), NUMERIC_COLUMNS).transform(
        people_df
    )
    return scaled_df.select(
        _KEY, col("label").isNotNull().alias("is_training"), *NUMERIC_COLUMNS
    )


def three_way_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each person to a subset under the study's four splits and a 70/10/20 split with sizes rounded down."""
    schemes = {
        f"test_{percent}": models.get_split_scheme(percent)
        for percent in models.TUNED_MODELS
    }
    schemes["floor_70_10"] = sampling.SplitScheme(
        validation_percent=10, test_percent=20, test_takes_rest=True
    )
    split_df = sampling.split_rows_by_schemes(
        _records(spark, sf_dir).select(_KEY), _KEY, schemes
    )
    return split_df.select("scheme", _KEY, "subset")


def impute_by_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's BMI category and label, with missing values imputed by random forests and flagged."""
    imputed_df = study.impute_bmi_and_label(_load_people(spark, sf_dir), _KEY)
    return imputed_df.select(
        _KEY, "bmi_category", "bmi_imputed", "label", "label_imputed"
    )


def sleep_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wide feature table and return each person's row with the names of its active one-hot indicators."""
    features_df, indicator_names = study.write_feature_table(
        _load_people(spark, sf_dir), _KEY, Results.in_scratch(spark, "sleep")
    )
    active_names = array(
        *(
            when(as_column(column) == 1, name)
            for column, name in indicator_names.items()
        )
    ).cast("array<string>")
    summary_columns = lit(len(indicator_names)).alias("n_indicators"), array_compact(
        active_names
    ).alias("hot_names")
    return features_df.select(
        _KEY, *NUMERIC_COLUMNS, *summary_columns, "label", "label_imputed"
    )


def svm_exact_kernel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's decision value from an SVM with an exact cubic kernel, fitted on all labelled records."""
    svm_settings = _MAIN_MODELS["svm"]
    return study.score_by_exact_kernel(
        _load_people(spark, sf_dir),
        svm_settings.c,
        svm_settings.gamma,
        Results.in_scratch(spark, "sleep"),
    )


def sleep_saved_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the three classifier pipelines, and return features and scores for each labelled record."""
    return chains.run_chains(
        spark, get_table_path(sf_dir, "sleep_records"), scratch_folder(spark, "sleep")
    )


def sleep_model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each split, report each classifier's best grid result, its holdout metrics and the model validation selects."""
    return study.run_model_selection(
        spark, get_table_path(sf_dir, "sleep_records"), scratch_folder(spark, "sleep")
    )


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sleep_records")


def _load_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.with_label(split_blood_pressure(_records(spark, sf_dir)))


def _filter_labelled(people_df: DataFrame) -> DataFrame:
    return people_df.filter(col("label").isNotNull())


def _fit_and_save_vocabulary(
    people_df: DataFrame, columns: Sequence[str]
) -> Vocabulary:
    results = Results.in_scratch(people_df.sparkSession, "sleep")
    return Vocabulary(
        results.write("vocabulary", Vocabulary.fit(people_df, columns).table)
    )


def _load_split_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return study.split_labelled_people(_records(spark, sf_dir))


def _load_training_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _load_split_people(spark, sf_dir).filter(col("subset") == sampling.TRAIN)
