"""Test the sleep study's queries against reference SQL, exact row counts or held-out accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tallymill.plans.sleep import models, queries, sql, study
from tallymill.plans.sleep.models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tallymill.runtime.sizes import ResultTooLargeError
from tallymill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_queries_with_sql,
    read_pandas,
)

SMALL_GRIDS = {
    "svm": replace(
        models.SVM_GRID, values={"c": (0.001, 1), "gamma": (1,), "kernel": ("linear",)}
    ),
    "forest": replace(
        models.FOREST_GRID,
        values={**models.FOREST_GRID.values, "max_depth": (1, 4), "n_trees": (5,)},
    ),
}


def read_people(data_dir):
    people = read_pandas(data_dir, "sleep_records").set_index("person_id").sort_index()
    pressure = (
        people.blood_pressure.astype(object)
        .str.extract(r"\A([0-9]{1,3})/([0-9]{1,3})\Z")
        .astype(float)
    )
    label = people.sleep_disorder.map({"Sleep Apnea": 0, "Insomnia": 1})
    return people.assign(systolic=pressure[0], diastolic=pressure[1], label=label)


def read_complete_people(data_dir):
    return read_people(data_dir).dropna(
        subset=["label", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )


def expected_split_sizes(n, test_percent):
    n_test = -(-test_percent * n // 100)
    n_validation = -(-10 * (n - n_test) // (100 - test_percent))
    return [n - n_test - n_validation, n_validation, n_test]


def count_rows_per_subset(rows):
    return [(rows.subset == name).sum() for name in ("train", "validation", "test")]


@pytest.mark.parametrize("name", list_queries_with_sql(queries, sql))
def test_query_matches_sql(spark, any_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, any_dir), getattr(sql, name.upper()), any_dir
    )


@pytest.mark.parametrize("name", ["ordinal_encode", "one_hot_encode"])
def test_query_matches_sql_on_large_table_code_path(spark, odd_dir, as_if_large, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), getattr(sql, name.upper()), odd_dir
    )


def test_splits_have_exact_sizes(spark, any_dir):
    ids = list(read_people(any_dir).index)
    n = len(ids)
    splits = queries.three_way_split(spark, any_dir).toPandas()
    sizes = {
        f"test_{percent}": expected_split_sizes(n, percent)
        for percent in (40, 30, 20, 10)
    }
    sizes["floor_70_10"] = [7 * n // 10, n // 10, n - 7 * n // 10 - n // 10]
    for scheme, expected in sizes.items():
        scheme_rows = splits[splits.scheme == scheme]
        assert (
            sorted(scheme_rows.person_id) == ids
            and count_rows_per_subset(scheme_rows) == expected
        )


def test_imputation_fills_only_missing_values_in_eligible_rows(spark, any_dir):
    people = read_people(any_dir)
    imputed = (
        queries.impute_by_forest(spark, any_dir)
        .toPandas()
        .set_index("person_id")
        .sort_index()
    )
    is_eligible = people[["gender", "occupation", *NUMERIC_COLUMNS]].notna().all(axis=1)
    for column, flag in (("bmi_category", "bmi_imputed"), ("label", "label_imputed")):
        observed = people[column].dropna()
        assert list(imputed[flag]) == list(is_eligible & people[column].isna())
        assert imputed[column][~imputed[flag]].dropna().to_dict() == observed.to_dict()
        assert imputed[column][imputed[flag]].isin(observed).all()


def test_model_selection_on_empty_input_returns_zeros_and_selects_first_model(
    spark, data_dirs, results
):
    records_path = f"{data_dirs['empty']}/sleep_records.parquet"
    leaderboard_df = study.run_model_selection(
        spark, records_path, results.folder, (40,), SMALL_GRIDS
    )
    assert_same_rows(
        leaderboard_df,
        [
            (40, model, 0, 0, 0, 1, None, None, *[0.0] * 5, model == "svm")
            for model in SMALL_GRIDS
        ],
    )


def test_exact_kernel_svm_returns_null_scores_for_single_class_input(
    spark, degenerate_dir
):
    expected = [
        (person_id, 1, None, None)
        for person_id in read_complete_people(degenerate_dir).index
    ]
    assert_same_rows(queries.svm_exact_kernel(spark, degenerate_dir), expected)


def test_feature_table_has_one_column_per_case_sensitive_category(
    spark, odd_dir, side_outputs
):
    rows = (
        queries.sleep_feature_table(spark, odd_dir)
        .toPandas()
        .set_index("person_id")
        .sort_index()
    )
    indicator_names = dict(side_outputs[0].read("indicator_names").collect())
    features = (
        side_outputs[0]
        .read("features")
        .toPandas()
        .set_index("person_id")
        .sort_index()
        .rename(columns=indicator_names)
    )
    people = read_people(odd_dir)
    expected = pd.get_dummies(people[list(CATEGORICAL_COLUMNS)], dtype="int32")
    assert list(features) == [
        *NUMERIC_COLUMNS,
        *expected,
        "label",
        "label_imputed",
    ] and features[list(expected)].equals(expected)
    assert (
        features.gender_Female.any()
        and features.gender_female.any()
        and set(rows.n_indicators) == {len(indicator_names)}
    )
    assert np.allclose(
        features[list(NUMERIC_COLUMNS)], people[list(NUMERIC_COLUMNS)], equal_nan=True
    )
    assert (
        features.label[~features.label_imputed].dropna().to_dict()
        == people.label.dropna().to_dict()
    )
    assert list(map(list, rows.hot_names)) == [
        list(expected.columns[one_hot == 1]) for one_hot in expected.to_numpy()
    ]


def test_feature_table_raises_when_max_indicators_is_exceeded(spark, odd_dir, results):
    with pytest.raises(ResultTooLargeError):
        study.write_feature_table(
            read_table(spark, odd_dir, "sleep_records"),
            "person_id",
            results,
            max_indicators=5,
        )
