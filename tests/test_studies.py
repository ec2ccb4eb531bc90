"""End-to-end tests that run jobs through the CLI, from raw input files to result folders."""

import shutil

import numpy as np
import pandas as pd
import pytest

from tallymill.cli import main
from tallymill.plans.fuel.ingest import parse_vehicle_lines
from tallymill.plans.sleep.ingest import parse_sleep_lines
from tallymill.runtime.sizes import create_small_df
from tests.brute_force import design
from tests.odd_tables import LINE_SCHEMA
from tests.support import assert_same_rows, read_pandas

# The lines below, both valid and malformed, are synthetic.
CAR_LINE = '18.0 8 307.0\t? 3504. 12 70.9 1 "orla  gt"'
PERSON_LINE = '7,Male,41.9,"Cook ""x"", y",7.5,7,60,NA,Normal,120/80,70,7000,None'


def write_lines(data_dir, table_name, path):
    path.write_text(
        "".join(
            f"{line}\n"
            for line in read_pandas(data_dir, table_name).raw_line.fillna("")
        )
    )
    return str(path)


def test_vehicle_line_status_reports_first_parse_error(spark):
    invalid_lines = {
        CAR_LINE[:-1]: "field_count",
        None: "field_count",
        CAR_LINE.replace("?", "??"): "bad_number",
    }
    parsed_df = parse_vehicle_lines(
        create_small_df(
            spark, enumerate([f" {CAR_LINE}\r", *invalid_lines]), LINE_SCHEMA
        )
    )
    invalid_rows = [
        (line_number, status, *[None] * 10)
        for line_number, status in enumerate(invalid_lines.values(), 1)
    ]
    valid_row = (0, "ok", 18.0, 8, 307.0, None, 3504.0, 12.0, 70, 1, '"orla  gt"', 1)
    assert_same_rows(parsed_df.drop("gaps", "raw_line"), [valid_row, *invalid_rows])


def test_sleep_line_status_reports_first_parse_error(spark):
    invalid_lines = {
        PERSON_LINE.replace('y"', "y"): "malformed",
        PERSON_LINE + ",": "malformed",
        PERSON_LINE.replace("41.9", "2147483648").replace("/", "-"): "bad_number",
        PERSON_LINE.replace("7000", '"7,000"'): "bad_number",
        PERSON_LINE.replace("/", " / "): "bad_pressure",
    }
    lines_df = create_small_df(
        spark,
        enumerate([PERSON_LINE, *invalid_lines, "Person ID,Gender", "", None]),
        LINE_SCHEMA,
    )
    invalid_rows = [
        (line_number, status, *[None] * 14)
        for line_number, status in enumerate(invalid_lines.values(), 1)
    ]
    valid_row = (
        0,
        "ok",
        7,
        "Male",
        41,
        'Cook "x", y',
        7.5,
        7,
        60,
        None,
        "Normal",
        120,
        80,
        70,
        7000,
        "None",
    )
    assert_same_rows(
        parse_sleep_lines(lines_df).drop("raw_line"), [valid_row, *invalid_rows]
    )


def test_sleep_study_evaluates_only_observed_labels(odd_dir, tmp_path, results):
    main(
        [
            "sleep-study",
            write_lines(odd_dir, "sleep_lines", tmp_path / "people.csv"),
            results.folder,
        ]
    )
    group_columns = ["test_percent", "model", "subset"]
    leaderboard = results.read("leaderboard").toPandas().set_index(group_columns)
    assert len(leaderboard) == 24 and leaderboard.accuracy.mean() > 0.75
    for group_key, group in (
        results.read("predictions").toPandas().groupby(group_columns)
    ):
        observed = group[~group.label_imputed]
        confusion_counts = np.bincount(
            2 * observed.label + observed.prediction, minlength=4
        )
        assert list(leaderboard.loc[group_key, ["n_rows", "tn", "fp", "fn", "tp"]]) == [
            len(group),
            *confusion_counts,
        ]
    assert results.read("training_accuracy").where("mean_accuracy > 0.7").count() == 12


def test_batch_scoring_with_saved_models_accounts_for_every_record(
    odd_dir, tmp_path, results
):
    main(["sleep-fit", f"{odd_dir}/sleep_records.parquet", str(tmp_path / "models")])
    input_path = write_lines(odd_dir, "sleep_lines", tmp_path / "people.csv")
    main(["sleep-score", str(tmp_path / "models"), input_path, results.folder])
    n_records, n_rejected, n_incomplete = (
        results.read(name).count()
        for name in ("records", "rejected_lines", "incomplete_lines")
    )
    expected = {
        "scored": n_records - n_rejected - n_incomplete,
        "rejected": n_rejected,
        "incomplete": n_incomplete,
    }
    predictions_by_model = results.read("predictions").toPandas().groupby("model")
    assert list(predictions_by_model.groups) == ["boosted_trees", "forest", "svm"]
    for _, group in predictions_by_model:
        assert (
            group.status.value_counts().to_dict() == expected
            and group.score.notna().equals(group.status == "scored")
        )
        assert (group.label == group.prediction)[
            group.label.notna() & group.score.notna()
        ].mean() > 0.8


def test_rerunning_image_stream_is_idempotent(odd_dir, tmp_path, results):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{odd_dir}/grain_images.parquet", tmp_path / "in")
    for _ in range(2):
        main(
            [
                "follow-images",
                str(tmp_path / "in"),
                f"{odd_dir}/network_weights.parquet",
                results.folder,
            ]
        )
    n_stored = (
        results.read("predictions").count() + results.read("unusable_images").count()
    )
    assert n_stored == len(pd.read_parquet(tmp_path / "in"))


def test_single_report_is_written_under_its_name(odd_dir, results):
    main(["report", "category_share", odd_dir, results.folder])
    assert results.read("category_share").count() == 1
