"""Tests for warehouse job idempotency and recovery after failures."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth

from tallymill.operators.constraints import ConstraintViolation
from tallymill.plans.music import queries, schema, sql
from tallymill.plans.music.refresh import load_warehouse, refresh_warehouse
from tallymill.plans.music.replay import DailyReplay
from tallymill.plans.music.warehouse import WarehouseLoad, Warehouse
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.csv import write_csv
from tallymill.sources.json import write_json_records
from tallymill.sources.tables import read_table
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    stopping_after,
)

SOURCE_TABLES = ("playlist_pages", "artist_catalog", "survey_responses")


def test_failed_load_recovers_on_rerun_and_empty_load_preserves_rows(
    spark, odd_dir, results
):
    pages, catalog, responses = (
        read_table(spark, odd_dir, name) for name in SOURCE_TABLES
    )
    source_dirs = [write_json_records(pages, results, "pages")]
    source_dirs += [
        write_csv(catalog, results, "catalog"),
        write_csv(responses, results, "responses"),
    ]
    warehouse = Warehouse(spark, results.path("warehouse"), "restarted")
    with stopping_after("upsert", schema.SONGS.name), pytest.raises(
        SimulatedJobFailure
    ):
        refresh_warehouse(spark, *source_dirs, warehouse.location, warehouse.database)
    counts = refresh_warehouse(
        spark, *source_dirs, warehouse.location, warehouse.database
    )
    previous_quarantine = warehouse.quarantine
    assert_same_rows(
        load_warehouse(warehouse, pages.limit(0), catalog.limit(0), responses.limit(0)),
        counts,
    )
    assert [
        quarantine.read("pages").count()
        for quarantine in (previous_quarantine, warehouse.quarantine)
    ] == [8, 0]
    for name in schema.TABLES:
        expected_sql = f"{sql.warehouse_sql(sql.PAGE_TRACKS)} SELECT {', '.join(schema.TABLES[name].columns)} FROM {name}"
        assert_matches_sql(spark.table(f"restarted.{name}"), expected_sql, odd_dir)


def test_rejects_batch_with_foreign_key_violation(spark, results):
    artist_countries_df = create_small_df(spark, [(1, 2)], schema.ARTIST_COUNTRIES.ddl)
    with pytest.raises(ConstraintViolation, match="artist_id: 1 x no_parent"):
        Warehouse(spark, results.folder).check(
            WarehouseLoad({schema.ARTIST_COUNTRIES.name: artist_countries_df})
        )


@pytest.mark.parametrize(
    ("step", "table"), [("insert_missing", "figures"), ("upsert", "songs")]
)
def test_failed_replay_resumes_with_same_metrics_and_songs(
    spark, odd_dir, results, step, table
):
    songs = Warehouse(spark, results.folder).storage(schema.SONGS)
    staged_df = read_table(spark, odd_dir, "staged_tracks")
    songs.upsert(read_table(spark, odd_dir, "stored_songs"))
    replay = DailyReplay(songs, results.path("ledger"))
    replay.run(staged_df.filter(dayofmonth("pulled_at") == 1))
    with stopping_after(step, table), pytest.raises(SimulatedJobFailure):
        replay.run(staged_df, days_per_commit=2)
    assert_matches_sql(replay.run(staged_df), sql.SONGS_DAILY_REPLAY, odd_dir)
    assert_matches_sql(
        songs.read(), f"SELECT * EXCLUDE (outcome) FROM ({sql.SONGS_UPSERT})", odd_dir
    )


def test_replay_quarantines_late_arriving_rows(spark, results):
    def make_track_row(row_id, day, popularity):
        return (
            row_id,
            datetime(2025, 3, day),
            "Vel",
            "Tune",
            "t1",
            popularity,
            "Album",
            "album",
            "2014",
        )

    songs = Warehouse(spark, results.folder).storage(schema.SONGS)
    replay = DailyReplay(songs, results.path("ledger"))
    on_time_rows = [make_track_row(1, 1, 10), make_track_row(2, 3, 30)]
    replay.run(create_small_df(spark, on_time_rows, schema.TRACK_SCHEMA))
    late_rows = [make_track_row(3, 1, 11), make_track_row(4, 2, 20)]
    for staged_rows in (late_rows, on_time_rows + late_rows):
        metrics_df = replay.run(
            create_small_df(spark, staged_rows, schema.TRACK_SCHEMA)
        )
        assert (
            sum(row.n_staged for row in metrics_df.collect()) == 2
            and songs.read().first().popularity == 30
        )
        assert_same_rows(replay.late_rows(), late_rows)


def test_constraint_report_writes_pass_or_fail_status(spark, data_dirs, side_outputs):
    for name in ("odd", "empty"):
        queries.constraint_report(spark, data_dirs[name])
    failed, passed = (
        Path(folder.path("verdict.txt")).read_text() for folder in side_outputs
    )
    assert (
        passed == "pass" and failed.startswith("fail\n") and "songs.track_id" in failed
    )


def test_catalog_head_export_preserves_order_and_nulls(spark, small_dir, side_outputs):
    head_df = (
        queries.song_catalog_first_ten(spark, small_dir)
        .orderBy("position")
        .drop("position")
    )
    files = sorted(Path(side_outputs[0].path("catalog_head")).glob("*.json"))
    written_records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert written_records == [row.asDict() for row in head_df.collect()]
