"""Tests for two days of music data loads. All data is synthetic and small enough to verify by hand."""

import json
from datetime import datetime

from tallymill.plans.music import playlists, schema
from tallymill.plans.music.catalog import summarize_popularity_and_mood
from tallymill.plans.music.refresh import refresh_from_exports
from tallymill.plans.music.warehouse import Warehouse
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.json import write_json_records
from tallymill.streaming.feed import read_parquet_stream
from tallymill.streaming.music import SongFeed
from tests.support import assert_same_rows, write_table

# The ID of a single-letter name is the code point of the lowercase letter.
A, B, C, X, Y, J, R = map(ord, "abcxyjr")
ARTIST_HEADER = (
    "artist_lastfm,country_lastfm,tags_lastfm,listeners_lastfm,scrobbles_lastfm"
)
RESPONSE_HEADER = (
    "Age,Fav genre,Music effects,Hours per day,Anxiety,Depression,Insomnia"
)


def make_page_body(*tracks):
    def make_track(track_id, artist, popularity, release_date="2014"):
        album = {"name": "Album", "album_type": "album", "release_date": release_date}
        return {
            "id": track_id,
            "name": "Tune",
            "popularity": popularity,
            "artists": [{"name": artist}],
            "album": album,
        }

    return json.dumps({"items": [{"track": make_track(*track)} for track in tracks]})


def make_page_rows(day, *bodies):
    return [
        (index, "list", 0, datetime(2025, 3, day), body)
        for index, body in enumerate(bodies)
    ]


def test_track_extraction_accepts_duplicate_json_keys_and_rejects_trailing_text(spark):
    duplicate_key_bodies = [
        make_page_body(("t1", "a", 1))[:-1] + ',"href":1,"href":2}',
        '{"items":[],' + make_page_body(("t2", "a", 2))[1:] + " \n",
    ]
    trailing_text_bodies = [
        make_page_body(("t3", "a", 3)) + suffix
        for suffix in (',"x":1', ",true", "]", ',"complete":true}', "{}")
    ]
    pages_df = create_small_df(
        spark,
        make_page_rows(1, *duplicate_key_bodies, *trailing_text_bodies),
        schema.PAGE_SCHEMA,
    )
    accepted_df, rejected_df = playlists.extract_track_records(pages_df)
    assert_same_rows(
        accepted_df.select("track_id", "popularity"), [("t1", 1), ("t2", 2)]
    )
    assert_same_rows(rejected_df.select("body"), zip(trailing_text_bodies))


def test_late_arriving_page_only_inserts_new_songs(spark, results, tmp_path):
    (tmp_path / "in").mkdir()
    for day, tracks in (
        (2, [("t1", "a", 20)]),
        (1, [("t1", "a", 10), ("t2", "B", 10)]),
    ):
        write_table(
            tmp_path / "in",
            day,
            make_page_rows(day, make_page_body(*tracks)),
            schema.PAGE_SCHEMA,
        )
        songs_df = SongFeed(spark, results.folder).catch_up(
            read_parquet_stream(spark, str(tmp_path / "in"), schema.PAGE_SCHEMA)
        )
    album = "Album", "album", "2014", 2014
    assert_same_rows(
        songs_df, [("t1", "Tune", A, 20, *album), ("t2", "Tune", B, 10, *album)]
    )


def test_incremental_load_upserts_without_deleting_and_quarantines_invalid_input(
    spark, results, tmp_path
):
    warehouse = Warehouse(spark, results.path("warehouse"), "two_days")

    def run_daily_load(day, bodies, artists, responses):
        folders = [
            write_json_records(
                create_small_df(
                    spark, make_page_rows(day, *bodies), schema.PAGE_SCHEMA
                ),
                results,
                str(day),
            )
        ]
        for name, lines in (
            ("artists", [ARTIST_HEADER, *artists]),
            ("responses", [RESPONSE_HEADER, *responses]),
        ):
            (folder := tmp_path / f"{name} {day}").mkdir()
            (folder / "all.csv").write_text("\n".join(lines))
            (folder / "empty.csv").touch()
            folders.append(str(folder))
        return refresh_from_exports(
            spark, *folders, warehouse.location, warehouse.database
        )

    run_daily_load(
        1,
        [make_page_body(("t1", "a", 10), ("t2", "a", 20), ("t3", "b", 30))],
        ["a,x,j,1,20000", "b,x,r,1,30000"],
        ["20,J,Improve,1,2,3,4", "30,R,Worsen,1,5,5,5"],
    )
    report_df = run_daily_load(
        2,
        [
            make_page_body(
                ("t1", "a", 12),
                ("t2", "a", 20),
                ("t4", "c", 40),
                ("t5", "c", 50, "n.d."),
            ),
            "{",
        ],
        [
            "A,x; y,j; r,1,25000",
            f"c,{'z' * 256},j,1,10001",
            "c,x,j,,99999",
            "b,x,r,1,many",
        ],
        [
            "20,J,Improve,1,2,3,4",
            "too,short",
            "40,J,No effect,1,6,3,4",
            f"50,{'g' * 51},Improve,1,1,1,1",
        ],
    )
    expected_by_table = {
        "artists": [
            (A, "updated", "A", 25000),
            (B, "untouched", "b", 30000),
            (C, "inserted", "c", 10001),
        ],
        "songs": [("t1", "updated", "Tune", 12), ("t2", "unchanged", "Tune", 20)]
        + [("t3", "untouched", "Tune", 30), ("t4", "inserted", "Tune", 40)],
        "country": [(X, "unchanged", "x", None), (Y, "inserted", "y", None)],
        "genre_results": [(J, "updated", "J", 2), (R, "untouched", "R", 1)],
        "individual_survey": [
            (1, "unchanged", "Improve", 2),
            (2, "untouched", "Worsen", 5),
        ]
        + [(3, "inserted", "No effect", 6)],
        "artist_country_mapping": [
            (f"{A}:{X}", "unchanged"),
            (f"{A}:{Y}", "inserted"),
            (f"{B}:{X}", "untouched"),
        ],
        "artist_genres_mapping": [
            (f"{A}:{J}", "unchanged"),
            (f"{C}:{J}", "inserted"),
            (f"{B}:{R}", "untouched"),
        ],
    }
    expected = [
        (name, str(key), *values, None, None)[:5]
        for name, rows in expected_by_table.items()
        for key, *values in rows
    ]
    assert_same_rows(report_df, expected)
    assert_same_rows(
        spark.sql("SELECT popularity FROM two_days.songs"), zip([12, 20, 30, 40])
    )
    expected_summary = [
        (J, "J", 2, 3, 24.0, 2, 1.0, 0.5, 4.0, 3.0, 4.0),
        (R, "R", 1, 1, 30.0, 1, 1.0, -1.0, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(summarize_popularity_and_mood(warehouse), expected_summary)

    quarantine_reasons = {
        "pages": "no readable list of items",
        "songs": "no_year: release_date",
        "artists": "not_null: listeners",
        "country": "too_long: country",
        "genre_results": "too_long: fav_genre",
        "individual_survey": "too_long: fav_genre",
        "artist_records": "bad_number",
        "response_records": "malformed",
        "artist_files": "no column " + ARTIST_HEADER.replace(",", ", "),
        "response_files": "no column " + RESPONSE_HEADER.replace(",", ", "),
    }
    for name, reason in quarantine_reasons.items():
        assert [row.reason for row in warehouse.quarantine.read(name).collect()] == [
            reason
        ]
