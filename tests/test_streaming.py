"""Tests that each stream matches its batch job after recovering from a mid-batch failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import avg, count, count_if, expr

from tallymill.plans.grains import queries as grain_queries
from tallymill.plans.grains.study import IMAGE_SCHEMA
from tallymill.plans.music import playlists, schema, songs
from tallymill.sources.tables import read_table, get_table_path
from tallymill.streaming.feed import read_parquet_stream
from tallymill.streaming.images import PredictionSink
from tallymill.streaming.music import ArtistCountryFeed, DailyGenreFeed, SongFeed
from tallymill.vision.network import Network
from tests.support import assert_same_rows, stopping_after


@pytest.fixture
def follow(spark, odd_dir, tmp_path):
    """Stream a table as three files. The second batch fails between write and commit, so it is replayed."""

    def run_stream(sink, table_name, table_schema, step="upsert"):
        table = pq.read_table(get_table_path(odd_dir, table_name))
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()

        def add_file_and_read_stream(file_index):
            pq.write_table(
                table.take(list(range(file_index, len(table), 3))),
                input_dir / f"{file_index}.parquet",
            )
            return read_parquet_stream(
                spark, str(input_dir), table_schema, files_per_batch=1
            )

        sink.catch_up(add_file_and_read_stream(0))
        with stopping_after(step), pytest.raises(StreamingQueryException):
            sink.catch_up(add_file_and_read_stream(1))
        return sink.catch_up(add_file_and_read_stream(2))

    return run_stream


def test_late_and_replayed_pages_do_not_overwrite_newer_songs(
    spark, odd_dir, results, follow
):
    tracks_df, rejected_pages_df = playlists.extract_track_records(
        read_table(spark, odd_dir, "playlist_pages")
    )
    latest_df, invalid_tracks_df = songs.build_song_rows(
        tracks_df, playlists.TRACK_RECORD_ORDER
    )
    stored_df = follow(
        SongFeed(spark, results.folder), "playlist_pages", schema.PAGE_SCHEMA
    )
    assert_same_rows(stored_df, latest_df.drop(*playlists.TRACK_RECORD_ORDER))
    assert_same_rows(results.read("quarantined_pages").drop("batch"), rejected_pages_df)
    assert_same_rows(
        results.read("quarantined_tracks").drop("batch"), invalid_tracks_df
    )


def test_daily_aggregates_count_each_response_exactly_once(
    spark, odd_dir, results, follow
):
    sink = DailyGenreFeed(spark, results.folder)
    expected_df = sink.prepare(read_table(spark, odd_dir, "survey_responses"))
    assert_same_rows(
        follow(sink, "survey_responses", schema.RESPONSE_SCHEMA), expected_df
    )


def test_each_artist_country_pair_is_stored_exactly_once(
    spark, odd_dir, results, follow
):
    sink = ArtistCountryFeed(spark, results.folder)
    pairs_df = (
        sink.prepare(read_table(spark, odd_dir, "artist_catalog"))
        .select("artist_id", "country_id")
        .distinct()
    )
    assert_same_rows(
        follow(sink, "artist_catalog", schema.CATALOG_SCHEMA, step="insert_missing"),
        pairs_df,
    )


def test_each_image_is_scored_exactly_once(spark, odd_dir, results, follow):
    network = Network.from_table(read_table(spark, odd_dir, "network_weights"), 44)
    totals_df = follow(
        PredictionSink(spark, results.folder, network), "grain_images", IMAGE_SCHEMA
    )
    scored_df = grain_queries.image_score(spark, odd_dir).join(
        read_table(spark, odd_dir, "grain_images"), "image_id"
    )
    agg_exprs = (
        count("*"),
        count("label"),
        count_if(expr("label = prediction")),
        avg("confidence"),
    )
    assert_same_rows(totals_df, scored_df.groupBy("prediction").agg(*agg_exprs))
    assert_same_rows(
        *(
            df.select("image_id", "prediction")
            for df in (results.read("predictions"), scored_df)
        )
    )
