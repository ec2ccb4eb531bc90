"""Streaming sinks for the song table, daily genre statistics and the artist-to-country mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tallymill.plans.music import artists, moods, playlists, songs
from tallymill.plans.music.playlists import TRACK_RECORD_ORDER
from tallymill.plans.music.schema import ARTIST_COUNTRIES, GENRE_MEANS, SONGS
from tallymill.runtime.parallel import run_concurrently
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.feed import StreamingSink

_BATCHES_PER_COMPACTION = 16


class SongFeed(StreamingSink):
    """Upserts songs from playlist pages. Rows keep their fetch time, so late data cannot overwrite newer records."""

    @property
    def _table(self) -> KeyedTable:
        schema = (
            f"{SONGS.ddl}, fetched_at timestamp_ntz, page_id bigint, item_position int"
        )
        location = f"{self.location}/{SONGS.name}"
        return KeyedTable(
            self.spark,
            location,
            schema,
            SONGS.key,
            TRACK_RECORD_ORDER,
            _BATCHES_PER_COMPACTION,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest valid version of each track; quarantine malformed pages and invalid records."""
        tracks_df, malformed_df = playlists.extract_track_records(batch_df)
        latest_df, invalid_df = songs.build_song_rows(tracks_df, TRACK_RECORD_ORDER)
        run_concurrently(
            self.spark,
            lambda: self._table.upsert(latest_df),
            lambda: self._append(
                batch_id, quarantined_pages=malformed_df, quarantined_tracks=invalid_df
            ),
        )

    def read(self) -> DataFrame:
        """Return the song table."""
        return self._table.read().drop(*TRACK_RECORD_ORDER)


class DailyGenreFeed(StreamingSink):
    """Aggregates survey responses by day and genre.

    There is no watermark, because a response counts toward its submission date however late it arrives. The state is
    one row of sums per day and genre, and each micro-batch upserts only the rows it changed.
    """

    @property
    def _table(self) -> KeyedTable:
        means_ddl = ", ".join(f"{name} double" for name in GENRE_MEANS)
        schema = f"survey_date date, fav_genre string, {means_ddl}, count bigint"
        key = ["survey_date", "fav_genre"]
        return KeyedTable(
            self.spark,
            f"{self.location}/daily_genres",
            schema,
            key,
            max_pending=_BATCHES_PER_COMPACTION,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute running aggregates per day and genre."""
        return moods.compute_genre_stats(
            stream_df, to_date("submitted_at").alias("survey_date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the aggregates that changed."""
        self._table.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the aggregates for every day and genre."""
        return self._table.read()


class ArtistCountryFeed(StreamingSink):
    """Builds the artist-to-country mapping from catalog entries, deduplicating against the target table."""

    @property
    def _table(self) -> KeyedTable:
        location = f"{self.location}/{ARTIST_COUNTRIES.name}"
        return KeyedTable(
            self.spark, location, ARTIST_COUNTRIES.ddl, ARTIST_COUNTRIES.key
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return one row per country for entries that have an artist name and meet the minimum play count."""
        artists_df = artists.filter_by_min_plays(stream_df).filter(
            col("artist_name").isNotNull()
        )
        return artists.explode_countries(artists.with_artist_id(artists_df)).accepted

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert the artist-country pairs that are not already in the table."""
        self._table.insert_missing(batch_df)

    def read(self) -> DataFrame:
        """Return the mapping table."""
        return self._table.read()
