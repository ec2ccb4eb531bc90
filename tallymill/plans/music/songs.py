"""Validate and deduplicate extracted tracks for the songs table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from tallymill.functions.text import leading_year, name_id
from tallymill.operators.cleaning import ValidationResult, split_valid_rows
from tallymill.operators.constraints import TableConstraints, first_violation
from tallymill.operators.joins import skew_join, join_group_stats
from tallymill.operators.merging import get_latest_per_key
from tallymill.plans.music.schema import SONGS
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import broadcast_if_small

TRACK_FIELDS = (
    "artist_name",
    "track_name",
    "track_id",
    "popularity",
    "album_name",
    "album_or_single",
    "release_date",
)

PULL_ORDER = ("pulled_at", "row_id")
"""Ordering columns for deduplicating staged rows; the latest row per track is kept."""

_TRACK_RULES = TableConstraints(TRACK_FIELDS, {"artist_name": 256, **SONGS.max_length})


def with_song_columns(tracks_df: DataFrame) -> DataFrame:
    """Add the derived ``release_year`` and ``artist_id`` columns of the songs table."""
    return tracks_df.withColumns(
        {
            "release_year": leading_year("release_date"),
            "artist_id": name_id("artist_name"),
        }
    )


def track_rejection_reason(tracks_df: DataFrame) -> Column:
    """Return a track's rejection reason (missing field, text too long or date without a year), or null if valid."""
    missing_year_reason = when(
        leading_year("release_date").isNull(), "no_year: release_date"
    )
    return coalesce(first_violation(tracks_df, _TRACK_RULES), missing_year_reason)


def build_song_rows(
    tracks_df: DataFrame,
    order_columns: Sequence[str],
    artists_df: DataFrame | None = None,
) -> ValidationResult:
    """Return the latest valid version of each track, with ``order_columns`` appended, and the rejected rows.

    If ``artists_df`` is given, tracks by other artists are dropped first so they cannot replace an earlier version.
    """
    validation = split_valid_rows(tracks_df, track_rejection_reason(tracks_df))
    if artists_df is None:
        songs_df = with_song_columns(
            get_latest_per_key(validation.accepted, SONGS.key, order_columns)
        )
    else:
        # Deduplicate by track and artist name first so that far fewer rows are hashed and joined.
        versions_df = with_song_columns(
            get_latest_per_key(
                validation.accepted, [*SONGS.key, "artist_name"], order_columns
            )
        )
        matched_df = join_group_stats(
            materialize(versions_df),
            artists_df.select("artist_id").distinct(),
            ["artist_id"],
        )
        songs_df = get_latest_per_key(matched_df, SONGS.key, order_columns)
    return ValidationResult(
        songs_df.select(*SONGS.columns, *order_columns), validation.rejected
    )


def find_orphan_tracks(tracks_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Return distinct tracks whose artist ID is not in ``artists_df``, with their source row counts as ``n_rows``.

    A track with a null artist name is always an orphan, even if a real name hashes to the same ID as null.
    """
    counts_df = tracks_df.groupBy("artist_name", "track_id", "track_name").agg(
        count("*").alias("n_rows")
    )
    has_name = col("artist_name").isNotNull()
    keyed_df = materialize(
        counts_df.withColumns({"artist_id": name_id("artist_name"), "named": has_name})
    )
    artist_keys_df = broadcast_if_small(
        artists_df.select("artist_id", has_name.alias("named")).distinct()
    )
    orphans_df = skew_join(
        keyed_df, artist_keys_df, ["artist_id", "named"], "left_anti"
    )
    return orphans_df.select(
        "artist_name", "track_id", "track_name", "artist_id", "n_rows"
    )
