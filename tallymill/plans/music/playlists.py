"""Flatten saved playlist API responses into track records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, when

from tallymill.operators.cleaning import ValidationResult, split_valid_rows
from tallymill.operators.merging import get_latest_per_key
from tallymill.plans.music.songs import TRACK_FIELDS, with_song_columns
from tallymill.runtime.parallel import spread
from tallymill.runtime.scratch import materialize
from tallymill.sources.csv import read_csv, write_csv
from tallymill.sources.json import with_json_field
from tallymill.sources.tables import Results

TRACK_RECORD_ORDER = ("fetched_at", "page_id", "item_position")
"""Columns that sort records in fetch order; a later record of a track replaces an earlier one."""

_ITEMS_SCHEMA = """array<struct<track: struct<
    id: string,
    name: string,
    popularity: int,
    artists: array<struct<name: string>>,
    album: struct<name: string, album_type: string, release_date: string>
>>>"""


def extract_track_records(pages: DataFrame) -> ValidationResult:
    """Extract one row per page item that contains a track, using its first artist. Unparseable pages are rejected.

    The JSON is parsed once for both outputs, and the raw body is retained only for rejected pages.
    """
    parsed = with_json_field(spread(pages, "page_id"), "body", "items", _ITEMS_SCHEMA)
    is_unparseable = col("items").isNull()
    parsed = materialize(parsed.withColumn("body", when(is_unparseable, col("body"))))
    validated = split_valid_rows(
        parsed, when(is_unparseable, "no readable list of items")
    )

    track = col("item.track")
    items = validated.accepted.select(
        "fetched_at", "page_id", posexplode("items").alias("item_position", "item")
    )
    records = items.filter(track.isNotNull()).select(
        get(track["artists"], 0)["name"].alias("artist_name"),
        track["name"].alias("track_name"),
        track["id"].alias("track_id"),
        track["popularity"].alias("popularity"),
        track["album"]["name"].alias("album_name"),
        track["album"]["album_type"].alias("album_or_single"),
        track["album"]["release_date"].alias("release_date"),
        *TRACK_RECORD_ORDER,
    )
    return ValidationResult(records, validated.rejected.drop("items"))


def stage_tracks(pages: DataFrame, staging: Results) -> ValidationResult:
    """Overwrite the staging CSV with the deduplicated track records from ``pages`` and read it back.

    Pages overlap and are fetched repeatedly, so most records have duplicates. The latest occurrence is kept.
    """
    extracted = extract_track_records(pages)
    records = with_song_columns(
        get_latest_per_key(extracted.accepted, TRACK_FIELDS, TRACK_RECORD_ORDER)
    )
    folder = write_csv(records, staging, "tracks")
    return ValidationResult(
        read_csv(pages.sparkSession, folder, records.schema), extracted.rejected
    )
