"""Readers for the raw Last.fm and survey exports, which resolve columns by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tallymill.sources.csv import COMMON_NULL_TOKENS
from tallymill.sources.exports import ParsedExport, read_exports

# Maps each column name to its header in the export.
ARTIST_HEADERS = {
    "artist_name": "artist_lastfm",
    "countries": "country_lastfm",
    "tags": "tags_lastfm",
    "listeners": "listeners_lastfm",
    "scrobbles": "scrobbles_lastfm",
}
RESPONSE_HEADERS = {
    "age": "Age",
    "fav_genre": "Fav genre",
    "music_effects": "Music effects",
    "hours_per_day": "Hours per day",
    "anxiety": "Anxiety",
    "depression": "Depression",
    "insomnia": "Insomnia",
}
_ARTIST_SCHEMA = "artist_name string, countries string, tags string, listeners bigint, scrobbles bigint"
_RESPONSE_SCHEMA = (
    "age double, fav_genre string, music_effects string, "
    "hours_per_day double, anxiety double, depression double, insomnia double"
)


def read_artist_export(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str] = ARTIST_HEADERS,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> ParsedExport:
    """Read the artist catalog in source order, keeping duplicate, unnamed and low-play artists. Lists are not split."""
    return read_exports(spark, folder, _ARTIST_SCHEMA, headers, null_tokens)


def read_response_export(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str] = RESPONSE_HEADERS,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> ParsedExport:
    """Read the music and mood survey responses in source order."""
    return read_exports(spark, folder, _RESPONSE_SCHEMA, headers, null_tokens)
