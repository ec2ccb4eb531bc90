"""Build the artist and country dimensions and the two bridge tables from the artist catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from tallymill.functions.text import name_id
from tallymill.operators.cleaning import ValidationResult, split_to_rows
from tallymill.operators.constraints import TableConstraints, validate_rows
from tallymill.operators.joins import skew_join
from tallymill.operators.merging import get_latest_per_key
from tallymill.plans.music.schema import (
    ARTIST_COUNTRIES,
    ARTIST_GENRES,
    ARTISTS,
    COUNTRIES,
)
from tallymill.runtime.scratch import materialize

# Only artists with more plays than this are loaded into the warehouse.
PLAY_THRESHOLD = 10_000
# Delimiter for the catalog's country and tag lists.
LIST_SEPARATOR = "; "
UNKNOWN_COUNTRY = "Unknown"


def filter_by_min_plays(catalog: DataFrame) -> DataFrame:
    """Return the catalog entries with more than ``PLAY_THRESHOLD`` plays."""
    return catalog.filter(col("scrobbles") > PLAY_THRESHOLD)


def with_artist_id(entries: DataFrame) -> DataFrame:
    """Add an ``artist_id`` column derived from the artist name."""
    return entries.withColumn("artist_id", name_id("artist_name"))


def match_catalog_entries(catalog: DataFrame, tracks: DataFrame) -> ValidationResult:
    """Select and validate entries above the play threshold whose artist name appears in ``tracks``, ignoring case.

    The matches are materialized because every artist table derives from them.
    """
    track_artists = tracks.select(lower("artist_name").alias("name_lower")).distinct()
    candidates = filter_by_min_plays(catalog).withColumn(
        "name_lower", lower("artist_name")
    )
    matched = skew_join(candidates, track_artists, ["name_lower"], "left_semi")
    entries = materialize(with_artist_id(matched.drop("name_lower")))
    return validate_rows(entries, TableConstraints(["listeners"], ARTISTS.max_length))


def build_artist_rows(entries: DataFrame) -> DataFrame:
    """Build the artist dimension rows, keeping the last catalog entry per artist id."""
    artist_rows = entries.withColumnRenamed("scrobbles", "plays").select(
        "entry_id", *ARTISTS.columns
    )
    return get_latest_per_key(artist_rows, ARTISTS.key, ["entry_id"]).drop("entry_id")


def explode_countries(entries: DataFrame) -> ValidationResult:
    """Explode each entry's country list into validated rows. A missing list maps to ``UNKNOWN_COUNTRY``."""
    exploded = split_to_rows(
        entries, "countries", LIST_SEPARATOR, "name", keep_null=True
    )
    countries = exploded.select(
        "artist_id",
        name_id("name").alias("country_id"),
        coalesce("name", lit(UNKNOWN_COUNTRY)).alias("country"),
    )
    return validate_rows(countries, TableConstraints(max_length=COUNTRIES.max_length))


def build_country_rows(countries: DataFrame) -> DataFrame:
    """Build the country dimension rows, keeping the last spelling in code-point order per country id."""
    return countries.groupBy("country_id").agg(F.max("country").alias("country"))


def build_artist_country_rows(countries: DataFrame) -> DataFrame:
    """Build the artist-country bridge rows."""
    return countries.select(*ARTIST_COUNTRIES.columns).distinct()


def build_artist_genre_rows(entries: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the artist-genre bridge rows from the tags that exist in the genre table."""
    tags = split_to_rows(entries, "tags", LIST_SEPARATOR, "tag")
    artist_tags = tags.select("entry_id", "artist_id", name_id("tag").alias("genre_id"))
    return (
        skew_join(artist_tags, genres.select("genre_id"), ["genre_id"])
        .select(*ARTIST_GENRES.columns)
        .distinct()
    )


def find_id_collisions(catalog: DataFrame) -> DataFrame:
    """Find distinct lower-cased artist names with colliding ids, which the warehouse would silently merge."""
    named_entries = catalog.filter(col("artist_name").isNotNull())
    names = named_entries.groupBy(lower("artist_name").alias("name_lower")).agg(
        count("*").alias("n_entries")
    )
    names = materialize(names.withColumn("artist_id", name_id("name_lower")))
    collisions = (
        names.groupBy("artist_id")
        .agg(count("*").alias("n_names"))
        .filter(col("n_names") > 1)
    )
    return skew_join(names, collisions, ["artist_id"]).select(
        "name_lower", "artist_id", "n_names", "n_entries"
    )
