"""Warehouse reports and exports: the song catalog, the genre table as JSON, and popularity and mood by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from tallymill.operators.joins import (
    skew_join,
    estimate_join_key_counts,
    salted_many_to_many_join,
)
from tallymill.operators.ranking import top_n_rows
from tallymill.plans.music import schema
from tallymill.plans.music.warehouse import Warehouse
from tallymill.sources.json import read_json_records, write_json_records
from tallymill.sources.tables import Results

_SONG_COLUMNS = ["album_name", "track_name"]
CATALOG_COLUMNS = [*_SONG_COLUMNS, "artist_name", "fav_genre", "country"]


def build_full_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per song, artist genre and artist country. Genre or country is null if the artist has none."""
    return _enrich_songs(warehouse.read(schema.SONGS), warehouse)


def export_catalog_head(
    warehouse: Warehouse, exports: Results, n: int = 10
) -> DataFrame:
    """Write the first ``n`` catalog rows, sorted by ``CATALOG_COLUMNS``, as JSON and return them with their position.

    Every song yields at least one row, so only songs matching the album and track names of the first ``n`` are joined.
    """
    songs = warehouse.read(schema.SONGS)
    candidates = songs.join(
        songs.select(_SONG_COLUMNS).orderBy(_SONG_COLUMNS).limit(n),
        _SONG_COLUMNS,
        "left_semi",
    )
    head = top_n_rows(_enrich_songs(candidates, warehouse), CATALOG_COLUMNS, n)
    write_json_records(
        head.orderBy("position").limit(n).drop("position"), exports, "catalog_head"
    )
    return head


def export_genres(warehouse: Warehouse, exports: Results) -> DataFrame:
    """Write the genre table as one JSON object per row and read the export back."""
    genres = warehouse.read(schema.GENRES).withColumnRenamed("genre_id", "id")
    return read_json_records(
        warehouse.spark, write_json_records(genres, exports, "genres"), genres.schema
    )


def summarize_popularity_and_mood(warehouse: Warehouse) -> DataFrame:
    """Return the artist count, song count, mean song popularity and mean survey scores for each stored genre.

    Songs are pre-aggregated by artist, so even an artist with many songs joins to each genre as a single row.
    """
    songs = warehouse.read(schema.SONGS)
    per_artist = songs.groupBy("artist_id").agg(
        count("*").alias("n"), F.sum("popularity").alias("total")
    )
    per_genre = (
        skew_join(
            warehouse.read(schema.ARTIST_GENRES), per_artist, ["artist_id"], "left"
        )
        .groupBy("genre_id")
        .agg(
            count("*").alias("n_artists"),
            F.sum("n").alias("n_songs"),
            F.sum("total").alias("total"),
        )
    )
    return (
        warehouse.read(schema.GENRES)
        .join(per_genre, "genre_id", "left")
        .select(
            "genre_id",
            "fav_genre",
            *(zeroifnull(name).alias(name) for name in ("n_artists", "n_songs")),
            try_divide("total", "n_songs").alias("mean_popularity"),
            col("count").alias("n_responses"),
            *(name for name in schema.GENRE_MEANS if name != "age_mean"),
        )
    )


def _enrich_songs(songs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each song to its artist's name, genres and countries.

    Genres and countries are combined per artist first, so the large song table is joined only once. Every stored
    song has a matching artist. Both joins can fan out an artist's rows, so both are salted by estimated output size.
    The estimates use one sketch of each stored table's artist ids, so no intermediate result is materialized.
    """
    artists = warehouse.read(schema.ARTISTS)
    join_keys = ["artist_id"]
    artist_genres = warehouse.read(schema.ARTIST_GENRES)
    artist_countries = warehouse.read(schema.ARTIST_COUNTRIES)
    n_songs, n_genres, n_countries = estimate_join_key_counts(
        [songs, artist_genres, artist_countries], join_keys
    )

    def join_dimension(
        df: DataFrame, bridge: DataFrame, dimension: schema.Table, column: str
    ) -> DataFrame:
        lookup = skew_join(
            bridge,
            warehouse.read(dimension).select(*dimension.key, column),
            dimension.key,
        )
        return df.join(lookup.select(*join_keys, column), join_keys, "left")

    genres = join_dimension(
        artists.select(*join_keys, "artist_name"),
        artist_genres,
        schema.GENRES,
        "fav_genre",
    )
    countries = join_dimension(
        artists.select(join_keys), artist_countries, schema.COUNTRIES, "country"
    )
    profiles = salted_many_to_many_join(
        genres, countries, join_keys, n_genres, n_countries
    )
    songs = songs.select(*join_keys, "track_id", *_SONG_COLUMNS)
    return salted_many_to_many_join(
        songs, profiles, join_keys, n_songs, n_genres.times(n_countries)
    ).select(CATALOG_COLUMNS)
