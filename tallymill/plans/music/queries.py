"""Warehouse loads and reports over a folder of Parquet tables.

Queries that load a table create a new warehouse in the shared scratch space and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.cleaning import ValidationResult
from tallymill.operators.constraints import list_violations
from tallymill.operators.joins import join_ignoring_case
from tallymill.operators.merging import with_merge_outcomes
from tallymill.plans.music import artists, catalog, moods, playlists, schema, songs
from tallymill.plans.music.refresh import audit_sources, build_catalog_load
from tallymill.plans.music.replay import DailyReplay
from tallymill.plans.music.warehouse import WarehouseLoad, Warehouse
from tallymill.runtime.scratch import materialize, scratch_folder
from tallymill.sources.csv import COMMON_NULL_TOKENS, read_csv, write_csv
from tallymill.sources.tables import Results, read_table


def genre_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean age, listening hours, music effect and mood scores per favourite genre."""
    return moods.summarize_genres(read_table(spark, sf_dir, "survey_responses"))


def genre_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the genre dimension and export it as JSON records."""
    warehouse = _create_scratch_warehouse(spark)
    _load_and_read_table(
        warehouse,
        schema.GENRES,
        *moods.build_genre_rows(materialize(genre_summary(spark, sf_dir))),
    )
    return catalog.export_genres(warehouse, Results.in_scratch(spark, "exports"))


def survey_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the survey fact table, with row-number ids, effect scores and genre ids."""
    answers = moods.build_answer_rows(read_table(spark, sf_dir, "survey_responses"))
    return _load_and_read_table(
        _create_scratch_warehouse(spark), schema.ANSWERS, *answers
    )


def playlist_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the distinct track records from the saved playlist pages as CSV and return them."""
    warehouse = _create_scratch_warehouse(spark)
    tracks = playlists.stage_tracks(
        read_table(spark, sf_dir, "playlist_pages"), warehouse.new_staging()
    )
    warehouse.quarantine.write("pages", tracks.rejected)
    return tracks.accepted.drop(*playlists.TRACK_RECORD_ORDER)


def artist_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the artist dimension with catalog artists above the play threshold that appear in the staged tracks."""
    entries = _read_matched_entries(spark, sf_dir)
    return _load_and_read_table(
        _create_scratch_warehouse(spark),
        schema.ARTISTS,
        artists.build_artist_rows(entries.accepted),
        entries.rejected,
    )


def country_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the country dimension from the country lists of the warehouse's artists."""
    countries = artists.explode_countries(_read_matched_entries(spark, sf_dir).accepted)
    return _load_and_read_table(
        _create_scratch_warehouse(spark),
        schema.COUNTRIES,
        artists.build_country_rows(countries.accepted),
        countries.rejected,
    )


def artist_country_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the bridge table linking each warehouse artist to its countries."""
    countries = artists.explode_countries(_read_matched_entries(spark, sf_dir).accepted)
    return _load_and_read_table(
        _create_scratch_warehouse(spark),
        schema.ARTIST_COUNTRIES,
        artists.build_artist_country_rows(countries.accepted),
    )


def artist_genre_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the bridge table linking each warehouse artist to the genres that match its tags."""
    genres = moods.build_genre_rows(genre_summary(spark, sf_dir))
    bridge_rows = artists.build_artist_genre_rows(
        _read_matched_entries(spark, sf_dir).accepted, genres.accepted
    )
    return _load_and_read_table(
        _create_scratch_warehouse(spark), schema.ARTIST_GENRES, bridge_rows
    )


def song_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the song fact table with the latest valid version of each staged track whose artist is in the warehouse."""
    known_artists = _read_matched_entries(spark, sf_dir).accepted
    song_rows = songs.build_song_rows(
        read_table(spark, sf_dir, "staged_tracks"), songs.PULL_ORDER, known_artists
    )
    return _load_and_read_table(
        _create_scratch_warehouse(spark), schema.SONGS, *song_rows
    )


def song_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored song with its artist, one row per combination of artist genre and country."""
    return catalog.build_full_catalog(_build_catalog_warehouse(spark, sf_dir))


def song_catalog_first_ten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the first ten rows of the song catalog as JSON, in a deterministic order."""
    return catalog.export_catalog_head(
        _build_catalog_warehouse(spark, sf_dir), Results.in_scratch(spark, "exports")
    )


def genre_popularity_and_mood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored genre's song popularity and the mood scores of the respondents who favour it."""
    return catalog.summarize_popularity_and_mood(
        _build_catalog_warehouse(spark, sf_dir)
    )


def songs_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all staged tracks into a copy of the stored songs and return each row with its merge outcome."""
    warehouse = _create_scratch_warehouse(spark)
    before = _load_and_read_table(
        warehouse, schema.SONGS, read_table(spark, sf_dir, "stored_songs")
    )
    song_rows = songs.build_song_rows(
        read_table(spark, sf_dir, "staged_tracks"), songs.PULL_ORDER
    )
    batch = materialize(song_rows.accepted.select(*schema.SONGS.columns))
    return with_merge_outcomes(
        _load_and_read_table(warehouse, schema.SONGS, batch, song_rows.rejected),
        before,
        batch,
        schema.SONGS.key,
    )


def songs_daily_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the daily batches in order into a copy of the stored songs, and report the changes per day."""
    warehouse = _create_scratch_warehouse(spark)
    _load_and_read_table(
        warehouse, schema.SONGS, read_table(spark, sf_dir, "stored_songs")
    )
    replay = DailyReplay(
        warehouse.storage(schema.SONGS), f"{warehouse.location}/song_ledger"
    )
    return replay.run(read_table(spark, sf_dir, "staged_tracks"))


def constraint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count source rows violating each not-null, length, key and foreign-key constraint, and write a pass/fail file."""
    results = Results.in_scratch(spark, "audit")
    sources = (
        read_table(spark, sf_dir, name)
        for name in ("staged_tracks", "artist_catalog", "survey_responses")
    )
    report = results.write("constraint_report", audit_sources(*sources))
    violations = list_violations(report)
    results.write_text(
        "verdict.txt", "\n".join(["fail", *violations]) if violations else "pass"
    )
    return report


def artist_csv_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the artist catalog through CSV, reading common null tokens as null."""
    entries = read_table(spark, sf_dir, "artist_catalog")
    folder = write_csv(entries, Results.in_scratch(spark, "staging"), "artist_catalog")
    return read_csv(spark, folder, schema.CATALOG_SCHEMA, COMMON_NULL_TOKENS)


def artist_name_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join staged tracks to the catalog entries above the play threshold on artist name, ignoring case."""
    staged = read_table(spark, sf_dir, "staged_tracks").select(
        "row_id", "track_id", col("artist_name").alias("staged_name")
    )
    entries = artists.filter_by_min_plays(
        read_table(spark, sf_dir, "artist_catalog")
    ).select("entry_id", col("artist_name").alias("catalog_name"), "scrobbles")
    matches = join_ignoring_case(staged, entries, "staged_name", "catalog_name")
    return matches.select(
        "row_id", "entry_id", "track_id", "staged_name", "catalog_name", "scrobbles"
    )


def orphan_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged tracks that the load drops because their artist is not in the warehouse."""
    known_artists = _read_matched_entries(spark, sf_dir).accepted
    return songs.find_orphan_tracks(
        read_table(spark, sf_dir, "staged_tracks"), known_artists
    )


def artist_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct artist names whose 32-bit ids collide."""
    return artists.find_id_collisions(read_table(spark, sf_dir, "artist_catalog"))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _load_and_read_table(
    warehouse: Warehouse,
    table: schema.Table,
    batch: DataFrame,
    rejected: DataFrame | None = None,
) -> DataFrame:
    warehouse.store(
        WarehouseLoad(
            {table.name: batch}, {} if rejected is None else {table.name: rejected}
        )
    )
    return warehouse.read(table)


def _read_matched_entries(spark: SparkSession, sf_dir: str) -> ValidationResult:
    return artists.match_catalog_entries(
        read_table(spark, sf_dir, "artist_catalog"),
        read_table(spark, sf_dir, "staged_tracks"),
    )


def _build_catalog_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    tracks, entries, responses = (
        read_table(spark, sf_dir, name)
        for name in ("staged_tracks", "artist_catalog", "survey_responses")
    )
    warehouse.store(build_catalog_load(tracks, songs.PULL_ORDER, entries, responses))
    return warehouse
