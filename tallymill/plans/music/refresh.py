"""The daily load of the whole warehouse from its three sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit

from tallymill.operators.constraints import TableConstraints, build_violation_report
from tallymill.operators.merging import with_merge_outcomes
from tallymill.plans.music import artists, exports, moods, playlists, schema, songs
from tallymill.plans.music.warehouse import WarehouseLoad, Warehouse
from tallymill.runtime.parallel import map_concurrently, run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.sources.csv import read_csv
from tallymill.sources.json import read_json_records

_SOURCE_RULES = {
    "songs": TableConstraints(
        not_null=songs.TRACK_FIELDS,
        max_length=schema.SONGS.max_length,
        key=["track_id"],
        parents={"artist_name": "artists"},
        ignore_case=["artist_name"],
    ),
    "artists": TableConstraints(
        not_null=["artist_name", "listeners"],
        max_length=schema.ARTISTS.max_length,
        key=["artist_name"],
        ignore_case=["artist_name"],
    ),
    "survey": TableConstraints(
        not_null=["fav_genre", "hours_per_day", *moods.MOOD_SCALES],
        max_length={**schema.GENRES.max_length, **schema.ANSWERS.max_length},
    ),
}
# The columns of each table shown as `name` and `amount` in the merge report.
_DISPLAY_COLUMNS = {
    schema.ARTISTS.name: ("artist_name", "plays"),
    schema.SONGS.name: ("track_name", "popularity"),
    schema.GENRES.name: ("fav_genre", "count"),
    schema.ANSWERS.name: ("music_effects", "anxiety"),
    schema.COUNTRIES.name: ("country", "NULL"),
}


def refresh_warehouse(
    spark: SparkSession,
    pages_folder: str,
    catalog_folder: str,
    responses_folder: str,
    location: str,
    database: str = "music",
) -> DataFrame:
    """Load saved playlist pages (JSON lines), the artist catalog and the survey (both CSV); return the row counts."""
    return load_warehouse(
        Warehouse(spark, location, database),
        read_json_records(spark, pages_folder, schema.PAGE_SCHEMA),
        read_csv(spark, catalog_folder, schema.CATALOG_SCHEMA),
        read_csv(spark, responses_folder, schema.RESPONSE_SCHEMA),
    )


def refresh_from_exports(
    spark: SparkSession,
    pages_folder: str,
    artists_folder: str,
    responses_folder: str,
    location: str,
    database: str = "music",
) -> DataFrame:
    """Load a day's playlist pages and raw CSV exports into a warehouse; return the merge outcome of every stored row.

    A record's position in its export serves as its id. Invalid files and records are quarantined. The result has
    each row's ``table_name``, ``row_key`` and ``outcome``, plus the display columns ``name`` and ``amount``.
    """
    warehouse = Warehouse(spark, location, database)
    catalog, responses = run_concurrently(
        spark,
        lambda: exports.read_artist_export(spark, artists_folder),
        lambda: exports.read_response_export(spark, responses_folder),
    )
    # Invalid records contain only nulls. They are not loaded into any table, but still count in the row numbering.
    load = _build_validated_load(
        warehouse,
        read_json_records(spark, pages_folder, schema.PAGE_SCHEMA),
        catalog.records.withColumnRenamed("position", "entry_id"),
        responses.records.withColumnRenamed("position", "response_id"),
    )
    for name, export in (("artist", catalog), ("response", responses)):
        load |= WarehouseLoad(
            {},
            {
                f"{name}_files": export.rejected_files,
                f"{name}_records": export.rejected_records,
            },
        )
    before = {name: warehouse.read(table) for name, table in schema.TABLES.items()}
    warehouse.store(load)

    def build_merge_report(table: schema.Table) -> DataFrame:
        name_expr, amount_expr = _DISPLAY_COLUMNS.get(table.name, ("NULL", "NULL"))
        return with_merge_outcomes(
            warehouse.read(table),
            before[table.name],
            load.batches[table.name],
            table.key,
        ).select(
            lit(table.name).alias("table_name"),
            concat_ws(":", *table.key).alias("row_key"),
            "outcome",
            expr(name_expr).cast("string").alias("name"),
            expr(amount_expr).cast("bigint").alias("amount"),
        )

    return reduce(DataFrame.union, map(build_merge_report, schema.TABLES.values()))


def load_warehouse(
    warehouse: Warehouse, pages: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Load the three sources into all seven tables, and return the row counts.

    Every batch is materialized and validated before the first table is written. The load never deletes rows and is
    idempotent: rerunning it, even after an interruption, produces the same tables.
    """
    warehouse.store(_build_validated_load(warehouse, pages, catalog, responses))
    return warehouse.row_counts()


def _build_validated_load(
    warehouse: Warehouse, pages: DataFrame, catalog: DataFrame, responses: DataFrame
) -> WarehouseLoad:
    spark = warehouse.spark
    stage_tracks = partial(playlists.stage_tracks, pages, warehouse.new_staging())
    # The responses feed several tables, and materializing them is cheaper than parsing them again.
    tracks, responses, _ = run_concurrently(
        spark, stage_tracks, partial(materialize, responses), warehouse.create
    )
    load, answers = run_concurrently(
        spark,
        lambda: build_catalog_load(
            tracks.accepted, playlists.TRACK_RECORD_ORDER, catalog, responses
        ),
        lambda: moods.build_answer_rows(responses),
    )
    rejected = {schema.ANSWERS.name: answers.rejected, "pages": tracks.rejected}
    load |= WarehouseLoad({schema.ANSWERS.name: answers.accepted}, rejected)
    load |= WarehouseLoad(
        dict(
            zip(
                load.batches,
                map_concurrently(spark, materialize, load.batches.values()),
                strict=True,
            )
        )
    )
    warehouse.check(load)
    return load


def build_catalog_load(
    tracks: DataFrame, order_by: Sequence[str], catalog: DataFrame, responses: DataFrame
) -> WarehouseLoad:
    """Build the batches for the six song catalog tables, keeping the latest version of each track by ``order_by``."""
    entries, genres = run_concurrently(
        tracks.sparkSession,
        lambda: artists.match_catalog_entries(catalog, tracks),
        lambda: moods.build_genre_rows(materialize(moods.summarize_genres(responses))),
    )
    countries = artists.explode_countries(entries.accepted)
    song_rows = songs.build_song_rows(tracks, order_by, entries.accepted)
    return WarehouseLoad(
        batches={
            schema.ARTISTS.name: artists.build_artist_rows(entries.accepted),
            schema.COUNTRIES.name: artists.build_country_rows(countries.accepted),
            schema.GENRES.name: genres.accepted,
            schema.SONGS.name: song_rows.accepted.drop(*order_by),
            schema.ARTIST_COUNTRIES.name: artists.build_artist_country_rows(
                countries.accepted
            ),
            schema.ARTIST_GENRES.name: artists.build_artist_genre_rows(
                entries.accepted, genres.accepted
            ),
        },
        rejected={
            schema.ARTISTS.name: entries.rejected,
            schema.COUNTRIES.name: countries.rejected,
            schema.GENRES.name: genres.rejected,
            schema.SONGS.name: song_rows.rejected,
        },
    )


def audit_sources(
    tracks: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the source rows that would violate the warehouse constraints if loaded without validation."""
    tables = {
        "songs": tracks,
        "artists": artists.filter_by_min_plays(catalog),
        "survey": moods.filter_complete_responses(responses),
    }
    return build_violation_report(tables, _SOURCE_RULES)
