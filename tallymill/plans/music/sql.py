"""DuckDB SQL versions of the warehouse queries, run against views named after the input tables."""

from __future__ import annotations


def name_id_sql(text: str) -> str:
    """Return SQL that hashes the name in the SQL expression ``text`` to a 32-bit ID."""
    code_points = f"[unicode(c)::BIGINT FOR c IN regexp_extract_all(lower(coalesce({text}, '0')), '(?s).')]"
    return f"list_reduce(list_prepend(0::BIGINT, {code_points}), lambda h, c: (31 * h + c) % 4294967296)"


def _finite_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


_EFFECT_SCORE = "CASE music_effects WHEN 'Improve' THEN 1 WHEN 'No effect' THEN 0 WHEN 'Worsen' THEN -1 END"
_RELEASE_YEAR = "CASE WHEN regexp_matches(release_date, '^[0-9]{4}') THEN release_date[1:4]::INTEGER END"

ANSWERED = "isfinite(age) AND music_effects IS NOT NULL"
SONG_COLUMNS = "track_id, track_name, artist_id, popularity, album_name, album_or_single, release_date, release_year"
VALID_TRACK = """
    popularity IS NOT NULL AND release_year IS NOT NULL
    AND length(artist_name) <= 256 AND length(track_name) <= 256 AND length(track_id) <= 256
    AND length(album_name) <= 256 AND length(album_or_single) <= 256 AND length(release_date) <= 256"""
GENRE_FIGURES = f"""
    avg(trunc(age)) AS age_mean,
    avg({_finite_sql("hours_per_day")}) AS hours_mean,
    avg({_EFFECT_SCORE}) AS effects_mean,
    avg({_finite_sql("anxiety")}) AS anxiety_mean,
    avg({_finite_sql("depression")}) AS depression_mean,
    avg({_finite_sql("insomnia")}) AS insomnia_mean,
    count(*) AS "count\""""

_STAGED_TRACKS = f"""
    SELECT *, {_RELEASE_YEAR} AS release_year, {name_id_sql("artist_name")} AS artist_id,
           row_number() OVER (ORDER BY pulled_at, row_id) AS arrival
    FROM staged_tracks"""

PAGE_TRACKS = f"""
    SELECT *, {_RELEASE_YEAR} AS release_year, {name_id_sql("artist_name")} AS artist_id
    FROM (
        SELECT track->>'$.artists[0].name' AS artist_name, track->>'name' AS track_name, track->>'id' AS track_id,
               TRY_CAST(track->>'popularity' AS INTEGER) AS popularity, track->>'$.album.name' AS album_name,
               track->>'$.album.album_type' AS album_or_single, track->>'$.album.release_date' AS release_date,
               row_number() OVER (ORDER BY fetched_at, page_id, item_position) AS arrival
        FROM (
            SELECT fetched_at, page_id, generate_subscripts(items, 1) AS item_position,
                   json_extract(unnest(items), '$.track') AS track
            FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS items
                  FROM playlist_pages))
        WHERE json_type(track) = 'OBJECT')"""

GENRE_SUMMARY = f"""
    SELECT fav_genre, {name_id_sql("fav_genre")} AS genre_id, * EXCLUDE (fav_genre)
    FROM (SELECT fav_genre, {GENRE_FIGURES}
          FROM survey_responses WHERE {ANSWERED} AND fav_genre IS NOT NULL GROUP BY fav_genre)"""

SURVEY_FACTS = f"""
    SELECT * FROM (
        SELECT individual_id, {name_id_sql("fav_genre")} AS genre_id, TRY_CAST(trunc(age) AS INTEGER) AS age,
               music_effects, TRY_CAST(round(hours_per_day) AS INTEGER) AS listening_hours,
               TRY_CAST(round(anxiety) AS INTEGER) AS anxiety, TRY_CAST(round(depression) AS INTEGER) AS depression,
               TRY_CAST(round(insomnia) AS INTEGER) AS insomnia, {_EFFECT_SCORE} AS music_effects_num
        FROM (SELECT *, row_number() OVER (ORDER BY response_id) AS individual_id FROM survey_responses)
        WHERE length(fav_genre) <= 50)
    WHERE COLUMNS(*) IS NOT NULL"""


def warehouse_sql(tracks: str) -> str:
    """Return a WITH clause that defines the seven warehouse tables as loaded from the ``tracks`` query."""
    return f"""
    WITH tracks AS ({tracks}),
    kept AS (
        SELECT *, {name_id_sql("artist_name")} AS artist_id FROM artist_catalog
        WHERE scrobbles > 10000 AND listeners IS NOT NULL AND length(artist_name) <= 255
          AND lower(artist_name) IN (SELECT lower(artist_name) FROM tracks)),
    artists AS (
        SELECT artist_id, artist_name, listeners, scrobbles AS plays FROM kept
        QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY entry_id DESC) = 1),
    songs AS (
        SELECT {SONG_COLUMNS} FROM tracks WHERE {VALID_TRACK} AND artist_id IN (SELECT artist_id FROM kept)
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY arrival DESC) = 1),
    listed AS (
        SELECT artist_id, {name_id_sql("piece")} AS country_id, coalesce(piece, 'Unknown') AS country
        FROM (SELECT artist_id, unnest(coalesce(string_split(countries, '; '), [NULL])) AS piece FROM kept)
        WHERE piece IS NULL OR length(piece) <= 255),
    country AS (SELECT country_id, max(country) AS country FROM listed GROUP BY country_id),
    artist_country_mapping AS (SELECT DISTINCT artist_id, country_id FROM listed),
    genre_results AS (
        SELECT * FROM ({GENRE_SUMMARY}) WHERE COLUMNS('_mean') IS NOT NULL AND length(fav_genre) <= 50
        QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY fav_genre DESC) = 1),
    artist_genres_mapping AS (
        SELECT DISTINCT * FROM (
            SELECT artist_id, {name_id_sql("tag")} AS genre_id
            FROM (SELECT artist_id, unnest(string_split(tags, '; ')) AS tag FROM kept))
        WHERE genre_id IN (SELECT genre_id FROM genre_results)),
    individual_survey AS ({SURVEY_FACTS}),
    described AS (
        SELECT album_name, track_name, artist_name, fav_genre, country.country
        FROM songs
        LEFT JOIN artists USING (artist_id)
        LEFT JOIN artist_genres_mapping USING (artist_id) LEFT JOIN genre_results USING (genre_id)
        LEFT JOIN artist_country_mapping USING (artist_id) LEFT JOIN country USING (country_id))
    """


_WAREHOUSE = warehouse_sql(_STAGED_TRACKS)

ARTIST_DIMENSION = f"{_WAREHOUSE} SELECT * FROM artists"
SONG_FACTS = f"{_WAREHOUSE} SELECT * FROM songs"
COUNTRY_DIMENSION = f"{_WAREHOUSE} SELECT * FROM country"
ARTIST_COUNTRY_BRIDGE = f"{_WAREHOUSE} SELECT * FROM artist_country_mapping"
ARTIST_GENRE_BRIDGE = f"{_WAREHOUSE} SELECT * FROM artist_genres_mapping"
GENRE_JSON_EXPORT = (
    f"{_WAREHOUSE} SELECT genre_id AS id, * EXCLUDE (genre_id) FROM genre_results"
)
SONG_CATALOG = f"{_WAREHOUSE} SELECT * FROM described"

SONG_CATALOG_FIRST_TEN = f"""{_WAREHOUSE}
    SELECT (row_number() OVER (ORDER BY album_name, track_name, artist_name, fav_genre, country))::INTEGER AS position,
           *
    FROM described QUALIFY position <= 10"""

GENRE_POPULARITY_AND_MOOD = f"""{_WAREHOUSE}
    SELECT genre_id, fav_genre, count(DISTINCT artist_id) AS n_artists, count(track_id) AS n_songs,
           avg(popularity) AS mean_popularity, "count" AS n_responses,
           hours_mean, effects_mean, anxiety_mean, depression_mean, insomnia_mean
    FROM genre_results LEFT JOIN artist_genres_mapping USING (genre_id) LEFT JOIN songs USING (artist_id)
    GROUP BY ALL"""

ORPHAN_TRACKS = f"""{_WAREHOUSE}
    SELECT artist_name, track_id, track_name, artist_id, count(*) AS n_rows FROM tracks
    WHERE artist_name IS NULL OR artist_id NOT IN (SELECT artist_id FROM kept) GROUP BY ALL"""

PLAYLIST_EXTRACT = f"SELECT DISTINCT * EXCLUDE (arrival) FROM ({PAGE_TRACKS})"

SONGS_UPSERT = f"""
    WITH batch AS (
        SELECT {SONG_COLUMNS} FROM ({_STAGED_TRACKS}) WHERE {VALID_TRACK}
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY arrival DESC) = 1)
    SELECT batch.*, CASE WHEN old.track_id IS NULL THEN 'inserted' WHEN old = batch THEN 'unchanged'
                         ELSE 'updated' END AS outcome
    FROM batch LEFT JOIN stored_songs old ON batch.track_id = old.track_id
    UNION ALL
    SELECT *, 'untouched' FROM stored_songs ANTI JOIN batch USING (track_id)"""

SONGS_DAILY_REPLAY = f"""
    WITH tracks AS (SELECT *, pulled_at::DATE AS load_date, {VALID_TRACK} AS is_valid FROM ({_STAGED_TRACKS})),
    versions AS (
        SELECT load_date, track_id, struct_pack({SONG_COLUMNS}) AS song FROM tracks WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY load_date, track_id ORDER BY arrival DESC) = 1),
    history AS (
        SELECT * FROM versions
        UNION ALL SELECT '-infinity'::DATE, track_id, struct_pack({SONG_COLUMNS}) FROM stored_songs),
    changes AS (
        SELECT new.load_date, count(*) FILTER (old.track_id IS NULL) AS n_inserted,
               count(*) FILTER (old.song <> new.song) AS n_updated, count(*) FILTER (old.song = new.song) AS n_unchanged
        FROM versions new ASOF LEFT JOIN history old ON new.track_id = old.track_id AND new.load_date > old.load_date
        GROUP BY ALL),
    days AS (
        SELECT load_date, count(*) AS n_staged, count(*) FILTER (is_valid IS NOT TRUE) AS n_rejected
        FROM tracks GROUP BY ALL)
    SELECT days.*, coalesce(n_inserted, 0) AS n_inserted, coalesce(n_updated, 0) AS n_updated,
           coalesce(n_unchanged, 0) AS n_unchanged,
           (SELECT count(DISTINCT track_id) FROM history WHERE history.load_date <= days.load_date) AS n_songs
    FROM days LEFT JOIN changes USING (load_date)"""


def _rule_sql(table: str, rule: str, column: str, violations: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, count(*) AS n_checked,
           {violations} AS n_violations
    FROM {table}"""


def _not_null_sql(table: str, columns: str) -> list[str]:
    return [
        _rule_sql(table, "not_null", column, f"count(*) - count({column})")
        for column in columns.split()
    ]


def _max_length_sql(table: str, columns: str, max_length: int) -> list[str]:
    return [
        _rule_sql(
            table,
            "too_long",
            column,
            f"count(*) FILTER (length({column}) > {max_length})",
        )
        for column in columns.split()
    ]


CONSTRAINT_REPORT = f"""
    WITH artists AS (SELECT * FROM artist_catalog WHERE scrobbles > 10000),
    songs AS (
        SELECT *, lower(artist_name) IN (SELECT lower(artist_name) FROM artists) AS has_parent FROM staged_tracks),
    survey AS (
        SELECT fav_genre, music_effects, {_finite_sql("hours_per_day")} AS hours_per_day, {_finite_sql("anxiety")} AS anxiety,
               {_finite_sql("depression")} AS depression, {_finite_sql("insomnia")} AS insomnia
        FROM survey_responses WHERE {ANSWERED})
    """ + " UNION ALL ".join(
    [
        *_not_null_sql(
            "songs",
            "artist_name track_name track_id popularity album_name album_or_single release_date",
        ),
        *_not_null_sql("artists", "artist_name listeners"),
        *_not_null_sql("survey", "fav_genre hours_per_day anxiety depression insomnia"),
        *_max_length_sql(
            "songs", "track_id track_name album_name album_or_single release_date", 256
        ),
        *_max_length_sql("artists", "artist_name", 255),
        *_max_length_sql("survey", "fav_genre music_effects", 50),
        _rule_sql(
            "songs",
            "repeated_key",
            "track_id",
            "count(track_id) - count(DISTINCT track_id)",
        ),
        _rule_sql(
            "artists",
            "repeated_key",
            "artist_name",
            "count(artist_name) - count(DISTINCT lower(artist_name))",
        ),
        _rule_sql(
            "songs",
            "no_parent",
            "artist_name",
            "count(artist_name) FILTER (has_parent IS NOT TRUE)",
        ),
    ]
)

ARTIST_CSV_STAGING = """
    SELECT entry_id,
           CASE WHEN COLUMNS(['artist_name', 'countries', 'tags'])
                     NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN COLUMNS(['artist_name', 'countries', 'tags']) END,
           listeners, scrobbles
    FROM artist_catalog"""

ARTIST_NAME_MATCHES = """
    SELECT row_id, entry_id, track_id, staged.artist_name AS staged_name, entry.artist_name AS catalog_name, scrobbles
    FROM staged_tracks staged JOIN artist_catalog entry ON lower(staged.artist_name) = lower(entry.artist_name)
    WHERE scrobbles > 10000"""

ARTIST_ID_COLLISIONS = f"""
    SELECT name_lower, artist_id, count(*) OVER (PARTITION BY artist_id) AS n_names, n_entries
    FROM (SELECT *, {name_id_sql("name_lower")} AS artist_id
          FROM (SELECT lower(artist_name) AS name_lower, count(*) AS n_entries
                FROM artist_catalog WHERE artist_name IS NOT NULL GROUP BY ALL))
    QUALIFY n_names > 1"""
