"""Source schemas and table definitions for the music warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tallymill.operators.constraints import TableConstraints

PAGE_SCHEMA = "page_id bigint, playlist_id string, page_offset int, fetched_at timestamp_ntz, body string"
TRACK_SCHEMA = (
    "row_id bigint, pulled_at timestamp_ntz, artist_name string, track_name string, track_id string, popularity int, "
    "album_name string, album_or_single string, release_date string"
)
CATALOG_SCHEMA = "entry_id bigint, artist_name string, countries string, tags string, listeners bigint, scrobbles bigint"
RESPONSE_SCHEMA = (
    "response_id bigint, submitted_at timestamp_ntz, age double, fav_genre string, music_effects string, "
    "hours_per_day double, anxiety double, depression double, insomnia double"
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. All columns are non-nullable."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    max_length: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The column list of a ``CREATE TABLE`` statement."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def rules(self) -> TableConstraints:
        """The constraints a batch must satisfy before it is loaded."""
        return TableConstraints(
            tuple(self.columns), self.max_length, self.key, self.parents
        )

    @property
    def is_mapping(self) -> bool:
        """Whether the table has only key columns and is therefore insert-only."""
        return len(self.key) == len(self.columns)


GENRE_MEANS = (
    "age_mean",
    "hours_mean",
    "effects_mean",
    "anxiety_mean",
    "depression_mean",
    "insomnia_mean",
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "bigint",
        "artist_name": "string",
        "listeners": "bigint",
        "plays": "bigint",
    },
    key=["artist_id"],
    max_length={"artist_name": 255},
)
COUNTRIES = Table(
    "country",
    {"country_id": "bigint", "country": "string"},
    key=["country_id"],
    max_length={"country": 255},
)
GENRES = Table(
    "genre_results",
    {
        "genre_id": "bigint",
        "fav_genre": "string",
        **dict.fromkeys(GENRE_MEANS, "double"),
        "count": "bigint",
    },
    key=["genre_id"],
    max_length={"fav_genre": 50},
)
SONGS = Table(
    "songs",
    {
        "track_id": "string",
        "track_name": "string",
        "artist_id": "bigint",
        "popularity": "int",
        "album_name": "string",
        "album_or_single": "string",
        "release_date": "string",
        "release_year": "int",
    },
    key=["track_id"],
    max_length=dict.fromkeys(
        ["track_id", "track_name", "album_name", "album_or_single", "release_date"], 256
    ),
    parents={"artist_id": ARTISTS.name},
)
ARTIST_COUNTRIES = Table(
    "artist_country_mapping",
    {"artist_id": "bigint", "country_id": "bigint"},
    key=["artist_id", "country_id"],
    parents={"artist_id": ARTISTS.name, "country_id": COUNTRIES.name},
)
ARTIST_GENRES = Table(
    "artist_genres_mapping",
    {"artist_id": "bigint", "genre_id": "bigint"},
    key=["artist_id", "genre_id"],
    parents={"artist_id": ARTISTS.name, "genre_id": GENRES.name},
)
ANSWERS = Table(
    "individual_survey",
    {
        "individual_id": "bigint",
        "genre_id": "bigint",
        "age": "int",
        "music_effects": "string",
        "listening_hours": "int",
        "anxiety": "int",
        "depression": "int",
        "insomnia": "int",
        "music_effects_num": "int",
    },
    key=["individual_id"],
    max_length={"music_effects": 50},
    parents={"genre_id": GENRES.name},
)

TABLES = {
    table.name: table
    for table in (
        ARTISTS,
        COUNTRIES,
        GENRES,
        SONGS,
        ARTIST_COUNTRIES,
        ARTIST_GENRES,
        ANSWERS,
    )
}
