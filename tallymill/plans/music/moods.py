"""Build the survey fact table and the genre dimension from the music and mood survey responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from tallymill.functions.numbers import (
    finite_or_null,
    is_finite,
    round_to_int,
    truncate,
)
from tallymill.functions.text import map_values, name_id
from tallymill.operators.cleaning import ValidationResult
from tallymill.operators.constraints import TableConstraints, validate_rows
from tallymill.operators.merging import get_latest_per_key
from tallymill.operators.ranking import with_row_number
from tallymill.plans.music.schema import ANSWERS, GENRE_MEANS, GENRES

# The score of each answer to "how does music affect your mood?".
EFFECT_SCORES = {"Improve": 1, "No effect": 0, "Worsen": -1}

MOOD_SCALES = ("anxiety", "depression", "insomnia")


def filter_complete_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a finite age and a non-null music effect; the rest are not used downstream."""
    return responses.filter(is_finite("age") & col("music_effects").isNotNull())


def build_answer_rows(responses: DataFrame) -> ValidationResult:
    """Build and validate the survey fact rows.

    Ids are row numbers assigned before filtering, so they do not change when other responses are filtered out.
    """
    numbered = with_row_number(
        responses.drop("submitted_at"), ["response_id"], name="individual_id"
    )
    answers = filter_complete_responses(numbered).select(
        "individual_id",
        "fav_genre",
        name_id("fav_genre").alias("genre_id"),
        col("age").try_cast("int"),
        "music_effects",
        round_to_int("hours_per_day").alias("listening_hours"),
        *(round_to_int(scale).alias(scale) for scale in MOOD_SCALES),
        map_values("music_effects", EFFECT_SCORES).alias("music_effects_num"),
    )
    # Also apply the genre length limits: an answer whose genre is rejected would have no parent row.
    validated = validate_rows(
        answers,
        TableConstraints(answers.columns, {**ANSWERS.max_length, **GENRES.max_length}),
    )
    return ValidationResult(
        validated.accepted.select(*ANSWERS.columns), validated.rejected
    )


def compute_genre_stats(responses: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Compute mean age, listening hours, effect and mood scores per exact ``fav_genre`` value. Supports streaming."""
    measures = (
        truncate("age"),
        finite_or_null("hours_per_day"),
        map_values("music_effects", EFFECT_SCORES),
        *map(finite_or_null, MOOD_SCALES),
    )
    means = [
        avg(measure).alias(name)
        for name, measure in zip(GENRE_MEANS, measures, strict=True)
    ]
    with_genre = filter_complete_responses(responses).filter(
        col("fav_genre").isNotNull()
    )
    return with_genre.groupBy(*extra_group_cols, "fav_genre").agg(
        *means, count("*").alias("count")
    )


def summarize_genres(responses: DataFrame) -> DataFrame:
    """Return :func:`compute_genre_stats` with a ``genre_id`` shared by the spelling variants of each genre."""
    return compute_genre_stats(responses).select(
        "fav_genre", name_id("fav_genre").alias("genre_id"), *GENRE_MEANS, "count"
    )


def build_genre_rows(summary: DataFrame) -> ValidationResult:
    """Validate genre rows and deduplicate by id, keeping the last spelling in code-point order and its statistics."""
    validated = validate_rows(summary, GENRES.rules)
    deduplicated = get_latest_per_key(validated.accepted, GENRES.key, ["fav_genre"])
    return ValidationResult(deduplicated.select(*GENRES.columns), validated.rejected)
