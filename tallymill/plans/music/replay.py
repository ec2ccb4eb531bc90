"""Backfill the songs table from daily extracts and record per-day change statistics."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, lag, struct, to_date

from tallymill.operators.merging import get_latest_per_key, merge_outcome
from tallymill.plans.music.schema import SONGS, TRACK_SCHEMA
from tallymill.plans.music.songs import (
    PULL_ORDER,
    track_rejection_reason,
    with_song_columns,
)
from tallymill.runtime.parallel import run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizes import collect_at_most, create_small_df
from tallymill.sources.keyed_table import KeyedTable

_DAILY_STATS_SCHEMA = (
    "load_date date, n_staged bigint, n_rejected bigint, "
    "n_inserted bigint, n_updated bigint, n_unchanged bigint, n_songs bigint"
)
_CHECKPOINT_SCHEMA = "load_date date, last_row_id bigint"
_CALENDAR_DAYS = datetime.date.max.toordinal()


@dataclass(frozen=True)
class DailyReplay:
    """Loads daily extracts into ``songs`` in date order, storing statistics and checkpoints under ``ledger_folder``.

    Each day's statistics are written before its songs are merged, and its checkpoint afterwards. A restart therefore
    resumes at the first day without a checkpoint, and saved statistics always compare against the pre-merge table.

    A row that arrives after its day or a later one was loaded could overwrite newer versions of its song. It goes to
    :meth:`late_rows` instead, and a replay into a fresh table counts it toward its own day.
    """

    songs: KeyedTable
    ledger_folder: str

    @property
    def _spark(self) -> SparkSession:
        return self.songs.spark

    @property
    def _figures(self) -> KeyedTable:
        return KeyedTable(
            self._spark,
            f"{self.ledger_folder}/figures",
            _DAILY_STATS_SCHEMA,
            ["load_date"],
        )

    @property
    def _loaded(self) -> KeyedTable:
        return KeyedTable(
            self._spark,
            f"{self.ledger_folder}/loaded_days",
            _CHECKPOINT_SCHEMA,
            ["load_date"],
        )

    @property
    def _late(self) -> KeyedTable:
        return KeyedTable(
            self._spark, f"{self.ledger_folder}/late_rows", TRACK_SCHEMA, ["row_id"]
        )

    def run(self, staged_df: DataFrame, days_per_commit: int = 31) -> DataFrame:
        """Load each ``pulled_at`` date after the last checkpoint and return the statistics for all days so far.

        The songs table is upserted once per ``days_per_commit`` days. This setting does not affect the statistics.
        """
        checkpoints_df = self._loaded.read()
        last_loaded_date = checkpoints_df.agg(F.max("load_date")).first()[0]
        dated_df = staged_df.withColumns(
            {
                "load_date": to_date("pulled_at"),
                "fault": track_rejection_reason(staged_df),
            }
        )
        if last_loaded_date is not None:
            # Row IDs increase in arrival order. Checkpoints are safe to broadcast: at most one row per calendar day.
            past_df = dated_df.filter(col("load_date") <= last_loaded_date).join(
                broadcast(checkpoints_df), "load_date", "left"
            )
            late_df = past_df.filter(
                col("last_row_id").isNull() | (col("row_id") > col("last_row_id"))
            )
            self._late.insert_missing(late_df)
            dated_df = dated_df.filter(col("load_date") > last_loaded_date)

        daily_counts_df = dated_df.groupBy("load_date").agg(
            F.count("*"), F.count("fault"), F.max("row_id")
        )
        for batch in batched(
            sorted(collect_at_most(daily_counts_df, _CALENDAR_DAYS, "days")),
            days_per_commit,
        ):
            self._commit(dated_df, {day: counts for day, *counts, _ in batch})
            self._loaded.insert_missing(
                create_small_df(
                    self._spark,
                    [(day, last_row_id) for day, *_, last_row_id in batch],
                    _CHECKPOINT_SCHEMA,
                )
            )
        return self._figures.read()

    def late_rows(self) -> DataFrame:
        """Return the late-arriving staged rows that were excluded from the load."""
        return self._late.read()

    def _commit(
        self, staged_df: DataFrame, row_counts: dict[datetime.date, Sequence[int]]
    ) -> None:
        valid_df = staged_df.filter(
            col("load_date").isin(*row_counts) & col("fault").isNull()
        )
        daily_latest_df = with_song_columns(
            get_latest_per_key(valid_df, ["load_date", *SONGS.key], PULL_ORDER)
        )
        versions_df = materialize(daily_latest_df.select("load_date", *SONGS.columns))

        stored_df = self.songs.read()
        outcome_counts, n_songs = run_concurrently(
            self._spark,
            lambda: _count_outcomes(stored_df, versions_df),
            stored_df.count,
        )
        daily_stats = []
        for day, counts in row_counts.items():
            change_counts = [
                outcome_counts.get((day, outcome), 0)
                for outcome in ("inserted", "updated", "unchanged")
            ]
            n_songs += change_counts[0]
            daily_stats.append((day, *counts, *change_counts, n_songs))

        self._figures.insert_missing(
            create_small_df(self._spark, daily_stats, _DAILY_STATS_SCHEMA)
        )
        self.songs.upsert(get_latest_per_key(versions_df, SONGS.key, ["load_date"]))


def _count_outcomes(
    stored_df: DataFrame, versions_df: DataFrame
) -> dict[tuple[datetime.date, str], int]:
    """Count daily merge outcomes against each song's previous version. Assumes at most one version per song per day."""
    history_df = versions_df.unionByName(stored_df, allowMissingColumns=True)
    current = struct(*SONGS.columns)
    previous = lag(current).over(
        Window.partitionBy(*SONGS.key).orderBy(asc_nulls_first("load_date"))
    )
    outcomes_df = history_df.select(
        "load_date", merge_outcome(previous, current).alias("outcome")
    )
    counts_df = (
        outcomes_df.filter(col("load_date").isNotNull())
        .groupBy("load_date", "outcome")
        .count()
    )
    return {(day, outcome): count for day, outcome, count in counts_df.collect()}
