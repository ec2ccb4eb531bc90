"""A keyed, merge-on-read Parquet table. Writes are atomic, and small writes do not rewrite the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill.functions.columns import quoted
from tallymill.operators import merging
from tallymill.runtime import files
from tallymill.runtime.sizes import create_small_df

_FULL = "full"
_CHANGES = "changes"
_ADDITIONS = "additions"
# Precedence for rows with the same key, highest first: changes (newest first), base snapshot, additions (oldest first).
_PRECEDENCE_SIGN = {_FULL: 0, _CHANGES: 1, _ADDITIONS: -1}
_LIVE, _END, _LATEST = "_live", "end", "_latest"
# Compact pending batches into a new base snapshot once they reach this fraction of the current one's size in bytes.
_COMPACTION_RATIO = 0.5


class _Version(NamedTuple):
    number: int
    kind: str


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as version folders under ``location``: a base snapshot plus batches that are merged on read.

    A write stores its batch without reading existing data. The table is compacted only when the pending batches
    approach its size, so the amortised cost of a load is proportional to its batches. A version is committed once its
    folder contains a manifest of the live versions. Readers therefore always see a consistent table, and writes are
    idempotent. Concurrent writers are not supported.

    Attributes:
        schema: the table schema as a DDL string.
        key: the columns that uniquely identify a row.
        order: the ordering columns that determine the latest row per key. If empty, the last upsert wins.
        max_pending: the maximum number of pending batches before they are merged into one.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str]
    order: Sequence[str] = ()
    max_pending: int = 8

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._merge(self._live())

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._live())

    def upsert(self, batch: DataFrame) -> None:
        """Insert new keys and update existing ones, without deleting any. ``batch`` must have one row per key."""
        self._add(batch, _CHANGES)

    def insert_missing(self, batch: DataFrame) -> None:
        """Insert one row for each new key, leaving existing rows unchanged."""
        if self.order:
            raise ValueError("in a table with an order, the later row wins: use upsert")
        self._add(self._conform(batch).dropDuplicates(list(self.key)), _ADDITIONS)

    def compact(self) -> str:
        """Merge any pending batches into a base snapshot and return its path, which any Parquet reader can use."""
        live_versions = self._live()
        return self._folder(
            (
                live_versions
                if len(live_versions) == 1
                else self._write(self._merge(live_versions), _FULL, [])
            )[0].number
        )

    def full_copy(self) -> str:
        """Return the path of the latest base snapshot, which excludes pending batches."""
        return self._folder(self._live()[0].number)

    def as_sql(self, base_table: str) -> str:
        """Build a query for the current table state, given the SQL name of its base snapshot (:meth:`full_copy`)."""
        if self.order:
            raise ValueError("a table with an order has to be compacted for SQL")
        sources = [
            (
                base_table
                if version.kind == _FULL
                else f"parquet.{quoted(self._folder(version.number))}"
            )
            for version in sorted(
                self._live() or [_Version(0, _FULL)],
                key=_get_merge_precedence,
                reverse=True,
            )
        ]
        columns, join_keys = (
            ", ".join(map(quoted, names))
            for names in (StructType.fromDDL(self.schema).names, self.key)
        )
        return " UNION ALL ".join(
            " ".join(
                [
                    f"SELECT {columns} FROM {source}",
                    *(
                        f"ANTI JOIN {preferred_source} USING ({join_keys})"
                        for preferred_source in sources[:rank]
                    ),
                ]
            )
            for rank, source in enumerate(sources)
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention job to expire."""
        live_numbers = {version.number for version in self._live()}
        version_numbers = map(
            int, filter(str.isdigit, files.list_subfolders(self.spark, self.location))
        )
        return [
            self._folder(number)
            for number in version_numbers
            if number < max(live_numbers, default=0) and number not in live_numbers
        ]

    def _add(self, batch: DataFrame, kind: str) -> None:
        previous_versions = self._live()
        base, *pending = live_versions = self._write(
            batch, kind if previous_versions else _FULL, previous_versions
        )
        if len(pending) > 1 and sum(
            map(self._size, pending)
        ) >= _COMPACTION_RATIO * self._size(base):
            self.compact()
        elif len(pending) > self.max_pending:
            versions_to_merge = [version for version in pending if version.kind == kind]
            self._write(
                self._winners(versions_to_merge),
                kind,
                [
                    version
                    for version in live_versions
                    if version not in versions_to_merge
                ],
            )

    def _merge(self, live_versions: Sequence[_Version]) -> DataFrame:
        """Merge batches into the base snapshot using only joins, which avoid a shuffle while the batches are small."""
        if not live_versions:
            return create_small_df(self.spark, [], self.schema)
        merged_df = self._winners(live_versions[:1])
        if additions := [
            version for version in live_versions if version.kind == _ADDITIONS
        ]:
            merged_df = merged_df.unionByName(
                merging.find_new_rows(merged_df, self._winners(additions), self.key)
            )
        if changes := [
            version for version in live_versions if version.kind == _CHANGES
        ]:
            merged_df = merging.upsert(
                merged_df, self._winners(changes), self.key, self.order
            )
        return merged_df

    def _winners(self, versions: Sequence[_Version]) -> DataFrame:
        dfs = [
            self.spark.read.schema(self.schema).parquet(self._folder(version.number))
            for version in versions
        ]
        if len(dfs) == 1:
            return dfs[0]
        ranked_dfs = (
            df.withColumn("_rank", lit(_get_merge_precedence(version)))
            for df, version in zip(dfs, versions, strict=True)
        )
        return merging.get_latest_per_key(
            reduce(DataFrame.union, ranked_dfs), self.key, [*self.order, "_rank"]
        ).drop("_rank")

    def _live(self) -> list[_Version]:
        """Return the versions in the last committed manifest: the base snapshot, followed by the batches."""
        for number in range(self._last_number(), 0, -1):
            *entries, last_line = self._lines(f"{self._folder(number)}/{_LIVE}")
            if last_line == _END:
                return [
                    _Version(int(version_number), kind)
                    for version_number, kind in map(str.split, entries)
                ]
        return []

    def _last_number(self) -> int:
        """Return the highest version number, committed or not. A version hint file avoids listing every folder."""
        hint_lines = self._lines(f"{self.location}/{_LATEST}")
        candidates = (
            hint_lines[:1]
            if hint_lines[-1] == _END
            else filter(str.isdigit, files.list_subfolders(self.spark, self.location))
        )
        number = max(map(int, candidates), default=0)
        while files.exists(self.spark, self._folder(number + 1)):
            number += 1
        return number

    def _write(
        self, df: DataFrame, kind: str, retained_versions: Sequence[_Version]
    ) -> list[_Version]:
        number = self._last_number() + 1
        live_versions = [*retained_versions, _Version(number, kind)]
        files.write_text(
            self.spark, f"{self.location}/{_LATEST}", f"{number}\n{_END}", update=True
        )
        self._conform(df).write.parquet(self._folder(number))
        manifest = (
            "".join(f"{version.number} {version.kind}\n" for version in live_versions)
            + _END
        )
        files.write_text(self.spark, f"{self._folder(number)}/{_LIVE}", manifest)
        return live_versions

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _folder(self, version_number: int) -> str:
        return f"{self.location}/{version_number:09d}"

    def _size(self, version: _Version) -> int:
        return files.get_total_bytes(self.spark, self._folder(version.number))

    def _lines(self, path: str) -> list[str]:
        return (
            files.read_text(self.spark, path).split("\n")
            if files.exists(self.spark, path)
            else [""]
        )


def _get_merge_precedence(version: _Version) -> int:
    return _PRECEDENCE_SIGN[version.kind] * version.number
