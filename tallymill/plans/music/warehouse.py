"""Storage layout and batch loading for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.functions.columns import quoted
from tallymill.operators.constraints import raise_on_violations, build_violation_report
from tallymill.plans.music.schema import TABLES, Table
from tallymill.runtime.parallel import map_concurrently, run_concurrently
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import Results


@dataclass(frozen=True)
class WarehouseLoad:
    """The data for one load: ``batches`` keyed by table name and ``rejected`` rows keyed by quarantine folder name."""

    batches: Mapping[str, DataFrame]
    rejected: Mapping[str, DataFrame] = field(default_factory=dict)

    def __or__(self, other: WarehouseLoad) -> WarehouseLoad:
        return WarehouseLoad(
            {**self.batches, **other.batches}, {**self.rejected, **other.rejected}
        )


@dataclass(frozen=True)
class Warehouse:
    """Seven keyed tables stored under ``location``, along with each load's staging, report and quarantine folders.

    If ``database`` is set, the tables are also registered in the session catalog for SQL access: ``<name>_stored``
    points to the latest full snapshot, and ``<name>`` is a view that merges in subsequent batches.
    """

    spark: SparkSession
    location: str
    database: str | None = None

    def new_staging(self) -> Results:
        """Return a new staging area for a load's intermediate files, superseding the previous one."""
        return self._runs("staging").next_run()

    @property
    def quarantine(self) -> Results:
        """The rows rejected by the latest load, with their rejection reasons."""
        return self._runs("quarantine").last_run()

    def create(self) -> None:
        """Create the database and its tables if they do not exist."""
        if self.database is None:
            return
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, self.location],
        )
        for table in TABLES.values():
            statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({table.ddl}) USING parquet LOCATION ?"
            self.spark.sql(
                statement,
                [self._stored_name(table), f"{self.location}/{table.name}/empty"],
            )

    def storage(self, table: Table) -> KeyedTable:
        """Return the ``KeyedTable`` that backs ``table``."""
        return KeyedTable(
            self.spark, f"{self.location}/{table.name}", table.ddl, table.key
        )

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of ``table``."""
        return self.storage(table).read()

    def check(self, load: WarehouseLoad) -> None:
        """Write a constraint report for the batches and raise on any violation.

        Foreign keys may reference rows in the same load or rows that are already stored.
        """
        parent_names = {
            parent for name in load.batches for parent in TABLES[name].parents.values()
        }
        parent_keys = {
            name: self._after_load(TABLES[name], load) for name in parent_names
        }
        report_df = build_violation_report(
            load.batches,
            {name: TABLES[name].rules for name in load.batches},
            parent_keys,
        )
        self._runs("reports").next_run().write("constraint_report", report_df)
        raise_on_violations(report_df)

    def store(self, load: WarehouseLoad) -> None:
        """Quarantine the rejected rows and merge the batches, parent tables first.

        Referential integrity holds if the load is interrupted at any point, and retrying the load completes it.
        """
        tables = [TABLES[name] for name in load.batches]

        def merge_all() -> None:
            for is_child in (False, True):
                level_tables = [
                    table for table in tables if bool(table.parents) == is_child
                ]
                map_concurrently(
                    self.spark,
                    lambda table: self._merge(table, load.batches[table.name]),
                    level_tables,
                )

        run_concurrently(
            self.spark,
            merge_all,
            lambda: self._runs("quarantine").next_run().write_all(**load.rejected),
        )

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every table, as read from storage."""
        tagged_dfs = (
            self.read(table).select(lit(name).alias("table_name"))
            for name, table in TABLES.items()
        )
        counts = dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("table_name").count().collect()
        )
        rows = [(name, counts.get(name, 0)) for name in TABLES]
        return create_small_df(self.spark, rows, "table_name string, row_count bigint")

    def _runs(self, subfolder: str) -> Results:
        return Results(self.spark, f"{self.location}/{subfolder}")

    def _after_load(self, table: Table, load: WarehouseLoad) -> DataFrame:
        keys_df = self.read(table).select(*table.key)
        return (
            keys_df.union(load.batches[table.name].select(*table.key))
            if table.name in load.batches
            else keys_df
        )

    def _merge(self, table: Table, batch_df: DataFrame) -> None:
        storage = self.storage(table)
        if table.is_mapping:
            storage.insert_missing(batch_df)
        else:
            storage.upsert(batch_df)
        if self.database is not None:
            snapshot_name = self._stored_name(table)
            view_name = f"{quoted(self.database)}.{table.name}"
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?",
                [snapshot_name, storage.full_copy()],
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {storage.as_sql(snapshot_name)}"
            )

    def _stored_name(self, table: Table) -> str:
        return f"{quoted(self.database)}.{table.name}_stored"
