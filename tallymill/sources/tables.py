"""Read input tables and store job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallymill.runtime import files
from tallymill.runtime.parallel import map_concurrently
from tallymill.runtime.scratch import scratch_folder


def get_table_path(data_folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_folder``."""
    return f"{data_folder}/{name}.parquet"


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_folder``."""
    return spark.read.parquet(get_table_path(data_folder, name))


@dataclass(frozen=True)
class Results:
    """A folder that stores the named outputs of one job run.

    The store can overwrite its own outputs, but refuses to overwrite anything it did not write.
    """

    spark: SparkSession
    folder: str
    _own_paths: set[str] = field(default_factory=set, repr=False, compare=False)

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> Results:
        """Create a result store in a new folder in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> Results:
        """Return a result store for the subfolder ``name``."""
        return replace(self, folder=self.path(name))

    def last_run(self) -> Results:
        """Return the store for a recurring job's latest numbered run."""
        return self.subfolder(f"{self._last_number():09d}")

    def next_run(self) -> Results:
        """Return the store for the next numbered run, which becomes :meth:`last_run` once it is written to."""
        return self.subfolder(f"{self._last_number() + 1:09d}")

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a writer for the output ``name``; raises ``FileExistsError`` if it exists and is not this store's."""
        self._claim(name)
        return df.write.mode("overwrite")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, such as a model's settings."""
        self._claim(name)
        files.write_text(self.spark, self.path(name), text, update=True)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table, so downstream steps do not recompute it."""
        self.writer(name, df).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but reuse any existing output. New output is staged and renamed only once complete."""
        if not files.exists(self.spark, path := self.path(name)):
            staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            files.rename(self.spark, staging_path, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_in_turn(self, name: str, batches: Iterable[DataFrame]) -> DataFrame:
        """Like :meth:`write` for one or more ``batches``, each of which is written before the next is requested."""
        for index, batch in enumerate(batches):
            self.writer(name, batch).mode("append" if index else "overwrite").parquet(
                self.path(name)
            )
        return self.spark.read.schema(batch.schema).parquet(self.path(name))

    def write_all(
        self, **outputs: DataFrame | Callable[[], DataFrame | Iterable[DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write outputs concurrently. Each is a DataFrame, or a callable returning one or an iterable of batches."""

        def write_output(name: str) -> DataFrame:
            output = (
                outputs[name]
                if isinstance(outputs[name], DataFrame)
                else outputs[name]()
            )
            return (
                self.write(name, output)
                if isinstance(output, DataFrame)
                else self.write_in_turn(name, output)
            )

        return dict(
            zip(
                outputs,
                map_concurrently(self.spark, write_output, outputs),
                strict=True,
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read an output stored by :meth:`write`."""
        return self.spark.read.parquet(self.path(name))

    def _claim(self, name: str) -> None:
        if self.path(name) not in self._own_paths:
            files.require_path_absent(self.spark, self.path(name))
            self._own_paths.add(self.path(name))

    def _last_number(self) -> int:
        return max(
            map(
                int, filter(str.isdigit, files.list_subfolders(self.spark, self.folder))
            ),
            default=0,
        )
