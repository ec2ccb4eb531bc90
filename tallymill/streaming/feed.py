"""Shared streaming components: a Parquet file source and a base class for idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.runtime.parallel import map_concurrently
from tallymill.sources.tables import Results


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in the directory ``path`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamingSink(ABC):
    """Base ``foreachBatch`` sink that stores its tables and checkpoint under ``location``.

    Spark can replay the last micro-batch on restart, so :meth:`store` must be idempotent. Like the checkpoint,
    the tables require a file system with atomic renames.
    """

    spark: SparkSession
    location: str

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`prepare` output to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` such as "1 minute", process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _append(self, batch_id: int, **tables: DataFrame) -> list[DataFrame]:
        """Write this batch's partition to each table, skipping partitions completed by an earlier attempt."""
        write = Results(self.spark, self.location).write_once
        return map_concurrently(
            self.spark,
            lambda name: write(f"{name}/batch={batch_id}", tables[name]),
            tables,
        )
