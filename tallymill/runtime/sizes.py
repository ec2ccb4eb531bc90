"""Size checks that guard every collect and broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.runtime.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.tallymill.rowsPerTask"

SMALL_BYTES = 10 * 2**20
_MAX_BROADCAST_ROWS = 200_000


class ResultTooLargeError(ValueError):
    """Raised when a result that should scale with the model, not the input data, exceeds its size limit."""


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a join key, tree node or sort is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "100000"))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within :func:`get_max_rows_per_task`, reading only that many rows."""
    return df.select().offset(get_max_rows_per_task(df.sparkSession)).isEmpty()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, with an exact size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising instead of truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ResultTooLargeError(f"more than {max_rows:,} {description}")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_known_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is at most ``SMALL_BYTES``."""
    return estimate_size_bytes(df) <= SMALL_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure an aggregate whose size the optimizer overestimates, and add a broadcast hint if it is small.

    This avoids shuffling the large side of the downstream join. The DataFrame is checkpointed before it is measured,
    so it is not recomputed if it is too large and falls back to a shuffle join.
    """
    if is_known_small(df):
        return df
    materialized_df = materialize(df)
    head = materialized_df.limit(_MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _MAX_BROADCAST_ROWS or head.nbytes > SMALL_BYTES:
        return materialized_df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
