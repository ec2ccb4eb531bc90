"""Conversions between Arrow batches and NumPy arrays, and distributed array aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.runtime.parallel import freeze_worker_gc, get_task_slots

PartialSumsFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_BATCH_BYTES = 4 * 2**20
_KEYED_ARRAYS = "key long, numbers binary, type string"
_FAN_IN = 64
_MAX_COLLECTED_NUMBERS = 2_000_000
_MAX_BUFFERED_NUMBERS = 32_000_000


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few megabytes, keeping any lower limit that is already set.

    A Python worker holds several copies of a batch, and Spark's default would allow thousands of images per batch.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _MAX_BATCH_BYTES
    ):
        spark.conf.set(BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> np.ndarray:
    """Stack scalar columns into a matrix with one row per batch row."""
    matrix = np.empty((batch.num_rows, len(names)))
    for index, name in enumerate(names):
        matrix[:, index] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def matrix_to_lists(
    matrix: np.ndarray, nulls: np.ndarray | None = None
) -> pa.ListArray:
    """Convert ``matrix`` to one flat list per index of its first axis, using ``nulls`` as the null mask."""
    width = int(np.prod(matrix.shape[1:]))
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(
        offsets, matrix.reshape(-1), mask=None if nulls is None else pa.array(nulls)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows; the last table may have fewer."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``max_rows`` rows to bound the memory use of wide per-row computations."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def split_by_key[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, by: Sequence[str]
) -> Iterator[tuple[tuple, Rows]]:
    """Group a batch on the ``by`` columns and yield each group's key and rows."""
    if not by:
        yield (), rows
        return
    indexed_keys = pa.table(
        {name: rows[name] for name in by} | {"_row": np.arange(len(rows))}
    )
    for row_indices in indexed_keys.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )["_row_list"]:
        group = rows.take(row_indices.values)
        yield tuple(group[name][0].as_py() for name in by), group


def to_records(table: pa.Table | pa.RecordBatch) -> list[SimpleNamespace]:
    """Convert a small table of wide rows to one object per row, with lists as NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar):
        return (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar) and scalar.is_valid
            else scalar.as_py()
        )

    rows = zip(*(map(convert_scalar, column) for column in table.columns), strict=True)
    return [
        SimpleNamespace(**dict(zip(table.column_names, row, strict=True)))
        for row in rows
    ]


class ArraySumAggregator:
    """Sum per-batch arrays by key, in repeated passes over one materialized DataFrame.

    Every iterative fit in the library follows this pattern: gradients, histograms and normal equations are sums over
    rows. Each task pre-aggregates its batches. Small partial sums are collected directly. Large ones are shuffled by key
    in a tree aggregation, with enough stages that no task receives more than ``_FAN_IN`` arrays per key.
    """

    def __init__(self, rows: DataFrame):
        self.context = rows.sparkSession.sparkContext
        self._rows = rows
        self._n_partitions = rows.rdd.getNumPartitions()

    def run(
        self,
        partial_sums_fn: PartialSumsFn,
        max_elements: int,
        finalize_fn: FinalizeFn | None = None,
    ) -> dict[int, np.ndarray]:
        """Sum ``partial_sums_fn(batch)`` by key over all batches and return ``finalize_fn(key, total)`` for each key.

        ``max_elements`` bounds the combined length of all totals. Totals are flat float64 arrays; ``finalize_fn`` may
        shorten or downcast them on the executors before they are collected.
        """
        finalize_fn = finalize_fn or (lambda key, total: total)
        sums_df = self._rows.mapInArrow(
            lambda batches: _sum_partition(batches, partial_sums_fn), _KEYED_ARRAYS
        )
        if max_elements * self._n_partitions <= _MAX_COLLECTED_NUMBERS:
            return {
                key: finalize_fn(key, total)
                for key, total in _sum_by_key(sums_df.toArrow()).items()
            }

        def merge_sums(table: pa.Table) -> pa.Table:
            return pa.table(_arrays_to_record_batch(_sum_by_key(table)))

        def merge_and_finalize(table: pa.Table) -> pa.Table:
            return pa.table(
                _arrays_to_record_batch(
                    {
                        key: finalize_fn(key, total)
                        for key, total in _sum_by_key(table).items()
                    }
                )
            )

        slots = get_task_slots(self._rows.sparkSession)
        partials_per_key = self._n_partitions
        while partials_per_key > _FAN_IN:
            partials_per_key = -(-partials_per_key // _FAN_IN)
            salted_df = sums_df.withColumn(
                "salt", spark_partition_id() % partials_per_key
            )
            sums_df = (
                salted_df.repartition(slots, "key", "salt")
                .groupBy("key", "salt")
                .applyInArrow(merge_sums, _KEYED_ARRAYS)
            )
        finalized_df = (
            sums_df.repartition(slots, "key")
            .groupBy("key")
            .applyInArrow(merge_and_finalize, _KEYED_ARRAYS)
        )
        return _sum_by_key(finalized_df.toArrow())


def _sum_partition(
    batches: Iterable[pa.RecordBatch], partial_sums_fn: PartialSumsFn
) -> Iterator[pa.RecordBatch]:
    freeze_worker_gc()
    totals: dict[int, np.ndarray] = {}
    n_buffered = 0
    for batch in batches:
        for key, partial_sum in partial_sums_fn(batch):
            if key in totals:
                totals[key] += partial_sum.ravel()
                continue
            totals[key] = partial_sum.astype(np.float64).ravel()
            n_buffered += partial_sum.size
            if n_buffered > _MAX_BUFFERED_NUMBERS:
                yield _arrays_to_record_batch(totals)
                totals, n_buffered = {}, 0
    if totals:
        yield _arrays_to_record_batch(totals)


def _arrays_to_record_batch(arrays: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    columns = {
        "key": pa.array(list(arrays), pa.int64()),
        "numbers": pa.array(
            [array.tobytes() for array in arrays.values()], pa.binary()
        ),
        "type": pa.array([array.dtype.str for array in arrays.values()], pa.string()),
    }
    return pa.record_batch(columns)


def _sum_by_key(table: pa.Table) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, buffer, dtype in zip(
        *(table[name].to_pylist() for name in ("key", "numbers", "type")), strict=True
    ):
        totals[key] = totals.get(key, 0.0) + np.frombuffer(buffer, dtype)
    return totals
