"""Parallelism helpers: concurrent Spark jobs and partitioning for compute-intensive per-row work."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tallymill.runtime.sizes import estimate_size_bytes, get_max_rows_per_task

_MAX_CONCURRENT_JOBS = 8
_TASKS_PER_SLOT = 8
_MIN_ROWS_PER_TASK = 2000
_BLOCKS_PER_PARTITION = 10
_BYTES_PER_SPLIT = 128 * 2**20
_GC_FREEZE_THRESHOLD = 20_000


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = _MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, up to ``at_once`` at a time, and return their results in order.

    The steps inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(min(len(steps), at_once, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable[Any],
    at_once: int = _MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Apply ``func`` to every item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )


def freeze_worker_gc() -> None:
    """Exclude the worker's loaded modules from the garbage collection that runs after every task.

    Call this inside a task. Otherwise, GC takes longer than one task of an iterative fit on a medium-sized table.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-bound shuffles, which AQE must not coalesce by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, work_per_row: int = 1
) -> int:
    """Estimate the partition count for a table scanned repeatedly to fit ``work_per_row`` models or trees per pass."""
    max_rows = get_max_rows_per_task(spark)
    parallelism = min(
        get_task_slots(spark),
        math.ceil(n_rows * work_per_row / min(max_rows, _MIN_ROWS_PER_TASK)),
    )
    return max(1, parallelism, math.ceil(n_rows / (_BLOCKS_PER_PARTITION * max_rows)))


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group by ``keys`` for compute-intensive work, so that each task handles only a few groups."""
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        _TASKS_PER_SLOT * get_task_slots(df.sparkSession),
    )
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique ``key`` before expensive per-row work if it is too small to use all task slots.

    A small file may be read as many splits, but only those that contain the start of a row group produce rows.
    """
    slots = get_task_slots(df.sparkSession)
    needs_repartition = (
        estimate_size_bytes(df) < slots * _BYTES_PER_SPLIT
        or df.rdd.getNumPartitions() < slots
    )
    return df.repartition(slots, key) if needs_repartition else df
