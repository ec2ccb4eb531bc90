"""Test scratch directories, size checks, distributed array sums and per-row random sampling."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from tallymill.runtime import arrays, scratch, sizes
from tallymill.runtime.draws import draw_poisson_counts


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert scratch.scratch_folder(spark, "x").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(cluster_session)


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(sizes.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(sizes.ResultTooLargeError):
        sizes.collect_at_most(spark.range(4), 3, "rows")


def test_fits_one_task_respects_rows_per_task_setting(spark, configure):
    configure(sizes.ROWS_PER_TASK_SETTING, 10)
    assert [sizes.fits_one_task(spark.range(n)) for n in (0, 10, 11)] == [
        True,
        True,
        False,
    ]


def test_aggregate_is_broadcast_only_if_measured_size_is_small(spark):
    small_df, large_df = (
        spark.range(2_000_000).selectExpr(f"id % {n} AS key").distinct()
        for n in (10, 300_000)
    )
    assert not sizes.is_known_small(small_df) and sizes.is_known_small(
        sizes.broadcast_if_small(small_df)
    )
    assert not sizes.is_known_small(sizes.broadcast_if_small(large_df))


def test_size_check_does_not_recompute_large_table(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    assert (
        sizes.broadcast_if_small(
            spark.range(2_000_000).mapInArrow(count_rows, "id long")
        ).count()
        == n_computed.value
    )


def test_array_sums_are_correct_with_multiple_shuffles_and_early_flushes(
    spark, monkeypatch
):
    monkeypatch.setattr(arrays, "_FAN_IN", 3)
    monkeypatch.setattr(arrays, "_MAX_BUFFERED_NUMBERS", 3)

    def compute_partials(batch):
        return ((value % 4, np.array([1, value])) for value in batch["id"].to_pylist())

    means = arrays.ArraySumAggregator(spark.range(0, 200, 1, 20)).run(
        compute_partials, 10**9, lambda key, total: total[1:] / total[0]
    )
    assert {key: mean.item() for key, mean in means.items()} == {
        key: 98 + key for key in range(4)
    }


def test_replicate_counts_are_independent_poisson_draws_regardless_of_range_start():
    counts = draw_poisson_counts(np.arange(20_000), range(11))
    assert np.array_equal(
        draw_poisson_counts(np.arange(20_000), range(3, 9)), counts[:, 3:9]
    )
    frequencies = np.bincount(counts.ravel())[:5] / counts.size
    assert frequencies == pytest.approx(
        [math.exp(-1) / math.factorial(count) for count in range(5)], abs=0.004
    )
    assert np.abs(np.corrcoef(counts.T) - np.eye(11)).max() < 0.03
