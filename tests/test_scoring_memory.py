"""Test the memory and Python worker usage of image scoring on executors."""

import os
import shutil
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext

from tallymill.plans.grains import queries, study
from tallymill.plans.grains.baseline import LinearPixelModel
from tallymill.runtime.arrays import BATCH_BYTES_SETTING
from tallymill.vision import scoring, training
from tallymill.vision.tensors import to_images
from tallymill.vision.training import Schedule, train_model


def make_constant_images(spark, n):
    image_exprs = (
        "44 AS height",
        "44 AS width",
        "array_repeat(float(id % 5 / 5), 1936) AS pixels",
    )
    return spark.range(n, numPartitions=1).selectExpr(
        "id AS image_id", "int(id % 5) AS label", *image_exprs
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (queries.image_classifier_finetune, 1500),
        (queries.image_custom_model_train, 1500),
    ],
)
def test_batch_size_stays_bounded_after_session_config_changes(
    spark, small_dir, tmp_path, monkeypatch, configure, query, n_rows
):
    def to_images_with_limit(pixels, side):
        if len(pixels) > 600:
            raise MemoryError("too many images at once")
        return to_images(pixels, side)

    make_constant_images(spark, 1500).write.parquet(
        str(tmp_path / "grain_images.parquet")
    )
    shutil.copy(f"{small_dir}/network_weights.parquet", tmp_path)
    monkeypatch.setattr(study, "spread", lambda scan, key: scan)
    monkeypatch.setattr(scoring, "to_images", to_images_with_limit)
    for module in (queries, training):
        monkeypatch.setattr(module, "Schedule", partial(Schedule, epochs=1))

    spark.conf.unset(BATCH_BYTES_SETTING)
    result_df = query(spark, str(tmp_path))
    configure(BATCH_BYTES_SETTING, "64m")
    assert len(result_df.collect()) == n_rows


def test_validation_uses_one_worker_per_task(spark):
    def get_task_id_and_pid():
        return TaskContext.get().taskAttemptId(), os.getpid()

    class WorkerReportingModel(LinearPixelModel):
        def __call__(self, images):
            return np.tile(get_task_id_and_pid(), (len(images), 1))

    def worker_mismatch_loss(logits, labels):
        task_id, pid = get_task_id_and_pid()
        return 1.0 * ((logits[:, 0] == task_id) & (logits[:, 1] != pid)), logits

    images_df = make_constant_images(spark, 40)
    schedule = Schedule(epochs=2, loss=worker_mismatch_loss)
    history_df = train_model(
        images_df.limit(0),
        images_df,
        "image_id",
        WorkerReportingModel.zeros(44, 5),
        schedule,
    ).history
    assert [
        (row.n_validation, row.validation_loss) for row in history_df.collect()
    ] == [(40, 0), (40, 0)]
