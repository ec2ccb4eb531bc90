"""Test per-worker image batch sizes when fine-tuning and comparing a user-supplied network."""

import shutil
from functools import partial

from tallymill.plans.grains import queries, study
from tallymill.runtime.arrays import BATCH_BYTES_SETTING
from tallymill.vision import scoring
from tallymill.vision.tensors import to_images
from tallymill.vision.training import Schedule


def test_both_networks_score_images_in_bounded_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    def to_images_with_batch_limit(pixels, side):
        if len(pixels) > 600:
            raise MemoryError("too many images at once")
        return to_images(pixels, side)

    image_exprs = (
        "44 AS height",
        "44 AS width",
        "array_repeat(float(id % 5 / 5), 1936) AS pixels",
    )
    images_df = spark.range(1500, numPartitions=1).selectExpr(
        "id AS image_id", "int(id % 5) AS label", *image_exprs
    )
    images_df.write.parquet(str(tmp_path / "grain_images.parquet"))
    shutil.copy(f"{small_dir}/network_weights.parquet", tmp_path)
    spark.conf.unset(BATCH_BYTES_SETTING)
    monkeypatch.setattr(study, "spread", lambda df, key: df)
    monkeypatch.setattr(
        study,
        "train_and_save",
        partial(study.train_and_save, schedule=Schedule(epochs=1)),
    )
    monkeypatch.setattr(scoring, "to_images", to_images_with_batch_limit)
    assert (
        len(queries.image_classifier_finetune(spark, str(tmp_path)).collect()) == 1500
    )
