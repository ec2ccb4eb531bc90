"""Data-parallel training for any image model and loss function, using Rprop (Riedmiller and Braun 1993).

Training images are grouped into mini-batches once and written out partitioned by their step within an epoch. In each
step, every task sums the gradients of its batches, Spark aggregates the partial sums, and the weights are updated once.
Rprop uses only the signs of the gradients, so it works better with these large-batch steps than with small, noisy ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from tallymill.functions.arrays import argmax
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.runtime.arrays import (
    ArraySumAggregator,
    limit_arrow_batch_size,
    to_records,
)
from tallymill.runtime.parallel import run_concurrently, spread, get_task_slots
from tallymill.runtime.scratch import scratch_folder
from tallymill.runtime.sizes import create_small_df
from tallymill.vision.losses import LossFn, cross_entropy, build_loss_column
from tallymill.vision.network import Architecture, Network
from tallymill.vision.scoring import logits, materialize_scores
from tallymill.vision.trainable import TrainableModel, require_broadcastable

# Rprop step size multipliers for a changed or unchanged gradient sign, and the step size bounds.
_SHRINK, _GROW = 0.5, 1.2
_STEP_BOUNDS = (1e-6, 50.0)
# Mean gradients up to this magnitude are rounding noise, so their sign is ignored.
_NEGLIGIBLE = 1e-9

_NUMBERS_PER_SHUFFLE_KEY = 500_000
_PIXELS_PER_TASK = 30_000_000
_WEIGHTS_PER_VALIDATION = 10_000_000
_HISTORY = (
    "epoch int, n_train bigint, n_validation bigint, "
    "train_loss double, train_accuracy double, validation_loss double, validation_accuracy double"
)


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters.

    Attributes:
        batch_size: approximate number of images per forward pass, which share batch normalisation statistics.
        images_per_step: approximate maximum number of images per weight update, regardless of table size. If None,
            each epoch is a single update on the mean loss over all images.
        loss: the loss function to minimise, reported for both the training and validation sets.
    """

    epochs: int = 15
    initial_step: float = 0.001
    batch_size: int = 64
    images_per_step: int | None = 16_384
    seed: int = DEFAULT_SEED
    loss: LossFn = cross_entropy


class TrainingResult(NamedTuple):
    """The final model, and the mean loss and percent accuracy per ``epoch`` on the training and validation sets."""

    model: TrainableModel
    history: DataFrame


class _EpochResult(NamedTuple):
    model: TrainableModel
    loss: float | None
    accuracy: float | None


def train_model(
    train: DataFrame,
    validation: DataFrame,
    key: str,
    start: Architecture | TrainableModel,
    schedule: Schedule | None = None,
) -> TrainingResult:
    """Train on valid, labelled images, either from scratch given an architecture or from an existing model's weights.

    ``validation`` is used only for evaluation. With zero epochs or no training images, the weights are unchanged.
    """
    spark = train.sparkSession
    schedule = schedule or Schedule()
    limit_arrow_batch_size(spark)
    n_train, n_validation = run_concurrently(spark, train.count, validation.count)
    model = (
        Network.fresh(start, schedule.seed)
        if isinstance(start, Architecture)
        else start
    )
    require_broadcastable(
        n_weights := sum(tensor.size for tensor in model.tensors.values())
    )
    if n_train and schedule.epochs:
        epochs = _run_epochs(
            model,
            _materialize_step_batches(train, key, n_train, model.side, schedule),
            schedule,
        )
    else:
        epochs = [_EpochResult(model, None, None)] * schedule.epochs

    history, validation = [], spread(validation, key)
    for epoch_group in batched(epochs, math.ceil(_WEIGHTS_PER_VALIDATION / n_weights)):
        validation_metrics = _validate(
            validation, [epoch.model for epoch in epoch_group], schedule.loss
        )
        for epoch, metrics in zip(epoch_group, validation_metrics, strict=True):
            model = epoch.model
            history.append(
                (
                    len(history) + 1,
                    n_train,
                    n_validation,
                    epoch.loss,
                    epoch.accuracy,
                    *metrics,
                )
            )
    return TrainingResult(model, create_small_df(spark, history, _HISTORY))


def _materialize_step_batches(
    train: DataFrame, key: str, n_train: int, side: int, schedule: Schedule
) -> list[ArraySumAggregator]:
    """Write one row per mini-batch, partitioned by step so that each step reads only its own images.

    Pixels are stored as binary because Spark would decode and convert an array element by element in every epoch.
    """
    spark = train.sparkSession
    n_batches = math.ceil(n_train / schedule.batch_size)
    n_steps = min(math.ceil(n_train / (schedule.images_per_step or n_train)), n_batches)
    tasks_per_step = max(
        get_task_slots(spark), math.ceil(n_train * side**2 / n_steps / _PIXELS_PER_TASK)
    )

    key_hash = seeded_hash(schedule.seed, "batch", key)
    samples = sort_array(collect_list(struct("hash", "label", "pixels")))
    batches_df = (
        train.select(
            key_hash.alias("hash"),
            pmod(key_hash, n_batches).cast("int").alias("batch"),
            "label",
            "pixels",
        )
        .repartitionById(min(n_batches, n_steps * tasks_per_step), "batch")
        .groupBy("batch")
        .agg(
            samples["label"].alias("labels"), flatten(samples["pixels"]).alias("pixels")
        )
        .withColumn("step", col("batch") % n_steps)
    )
    schema = (
        batches_df.select("step", "labels")
        .schema.toNullable()
        .add("pixels", "binary")
        .add("type", "string")
    )

    def encode_pixels(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            pixels = [batch.pixels for batch in to_records(record_batch)]
            encoded_columns = [array.tobytes() for array in pixels], [
                array.dtype.str for array in pixels
            ]
            yield pa.record_batch(
                [record_batch["step"], record_batch["labels"], *encoded_columns],
                names=schema.names,
            )

    path = scratch_folder(spark, "batches")
    batches_df.mapInArrow(encode_pixels, schema).write.partitionBy("step").parquet(path)
    stored_df = spark.read.schema(schema).parquet(path)
    return [
        ArraySumAggregator(stored_df.filter(col("step") == step))
        for step in range(n_steps)
    ]


def _run_epochs(
    model: TrainableModel, steps: Sequence[ArraySumAggregator], schedule: Schedule
) -> Iterator[_EpochResult]:
    """Run Rprop and yield each epoch's result, reusing the next epoch's first pass to calibrate the model."""
    weights = model.pack(model.tensors).astype(model.precision)
    step_sizes = np.full_like(weights, schedule.initial_step)
    prev_signs = np.zeros_like(weights)
    metrics, grads = _compute_step_metrics_and_gradients(
        steps[0], model.with_tensors(model.unpack(weights)), schedule.loss
    )
    for _ in range(schedule.epochs):
        totals = np.zeros(3)
        for next_step in [*steps[1:], steps[0]]:
            totals += metrics
            signs = np.sign(grads) * (np.abs(grads) > _NEGLIGIBLE)
            sign_agreement = signs * prev_signs
            step_sizes[sign_agreement > 0] *= _GROW
            step_sizes[sign_agreement < 0] *= _SHRINK
            prev_signs = signs * (sign_agreement >= 0)
            weights = weights - prev_signs * np.clip(
                step_sizes, *_STEP_BOUNDS, out=step_sizes
            )
            model = model.with_tensors(model.unpack(weights))
            metrics, grads = _compute_step_metrics_and_gradients(
                next_step, model, schedule.loss
            )
        n_images, loss, n_correct = totals.tolist()
        yield _EpochResult(
            model.calibrated(model.unpack(grads)),
            loss / n_images,
            100 * n_correct / n_images,
        )


def _compute_step_metrics_and_gradients(
    step: ArraySumAggregator, model: TrainableModel, loss: LossFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return one step's (image count, total loss, correct count) and the packed mean of its backward pass outputs.

    The model is broadcast once per executor and released after the step. Gradient sums use the model's precision.
    """
    size = 3 + sum(tensor.size for tensor in model.tensors.values())
    precision = model.precision
    broadcast_model = step.context.broadcast(cloudpickle.dumps(model))

    def compute_partial_sums(
        record_batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_model = cloudpickle.loads(broadcast_model.value)
        total = np.zeros(size)
        for batch in to_records(record_batch):
            pixels = np.frombuffer(batch.pixels, batch.type).astype(precision)
            outputs, backward = local_model.differentiate(
                pixels.reshape(-1, local_model.side, local_model.side)
            )
            losses, logit_grads = loss(outputs, batch.labels)
            total[:3] += (
                len(outputs),
                losses.sum(),
                (outputs.argmax(axis=1) == batch.labels).sum(),
            )
            total[3:] += local_model.pack(backward(logit_grads.astype(precision)))
        return enumerate(np.split(total, range(3, size, _NUMBERS_PER_SHUFFLE_KEY)))

    chunks = step.run(
        compute_partial_sums,
        size,
        lambda key, total: total.astype(precision) if key else total,
    )
    broadcast_model.destroy()
    metrics, *grad_sums = [chunks[key] for key in sorted(chunks)] or (
        np.zeros(3),
        np.zeros(size - 3, precision),
    )
    return metrics, np.concatenate(grad_sums) / precision(max(metrics[0], 1))


def _validate(
    validation: DataFrame, models: Sequence[TrainableModel], loss: LossFn
) -> list[tuple[float | None, float | None]]:
    """Compute each model's mean loss and percent accuracy in a single pass over the validation set."""
    scores_df = materialize_scores(
        validation, "label", F.array(*map(logits, models)).alias("outputs")
    )
    per_model = scores_df.select(
        "label", posexplode("outputs").alias("index", "logits")
    ).groupBy("index")
    is_correct = argmax("logits") == col("label")
    metrics_df = per_model.agg(
        avg(build_loss_column(loss)), 100 * count_if(is_correct) / count("*")
    )
    metrics_by_index = {
        index: (mean_loss, accuracy)
        for index, mean_loss, accuracy in metrics_df.collect()
    }
    return [metrics_by_index.get(index, (None, None)) for index in range(len(models))]
