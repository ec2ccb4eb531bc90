"""Batch inference on a DataFrame of images, using a network or any other image model."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, arrow_udf

from tallymill.functions.arrays import argmax, softmax
from tallymill.functions.columns import ColumnOrName
from tallymill.runtime.arrays import limit_arrow_batch_size, matrix_to_lists
from tallymill.runtime.scratch import materialize
from tallymill.vision.tensors import to_images


class ImageModel(Protocol):
    """A callable that maps a batch of square images to class logits. Must be serializable to run on executors."""

    @property
    def side(self) -> int:
        """The height and width of the input images."""

    def __call__(self, images: np.ndarray) -> np.ndarray:
        """Return (image, class) logits for (image, row, column) pixels."""


def logits(model: ImageModel) -> Column:
    """Return the model's logits for the ``pixels`` column, in double precision."""

    @arrow_udf("array<double>")
    def apply_model(pixels: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.asarray(
                model(to_images(pixels, model.side).astype(np.float64)), np.float64
            )
        )

    return apply_model("pixels")


def with_predictions(images_df: DataFrame, model: ImageModel) -> DataFrame:
    """Add ``logits``, ``probabilities``, ``prediction`` and ``confidence`` columns. Expects validated images."""
    limit_arrow_batch_size(images_df.sparkSession)
    scored = images_df.withColumn("logits", logits(model)).withColumn(
        "probabilities", softmax("logits")
    )
    return scored.withColumns(
        {"prediction": argmax("logits"), "confidence": array_max("probabilities")}
    )


def materialize_scores(scored: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select and materialize ``columns`` of scored images, using Arrow batches of a few megabytes.

    Spark reads the Arrow batch size at execution time, so lazy scores would use whatever the session is set to by then.
    Computing a loss on lazy scores would also require a second Python worker in every task.
    """
    limit_arrow_batch_size(scored.sparkSession)
    return materialize(scored.select(*columns))
