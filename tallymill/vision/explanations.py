"""LIME explanations of image predictions (Ribeiro et al. 2016), and mean explanation masks per class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    col,
    count,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallymill.functions.columns import optimizer_barrier
from tallymill.functions.numbers import floor_div
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.runtime.arrays import limit_arrow_batch_size
from tallymill.runtime.draws import draw_random_bits
from tallymill.vision.scoring import ImageModel
from tallymill.vision.tensors import to_images


@dataclass(frozen=True)
class LimeExplainer:
    """Masks segments at random and fits a weighted ridge regression to the model's predicted probabilities.

    Attributes:
        n_patterns: number of perturbation samples per image. A masked segment is filled with its mean value.
        kernel_width: width of the kernel that weights samples by their cosine distance from the original image.
        ridge: L2 regularization strength.
    """

    model: ImageModel
    n_patterns: int = 1000
    kernel_width: float = 0.25
    ridge: float = 1.0
    seed: int = DEFAULT_SEED

    def with_weights(self, images_df: DataFrame, key: str) -> DataFrame:
        """Add ``weights``, the LIME coefficients of each image's ``segments`` for its ``prediction``.

        Perturbed images exist only inside the task that holds the original, so no shuffle is needed.
        """

        @arrow_udf("array<double>")
        def explain(
            pixels: pa.Array,
            segments: pa.Array,
            predictions: pa.Array,
            hashes: pa.Array,
        ) -> pa.Array:
            side = self.model.side
            columns = (
                to_images(pixels, side),
                to_images(segments, side),
                predictions.to_numpy(),
                hashes.to_numpy(),
            )
            return pa.array(list(map(self._weigh, *columns)), pa.list_(pa.float64()))

        limit_arrow_batch_size(images_df.sparkSession)
        row_hash = seeded_hash(self.seed, "patterns", key)
        return images_df.withColumn(
            "weights", explain("pixels", "segments", "prediction", row_hash)
        )

    def _weigh(
        self,
        image: np.ndarray,
        segments: np.ndarray,
        prediction: int,
        row_hash: np.int64,
    ) -> np.ndarray:
        n_segments = segments.max() + 1
        samples = (
            draw_random_bits(row_hash, np.arange(self.n_patterns * n_segments)) >= 2**63
        ).reshape(-1, n_segments)
        samples[0] = True
        probabilities = self._probabilities(image, segments, samples)[:, prediction]

        distances = 1 - np.sqrt(samples.mean(axis=1))
        sample_weights = np.exp(-((distances / self.kernel_width) ** 2) / 2)
        centred = samples - sample_weights @ samples / sample_weights.sum()
        weighted = centred.T * sample_weights
        regularized_gram = weighted @ centred + self.ridge * np.eye(n_segments)
        return np.linalg.solve(
            regularized_gram, weighted @ (probabilities - probabilities[0])
        )

    def _probabilities(
        self, image: np.ndarray, segments: np.ndarray, samples: np.ndarray
    ) -> np.ndarray:
        """Return the class probabilities for each perturbation sample.

        Masking a constant segment has no effect, so samples that differ only in such segments are scored once.
        """
        means = np.bincount(segments.ravel(), image.ravel()) / np.bincount(
            segments.ravel()
        )
        baseline = means.astype(image.dtype)[segments]
        is_constant = np.bincount(segments.ravel(), (baseline != image).ravel()) == 0
        packed = np.packbits(samples | is_constant, axis=1)
        dedup_keys = packed.view(f"V{packed.shape[1]}").ravel()
        _, unique_indices, inverse_indices = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )

        is_visible = samples[unique_indices].T.astype(image.dtype, order="C")[segments]
        perturbed = baseline[:, :, None] + is_visible * (image - baseline)[:, :, None]
        logits = np.asarray(self.model(perturbed.transpose(2, 0, 1)), np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True))[inverse_indices]


def with_masks(explanations_df: DataFrame, n_regions: int = 5) -> DataFrame:
    """Add a 0/1 ``mask`` of the ``n_regions`` segments with the largest positive weights, and the ``masked_pixels``."""

    def build_sort_key(weight: Column, segment: Column) -> Column:
        return struct((-weight).alias("negated"), segment.alias("segment"))

    top_entries = F.slice(
        sort_array(transform("weights", build_sort_key)), 1, n_regions
    )
    top_segments = F.filter(top_entries, lambda entry: entry["negated"] < 0)["segment"]
    mask = transform(
        "segments", lambda segment: array_contains("_chosen", segment).cast("int")
    )
    masked_pixels = zip_with(
        "pixels",
        "mask",
        lambda pixel, bit: when(bit == 1, pixel).otherwise(0).cast("float"),
    )
    top_segments_df = explanations_df.withColumn(
        "_chosen", optimizer_barrier(top_segments)
    )
    return (
        top_segments_df.withColumn("mask", mask)
        .withColumn("masked_pixels", masked_pixels)
        .drop("_chosen")
    )


def compute_mean_masks(
    masks_df: DataFrame, group_cols: Sequence[str], side: int
) -> DataFrame:
    """Compute ``n_images``, the mean mask value (``score``) and ``is_peak`` per group and pixel (``y``, ``x``)."""
    pixel_index = col("pixel")
    means_df = (
        masks_df.select(*group_cols, posexplode("mask").alias("pixel", "shown"))
        .groupBy(
            *group_cols,
            floor_div(pixel_index, side).cast("int").alias("y"),
            (pixel_index % side).alias("x"),
        )
        .agg(count("*").alias("n_images"), avg("shown").alias("score"))
    )
    return means_df.withColumn(
        "is_peak", col("score") == F.max("score").over(Window.partitionBy(*group_cols))
    )
