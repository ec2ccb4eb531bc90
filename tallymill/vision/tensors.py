"""Convert decoded images to square grayscale tensors for use as network input."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_max, array_size, col, lit, when

from tallymill.operators.cleaning import ValidationResult, split_valid_rows
from tallymill.runtime.arrays import lists_to_matrix
from tallymill.sources.images import ImageExtractor, to_rgb

# RGB-to-grayscale luma coefficients (ITU-R BT.601).
_LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114])
_MAX_CACHED_SIZES = 64


def create_tensor_extractor(side: int = 128) -> ImageExtractor:
    """Create an extractor of grayscale ``pixels``, resized to ``side`` by ``side`` and normalised to [-1, 1]."""
    resamplers: dict[int, np.ndarray] = {}

    def to_tensor(samples: np.ndarray) -> tuple:
        gray = to_rgb(samples) @ _LUMA_WEIGHTS
        if len(resamplers) > _MAX_CACHED_SIZES:
            resamplers.clear()
        resamplers.update(
            {
                size: _compute_resize_weights(size, side)
                for size in gray.shape
                if size not in resamplers
            }
        )
        resized = resamplers[gray.shape[0]] @ gray @ resamplers[gray.shape[1]].T
        return (
            side,
            side,
            np.clip(resized.astype(np.float32) / 127.5 - 1, -1, 1).ravel(),
        )

    return ImageExtractor("height int, width int, pixels array<float>", to_tensor)


def validate_tensors(images: DataFrame, side: int) -> ValidationResult:
    """Validate that each image is ``side`` by ``side`` and has no missing or non-finite pixels."""
    has_shape = (
        (col("height") == side)
        & (col("width") == side)
        & (array_size("pixels") == side * side)
    )
    # NaN sorts above infinity, and array_contains returns null instead of false if the array contains nulls.
    all_finite = (array_max("pixels") < math.inf) & ~array_contains(
        "pixels", lit(-math.inf).cast("float")
    )
    reason = when(~has_shape.eqNullSafe(True), "wrong shape").when(
        ~all_finite.eqNullSafe(True), "missing pixels"
    )
    return split_valid_rows(images, reason)


def to_images(pixels: pa.Array, side: int) -> np.ndarray:
    """Convert a validated ``pixels`` column to an (image, row, column) array."""
    return lists_to_matrix(pixels, side * side).reshape(-1, side, side)


def _compute_resize_weights(source_size: int, target_size: int) -> np.ndarray:
    """Compute (target, source) bilinear resize weights. The kernel widens when downsampling to avoid aliasing."""
    scale = source_size / target_size
    distances = np.abs(
        (np.arange(target_size)[:, None] + 0.5) * scale - (np.arange(source_size) + 0.5)
    )
    weights = np.maximum(1 - distances / max(scale, 1), 0)
    return weights / weights.sum(axis=1, keepdims=True)
