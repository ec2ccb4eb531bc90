"""Image segmentation into compact, connected superpixels with SLIC (Achanta et al. 2012)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrow_udf

from tallymill.runtime.arrays import limit_arrow_batch_size, matrix_to_lists
from tallymill.vision.tensors import to_images

Segmenter = Callable[[np.ndarray], np.ndarray]
"""Maps each pixel of a (row, column) image to a segment label. Labels are consecutive and start at 0."""

_NEIGHBOUR_SLICES = (
    (np.s_[1:], np.s_[:-1]),
    (np.s_[:-1], np.s_[1:]),
    (np.s_[:, 1:], np.s_[:, :-1]),
    (np.s_[:, :-1], np.s_[:, 1:]),
)


@dataclass(frozen=True)
class Slic:
    """K-means clustering on pixel position and smoothed lightness, initialized from a regular grid.

    Attributes:
        compactness: lightness difference, on a scale of 0 to 100, equivalent to a distance of one grid step.
        sigma: standard deviation of the Gaussian smoothing, in pixels.
    """

    n_segments: int = 20
    compactness: float = 220.0
    sigma: float = 1.0
    max_iterations: int = 10

    def __call__(self, image: np.ndarray) -> np.ndarray:
        (height, width), (rows, columns) = image.shape, np.indices(image.shape)
        spacing = math.sqrt(image.size / self.n_segments)
        grid_rows = max(1, round(height / spacing))
        grid_cols = max(1, round(self.n_segments / grid_rows))
        grid = [
            ((np.arange(n) + 0.5) * size / n).astype(int)
            for n, size in ((grid_rows, height), (grid_cols, width))
        ]

        lightness = (
            self._blur(height) @ (50 * np.clip(image, -1, 1) + 50) @ self._blur(width).T
        )
        coordinates = (
            rows / spacing,
            columns / spacing,
            lightness / self.compactness,
            np.ones(image.shape),
        )
        points = np.stack(coordinates).reshape(4, -1)
        cluster_sums, labels = (
            points[:, np.add.outer(grid[0] * width, grid[1]).ravel()],
            None,
        )
        for _ in range(self.max_iterations):
            centroids = (
                cluster_sums[:3, cluster_sums[3] > 0]
                / cluster_sums[3, cluster_sums[3] > 0]
            )
            similarity = points.T @ np.vstack(
                [2 * centroids, -(centroids**2).sum(axis=0)]
            )
            labels, previous_labels = similarity.argmax(axis=1), labels
            if np.array_equal(labels, previous_labels):
                break
            cluster_sums = np.array(
                [np.bincount(labels, coordinate) for coordinate in points]
            )
        distance_order = np.argsort(
            ((points[:3] - centroids[:, labels]) ** 2).sum(axis=0), kind="stable"
        )
        seed_pixels = distance_order[
            np.unique(labels[distance_order], return_index=True)[1]
        ]
        return _enforce_connectivity(labels.reshape(image.shape), seed_pixels)

    def _blur(self, size: int) -> np.ndarray:
        distances = np.subtract.outer(np.arange(size), np.arange(size)) / self.sigma
        weights = np.exp(-np.minimum(distances**2, 100) / 2)
        return weights / weights.sum(axis=1, keepdims=True)


def with_segments(
    images_df: DataFrame, side: int, segmenter: Segmenter | None = None
) -> DataFrame:
    """Add per-pixel segment labels (``segments``) and the segment count (``n_segments``). Expects validated images."""
    segmenter = segmenter or Slic()
    limit_arrow_batch_size(images_df.sparkSession)

    @arrow_udf("array<int>")
    def segment(pixels: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.array([segmenter(image) for image in to_images(pixels, side)], np.int32)
        )

    return images_df.withColumn("segments", segment("pixels")).withColumn(
        "n_segments", array_max("segments") + 1
    )


def _enforce_connectivity(labels: np.ndarray, seed_pixels: np.ndarray) -> np.ndarray:
    """Flood-fill each segment from its seed pixel (4-connectivity) and merge disconnected pixels into a neighbour."""
    visited = np.zeros(labels.shape, bool)
    visited.flat[seed_pixels] = True
    edges = [
        (target, source, labels[target] == labels[source])
        for target, source in _NEIGHBOUR_SLICES
    ]
    n_visited = 0
    while n_visited < (n_visited := np.count_nonzero(visited)):
        for target, source, same_segment in edges:
            visited[target] |= visited[source] & same_segment
    while not visited.all():
        for target, source in _NEIGHBOUR_SLICES:
            frontier = visited[source] & ~visited[target]
            labels[target][frontier], visited[target][frontier] = (
                labels[source][frontier],
                True,
            )
    return np.searchsorted(labels.flat[seed_pixels], labels)
