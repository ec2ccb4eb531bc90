"""The convolutional network's architecture and weights, which can be stored as a table."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallymill.vision import layers
from tallymill.vision.layers import BLOCKS, KERNEL_SIZE, NORM_TENSORS
from tallymill.vision.trainable import (
    BackwardFn,
    Tensors,
    TrainableModel,
    read_tensors,
    require_broadcastable,
)

_ACTIVATIONS_PER_BATCH = 500_000
_MIN_BATCH_SIZE = 16


@dataclass(frozen=True)
class Architecture:
    """Three blocks of 5 x 5 convolution, ReLU, 2 x 2 max pooling and batch norm; then dense, batch norm and dense.

    Attributes:
        side: height and width of the input images.
        widths: output channels of the three blocks, followed by the output size of the first dense layer.
    """

    side: int = 128
    widths: tuple[int, int, int, int] = (64, 128, 256, 1024)
    n_classes: int = 5

    def __post_init__(self) -> None:
        if self._last_side < 1:
            raise ValueError(
                f"images of side {self.side} are too small for three blocks"
            )
        require_broadcastable(sum(map(math.prod, self.shapes.values())))

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each tensor, as (out,), (out, in) or (out, in, row, column)."""
        *channels, n_hidden = 1, *self.widths
        weight_shapes = {
            f"conv{k}": (channels[k], channels[k - 1], KERNEL_SIZE, KERNEL_SIZE)
            for k in BLOCKS
        }
        weight_shapes |= {
            "dense1": (n_hidden, channels[-1] * self._last_side**2),
            "dense2": (self.n_classes, n_hidden),
        }
        shapes = {}
        for name, shape in weight_shapes.items():
            shapes |= {f"{name}_weight": shape, f"{name}_bias": shape[:1]}
        for layer, width in enumerate(self.widths, 1):
            shapes |= {f"norm{layer}_{name}": (width,) for name in NORM_TENSORS}
        return shapes

    @property
    def _last_side(self) -> int:
        side = self.side
        for _ in BLOCKS:
            side = (side - KERNEL_SIZE + 1) // 2
        return side


@dataclass(frozen=True)
class Network(TrainableModel):
    """An architecture with its weights. Calling it on (image, row, column) pixels returns logits of the same dtype."""

    architecture: Architecture
    tensors: Tensors

    precision = np.float32

    def __post_init__(self) -> None:
        for name, shape in self.architecture.shapes.items():
            if (
                self.tensors[name].shape != shape
                or not np.isfinite(self.tensors[name]).all()
            ):
                raise ValueError(
                    f"{name} must hold finite weights in the shape {shape}"
                )

    @property
    def side(self) -> int:
        """The height and width of the input images."""
        return self.architecture.side

    def __call__(self, images: np.ndarray) -> np.ndarray:
        tensors = {
            name: tensor.astype(images.dtype, copy=False)
            for name, tensor in self.tensors.items()
        }
        size = max(
            _MIN_BATCH_SIZE,
            _ACTIVATIONS_PER_BATCH // (self.side**2 * self.architecture.widths[0]),
        )
        return np.concatenate(
            [
                layers.logits(tensors, images[i : i + size])
                for i in range(0, len(images), size)
            ]
        )

    def differentiate(self, images: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        return layers.differentiate(self.tensors, images)

    def calibrated(self, moments: Tensors) -> Network:
        """Return a copy with each batch norm's mean and variance computed from the ``moments`` of its inputs."""
        statistics = {}
        for name in (
            name.removesuffix("_mean") for name in moments if name.endswith("_mean")
        ):
            mean = moments[f"{name}_mean"]
            mean_square = moments[f"{name}_var"]
            statistics |= {
                f"{name}_mean": mean,
                f"{name}_var": np.maximum(mean_square - mean**2, 0),
            }
        return self.with_tensors({**self.tensors, **statistics})

    @classmethod
    def fresh(cls, architecture: Architecture, seed: int) -> Network:
        """Create an untrained network with randomly initialized weights."""
        rng = np.random.default_rng(seed)

        def init(name: str, shape: tuple[int, ...]) -> np.ndarray:
            if name.endswith("_weight"):
                return rng.uniform(-1, 1, shape) / math.sqrt(math.prod(shape[1:]))
            return np.full(shape, name.endswith(("_var", "_scale")))

        shapes = architecture.shapes
        return cls(
            architecture,
            {
                name: init(name, shape).astype(cls.precision)
                for name, shape in shapes.items()
            },
        )

    @classmethod
    def from_table(cls, weights_df: DataFrame, side: int) -> Network:
        """Load a network from :meth:`to_table` output, inferring layer widths from the tensor shapes.

        Raises an error if a tensor is missing or has the wrong shape.
        """
        tensors = read_tensors(weights_df, Architecture().shapes)
        *widths, n_classes = (
            len(tensor) for name, tensor in tensors.items() if name.endswith("_weight")
        )
        return cls(Architecture(side, tuple(widths), n_classes), tensors)
