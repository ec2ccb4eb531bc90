"""Base interface for training, saving and loading image models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from tallymill.runtime.arrays import to_records
from tallymill.runtime.sizes import ResultTooLargeError, create_small_df

Tensors = Mapping[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], Tensors]
"""Maps the (image, class) loss gradient with respect to the logits to per-tensor gradients, summed over images."""

# Cap the model size, because every task gets a copy of the weights.
MAX_WEIGHTS = 100_000_000

_WEIGHTS_SCHEMA = (
    "tensor_name string, shape array<int>, weights array<double>, start int"
)
_WEIGHTS_PER_ROW = 1_000_000


class TrainableModel(ABC):
    """Base class for dataclass models with parameters in named ``tensors`` and a fixed input size ``side``.

    Subclasses implement :meth:`differentiate`. Models are sent to the executors and trained in dtype ``precision``.
    """

    side: int
    tensors: Tensors
    precision: ClassVar[type[np.floating]] = np.float64

    @abstractmethod
    def differentiate(self, images: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        """Return the (image, class) logits and the backward function for an (image, row, column) training batch."""

    def __call__(self, images: np.ndarray) -> np.ndarray:
        return self.differentiate(images)[0]

    def calibrated(self, means: Tensors) -> Self:
        """Return the model to use for inference, given the per-image means of its backward pass outputs."""
        return self

    def with_tensors(self, tensors: Tensors) -> Self:
        """Return a copy of the model with the given parameters."""
        return replace(self, tensors=tensors)

    def pack(self, tensors: Tensors) -> np.ndarray:
        """Flatten tensors shaped like this model's parameters into a single vector."""
        return np.concatenate(
            [
                np.reshape(tensors[name], param.size)
                for name, param in self.tensors.items()
            ]
        )

    def unpack(self, packed: np.ndarray) -> Tensors:
        """Split a vector produced by :meth:`pack` back into named tensors."""
        chunks = np.split(
            packed, np.cumsum([param.size for param in self.tensors.values()])[:-1]
        )
        return {
            name: chunk.reshape(self.tensors[name].shape)
            for name, chunk in zip(self.tensors, chunks, strict=True)
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise each tensor's ``shape`` and row-major ``weights``, chunked into rows of bounded size."""
        rows = [
            (
                name,
                tensor.shape,
                tensor.ravel()[start : start + _WEIGHTS_PER_ROW].astype(np.float64),
                start,
            )
            for name, tensor in self.tensors.items()
            for start in range(0, tensor.size, _WEIGHTS_PER_ROW)
        ]
        return create_small_df(spark, rows, _WEIGHTS_SCHEMA)

    def restored(self, weights_df: DataFrame) -> Self:
        """Return a copy with the parameters saved by :meth:`to_table`. Raise on missing tensors or shape mismatches."""
        tensors = read_tensors(weights_df, self.tensors)
        if mismatched := [
            name
            for name, param in self.tensors.items()
            if tensors[name].shape != param.shape
        ]:
            raise ValueError(f"misshapen tensors: {mismatched}")
        return self.with_tensors(tensors)


def read_tensors(weights_df: DataFrame, names: Collection[str]) -> Tensors:
    """Read the named tensors from a weights table. The ``start`` column is optional if each tensor has one row."""
    selected_df = weights_df.filter(col("tensor_name").isin(*names))
    chunks = defaultdict(list)
    require_broadcastable(selected_df.agg(F.sum(array_size("weights"))).first()[0] or 0)
    for row in sorted(
        to_records(selected_df.toArrow()), key=lambda row: getattr(row, "start", 0)
    ):
        chunks[row.tensor_name].append(row)
    if missing := sorted(set(names) - set(chunks)):
        raise ValueError(f"missing tensors: {missing}")
    return {
        name: np.hstack([row.weights for row in chunks[name]]).reshape(
            chunks[name][0].shape
        )
        for name in names
    }


def require_broadcastable(n_weights: int) -> None:
    """Raise if a model is too large to broadcast."""
    if n_weights > MAX_WEIGHTS:
        raise ResultTooLargeError(f"more than {MAX_WEIGHTS:,} weights")
