"""A linear pixel classifier with squared hinge loss, used as the baseline for the neural network.

Also serves as an example of how to implement a custom model and loss function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallymill.vision.trainable import BackwardFn, Tensors, TrainableModel


@dataclass(frozen=True)
class LinearPixelModel(TrainableModel):
    """A linear classifier where each logit is the dot product of the pixels and ``weight``, plus ``bias``."""

    side: int
    tensors: Tensors

    @classmethod
    def zeros(cls, side: int, n_classes: int) -> LinearPixelModel:
        """Create an untrained model with all weights and biases set to zero."""
        return cls(
            side,
            {"weight": np.zeros((n_classes, side, side)), "bias": np.zeros(n_classes)},
        )

    def differentiate(self, images: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        def backward(grad_logits: np.ndarray) -> Tensors:
            return {
                "weight": np.tensordot(grad_logits.T, images, 1),
                "bias": grad_logits.sum(axis=0),
            }

        return (
            np.tensordot(images, self.tensors["weight"], ([1, 2], [1, 2]))
            + self.tensors["bias"],
            backward,
        )


def squared_hinge(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample multiclass squared hinge loss (margin 1) and its gradient with respect to the logits."""
    is_label = labels[:, None] == np.arange(logits.shape[1])
    violations = np.maximum(1 + logits - logits[is_label][:, None], 0) * ~is_label
    return (violations**2).sum(axis=1), 2 * (
        violations - is_label * violations.sum(axis=1, keepdims=True)
    )
