"""Classification loss functions and their gradients with respect to the logits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallymill.functions.columns import ColumnOrName
from tallymill.runtime.arrays import lists_to_matrix

LossFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Takes (image, class) logits and labels, and returns each image's loss and its gradient with respect to the logits."""


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of each label and its gradient."""
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot = labels[:, None] == np.arange(logits.shape[1])
    return -log_probabilities[one_hot], np.exp(log_probabilities) - one_hot


def build_loss_column(
    loss_fn: LossFn, logits: ColumnOrName = "logits", label: ColumnOrName = "label"
) -> Column:
    """Build a column that applies ``loss_fn`` to each image's logits and label."""

    @arrow_udf("double")
    def apply_loss(batch_logits: pa.Array, labels: pa.Array) -> pa.Array:
        losses, _ = loss_fn(
            lists_to_matrix(batch_logits, len(batch_logits[0])), labels.to_numpy()
        )
        return pa.array(losses, pa.float64())

    return apply_loss(logits, label)
