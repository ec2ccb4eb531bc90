"""A binary linear-chain conditional random field (CRF), vectorised over a batch of texts.

The score of a tag sequence is the sum of the ``emissions`` of its tagged words, plus ``coupling`` for each adjacent
pair of tagged words. With two tags, this is equivalent to a full transition matrix, up to a constant in the emissions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 60.0
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-3


class Posterior(NamedTuple):
    """Marginal probabilities that each word is tagged and that it and its predecessor both are, plus total log Z."""

    tagged: np.ndarray
    paired: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals for the texts whose words begin at ``offsets``.

    Messages are the odds of being tagged. Texts are concatenated with no coupling between them to stay independent.
    """
    odds = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    edge_potentials = np.full(
        len(odds) + 1, np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    )
    edge_potentials[offsets] = 1.0
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * edge_potentials[:-1], odds, ones)
    backward = _solve_recurrence((odds * edge_potentials[1:])[::-1], odds[::-1], ones)[
        ::-1
    ]

    prev_forward = np.append(0.0, forward)
    prev_forward[offsets] = 0.0
    joint = prev_forward[:-1] * edge_potentials[:-1] * backward
    total = 1 + prev_forward[:-1] + backward + joint
    return Posterior(
        (backward + joint) / total, joint / total, float(np.log1p(forward).sum())
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_evals: int,
) -> np.ndarray:
    """Minimise a convex ``objective`` with L-BFGS. It must return (value, gradient) and have curvature of about 1."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient
    for _ in range(max_evals - 1):
        if -(gradient @ step) <= _TOLERANCE * max(value, 1.0):
            break
        new_value, new_gradient = objective(point + step)
        if new_value >= value:
            step = step / 3
            continue
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, list(history))
    return point


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) with initial value x = 0.

    Two steps compose into one of the same form, so a parallel scan takes O(n) work in O(log n) array operations.
    """
    if len(a) < 2:
        return b
    a1 = a[:-1:2]
    b1 = b[:-1:2]
    c1 = c[:-1:2]
    a2 = a[1::2]
    b2 = b[1::2]
    c2 = c[1::2]
    scale = 1 / (c2 * b1 + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
