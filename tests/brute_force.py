"""Brute-force reference implementations of the numerical methods, used to compute expected test results."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def lowess(x, y, span=2 / 3, refits=3):
    """Return each distinct x with its row count and LOWESS fitted value."""
    points, point_indices, counts = np.unique(
        x, return_inverse=True, return_counts=True
    )
    robustness = np.ones(len(x))

    def fit_at(point):
        distance = np.abs(x - point)
        radius = np.sort(distance)[max(int(span * len(x) + 1e-9), 1) - 1]
        weight = robustness * (
            np.clip(1 - (distance / radius) ** 3, 0, 1) ** 3
            if radius
            else distance == 0
        )
        if not weight.any():
            return y[x == point].mean()
        if np.ptp(x[weight > 0]) == 0:
            return np.average(y, weights=weight)
        return np.polyfit(x - point, y, 1, w=np.sqrt(weight))[1]

    for _ in range(refits + 1):
        fitted = np.array([fit_at(point) for point in points])
        residuals = np.abs(y - fitted[point_indices])
        if not len(x) or np.median(residuals) < 1e-11:
            break
        robustness = (
            np.clip(1 - (residuals / (6 * np.median(residuals))) ** 2, 0, 1) ** 2
        )
    return list(zip(points, counts, fitted, strict=True))


def fit_lognormal_location(values):
    """Estimate the maximum-likelihood location parameter with a coarse-to-fine grid search."""
    locations = values.min() - np.ptp(values) * np.geomspace(0.001, 10, 400)
    for _ in range(3):
        logs = np.log(values - locations[:, None])
        best = np.argmin(logs.mean(axis=1) + np.log(logs.std(axis=1)))
        locations = np.linspace(*locations.take([best - 1, best + 1], mode="clip"), 100)
    return locations.mean()


def design(cars, terms):
    """Build a design matrix with an intercept and one column per term."""
    columns = (
        cars[term.split(":")].astype(float).prod(axis=1, skipna=False) for term in terms
    )
    return np.column_stack([np.ones(len(cars)), *columns])


def least_squares(matrix, target):
    """Return the least-squares coefficients, or None if the matrix lacks full column rank."""
    scale = np.linalg.norm(matrix, axis=0)
    if (
        not scale.all()
        or np.linalg.matrix_rank(matrix / scale, tol=1e-10) < matrix.shape[1]
    ):
        return None
    return np.linalg.lstsq(matrix / scale, target)[0] / scale


def compute_regression_metrics(matrix, target, coefficients):
    """Return the RMSE, residual standard error, R squared and adjusted R squared."""
    n, p = matrix.shape
    sse = ((target - matrix @ coefficients) ** 2).sum()
    sst = ((target - target.mean()) ** 2).sum()
    return (
        np.sqrt(sse / n),
        np.sqrt(sse / (n - p)),
        1 - sse / sst,
        1 - sse / sst * (n - 1) / (n - p),
    )


def predict_class_probabilities(tensors, images):
    """Compute class probabilities for (image, row, column) pixels with a layer-by-layer forward pass."""

    def batch_norm(values, layer):
        mean, var, scale, shift = (
            tensors[f"norm{layer}_{name}"] for name in ("mean", "var", "scale", "shift")
        )
        return (values - mean) / np.sqrt(var + 1e-5) * scale + shift

    feature_maps = images[..., None].astype(float)
    for block in (1, 2, 3):
        windows = sliding_window_view(feature_maps, (5, 5), axis=(1, 2))
        feature_maps = np.tensordot(
            windows, tensors[f"conv{block}_weight"], ([3, 4, 5], [1, 2, 3])
        )
        feature_maps = np.maximum(feature_maps + tensors[f"conv{block}_bias"], 0)
        feature_maps = batch_norm(
            sliding_window_view(feature_maps, (2, 2), axis=(1, 2))[:, ::2, ::2].max(
                axis=(4, 5)
            ),
            block,
        )
    flat = feature_maps.transpose(0, 3, 1, 2).reshape(
        len(images), tensors["dense1_weight"].shape[1]
    )
    hidden = batch_norm(flat @ tensors["dense1_weight"].T + tensors["dense1_bias"], 4)
    logits = hidden @ tensors["dense2_weight"].T + tensors["dense2_bias"]
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def predict_boosted_probabilities(features, labels, settings):
    """Fit gradient-boosted trees with an exhaustive split search and return the training set probabilities."""
    margins = np.zeros(len(labels))

    def grow_tree(mask, depth):
        def soft_threshold(node_mask):
            total = gradients[node_mask].sum()
            return np.sign(total) * max(abs(total) - settings.l1_penalty, 0)

        def score_nodes(*nodes):
            return sum(
                soft_threshold(node) ** 2 / (hessians[node].sum() + settings.l2_penalty)
                for node in nodes
            )

        splits = [
            (mask & (column <= value), mask & (column > value))
            for column in features.T
            for value in set(column)
        ]
        allowed = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= settings.min_curvature
        ]
        best_split = max(allowed, key=lambda split: score_nodes(*split), default=[mask])
        if (
            depth < settings.max_depth
            and score_nodes(*best_split) > score_nodes(mask) + 1e-6
        ):
            return sum(grow_tree(child, depth + 1) for child in best_split)
        return (
            mask
            * -settings.learning_rate
            * soft_threshold(mask)
            / (hessians[mask].sum() + settings.l2_penalty)
        )

    for _ in range(settings.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        margins += grow_tree(np.ones(len(labels), bool), 0)
    return 1 / (1 + np.exp(-margins))


def compute_svm_decision_values(gram, labels, c, test_kernel=None):
    """Fit an exact SVM with sequential minimal optimisation (SMO) and return its decision values.

    Score the training rows by default, or the rows whose kernel values against them are given in ``test_kernel``.
    """
    signs = 2.0 * labels - 1
    weights = np.zeros(len(labels))
    lower = np.minimum(0, c * signs)
    upper = np.maximum(0, c * signs)
    while True:
        gradients = signs - gram @ weights
        up = np.where(weights < upper - 1e-12, gradients, -np.inf).argmax()
        down = np.where(weights > lower + 1e-12, gradients, np.inf).argmin()
        if gradients[up] - gradients[down] < 1e-5:
            return (gram if test_kernel is None else test_kernel) @ weights + gradients[
                up
            ]
        step = (gradients[up] - gradients[down]) / max(
            gram[up, up] + gram[down, down] - 2 * gram[up, down], 1e-12
        )
        weights[[up, down]] += np.array([1, -1]) * min(
            step, upper[up] - weights[up], weights[down] - lower[down]
        )
