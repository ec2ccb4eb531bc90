"""NumPy forward and backward passes for the network's layers, run by a single task on one batch of images.

Feature maps are laid out as (row, column, channel, image), which turns a convolution into matrix products over
contiguous memory.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.vision.trainable import BackwardFn, Tensors

KERNEL_SIZE = 5
BLOCKS = (1, 2, 3)
NORM_TENSORS = ("mean", "var", "scale", "shift")
_NORM_EPSILON = 1e-5


def logits(tensors: Tensors, images: np.ndarray) -> np.ndarray:
    """Compute (image, class) logits for (image, row, column) input, using the stored batch norm statistics."""

    def batch_norm(values: np.ndarray, layer: int) -> np.ndarray:
        mean, var, scale, shift = (
            tensors[f"norm{layer}_{name}"][:, None] for name in NORM_TENSORS
        )
        return (values - mean) * (scale / np.sqrt(var + _NORM_EPSILON)) + shift

    features = images.transpose(1, 2, 0)[:, :, None]
    for block in BLOCKS:
        # Max pooling commutes with the bias and ReLU, so it is applied first.
        pooled = _max_pool(_convolve(features, tensors[f"conv{block}_weight"]))
        features = batch_norm(
            np.maximum(pooled + tensors[f"conv{block}_bias"][:, None], 0), block
        )
    return _dense(tensors, 2, batch_norm(_dense(tensors, 1, _flatten(features)), 4)).T


def differentiate(
    tensors: Tensors, images: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Run a forward pass normalized with the batch's own statistics, and return the logits and a backward function.

    Instead of gradients, each batch norm's mean and var entries hold the sums of its inputs and squared inputs.
    """
    grads, norm_cache, conv_cache = {}, {}, {}

    def channel_mean(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, *values.shape[-2:]).mean(axis=(0, 2))[:, None]

    def batch_norm(values: np.ndarray, layer: int) -> np.ndarray:
        mean = channel_mean(values)
        var = channel_mean((values - mean) ** 2)
        grads[f"norm{layer}_mean"], grads[f"norm{layer}_var"] = len(images) * mean, len(
            images
        ) * (var + mean**2)
        std = np.sqrt(var + _NORM_EPSILON)
        norm_cache[layer] = (values - mean) / std, std
        return (
            norm_cache[layer][0] * tensors[f"norm{layer}_scale"][:, None]
            + tensors[f"norm{layer}_shift"][:, None]
        )

    def batch_norm_backward(grad: np.ndarray, layer: int) -> np.ndarray:
        normalized, std = norm_cache[layer]
        shift_grad = channel_mean(grad)
        scale_grad = channel_mean(grad * normalized)
        count = grad.size // len(std)
        grads[f"norm{layer}_shift"], grads[f"norm{layer}_scale"] = (
            count * shift_grad,
            count * scale_grad,
        )
        return (grad - shift_grad - normalized * scale_grad) * (
            tensors[f"norm{layer}_scale"][:, None] / std
        )

    def dense_backward(grad: np.ndarray, layer: int, inputs: np.ndarray) -> np.ndarray:
        grads[f"dense{layer}_weight"], grads[f"dense{layer}_bias"] = (
            grad @ inputs.T,
            grad.sum(axis=1),
        )
        return tensors[f"dense{layer}_weight"].T @ grad

    def conv_block_backward(grad: np.ndarray, block: int) -> np.ndarray | None:
        (inputs, convolved, relu_mask), weight = (
            conv_cache[block],
            tensors[f"conv{block}_weight"],
        )
        grad = _max_pool_backward(
            batch_norm_backward(grad, block) * relu_mask, convolved
        )
        w_grad = sum(
            np.tensordot(*row, axes=([0, 2], [0, 2]))
            for row in zip(grad, _extract_patches(inputs), strict=True)
        )
        grads[f"conv{block}_weight"] = w_grad.reshape(
            len(weight), KERNEL_SIZE, KERNEL_SIZE, -1
        ).transpose(0, 3, 2, 1)
        grads[f"conv{block}_bias"] = grad.sum(axis=(0, 1, 3))
        if block == BLOCKS[0]:
            return None
        padding = [(KERNEL_SIZE - 1,), (KERNEL_SIZE - 1,), (0,), (0,)]
        return _convolve(
            np.pad(grad, padding), weight.transpose(1, 0, 2, 3)[:, :, ::-1, ::-1]
        )

    features = images.transpose(1, 2, 0)[:, :, None]
    for block in BLOCKS:
        convolved = _convolve(features, tensors[f"conv{block}_weight"])
        activations = np.maximum(
            _max_pool(convolved) + tensors[f"conv{block}_bias"][:, None], 0
        )
        conv_cache[block] = features, convolved, activations > 0
        features = batch_norm(activations, block)
    hidden = batch_norm(_dense(tensors, 1, _flatten(features)), 4)

    def backward(logit_grads: np.ndarray) -> Tensors:
        grad = dense_backward(
            batch_norm_backward(dense_backward(logit_grads.T, 2, hidden), 4),
            1,
            _flatten(features),
        )
        grad = grad.reshape(-1, *features.shape[:2], len(images)).transpose(1, 2, 0, 3)
        for block in reversed(BLOCKS):
            grad = conv_block_backward(grad, block)
        return grads

    return _dense(tensors, 2, hidden).T, backward


def _extract_patches(features: np.ndarray) -> np.ndarray:
    """Return an im2col matrix per output position, indexed by (kernel column, kernel row, channel) and by image."""
    row_windows = np.ascontiguousarray(
        sliding_window_view(features, KERNEL_SIZE, axis=0).transpose(0, 1, 4, 2, 3)
    )
    windows = sliding_window_view(row_windows, KERNEL_SIZE, axis=1).transpose(
        0, 1, 5, 2, 3, 4
    )
    return windows.reshape(*windows.shape[:2], -1, features.shape[-1])


def _convolve(features: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return weight.transpose(0, 3, 2, 1).reshape(len(weight), -1) @ _extract_patches(
        np.ascontiguousarray(features)
    )


def _get_pool_views(features: np.ndarray) -> list[np.ndarray]:
    """Return a strided view for each position in the 2 x 2 pooling window. An odd last row or column is dropped."""
    height = features.shape[0] // 2 * 2
    width = features.shape[1] // 2 * 2
    return [
        features[row:height:2, column:width:2] for row in (0, 1) for column in (0, 1)
    ]


def _max_pool(features: np.ndarray) -> np.ndarray:
    first, second, *others = _get_pool_views(features)
    pooled = np.maximum(first, second)
    for view in others:
        np.maximum(pooled, view, out=pooled)
    return pooled


def _max_pool_backward(grad: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Route each pooling window's gradient to its maximum, choosing the first on ties."""
    pooled = _max_pool(features)
    input_grad = np.zeros_like(features)
    for view, grad_view in zip(
        _get_pool_views(features), _get_pool_views(input_grad), strict=True
    ):
        grad_view[...] = grad * (view == pooled)
        grad = grad - grad_view
    return input_grad


def _flatten(features: np.ndarray) -> np.ndarray:
    return features.transpose(2, 0, 1, 3).reshape(-1, features.shape[-1])


def _dense(tensors: Tensors, layer: int, inputs: np.ndarray) -> np.ndarray:
    return (
        tensors[f"dense{layer}_weight"] @ inputs
        + tensors[f"dense{layer}_bias"][:, None]
    )
