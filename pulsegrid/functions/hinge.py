"""Hinge loss and its derivatives over a batch of beats, for multiple hyperplanes at once.

A beat's margin violation is `1 - margin`, and its hinge loss is `max(0, violation)`. That loss has
no curvature for the optimizer to use, so derivatives are taken from the softplus approximation
`smoothing * log(1 + exp(violation / smoothing))`, which tends to the hinge as smoothing goes to 0.
"""

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Beats more than this many smoothing widths from the margin barely contribute to the Hessian.
# Skipping them changes the step size slightly, but not the loss or its gradient.
_CURVATURE_CUTOFF = 10
# Beyond this scaled distance the odds are lost to rounding, and underflow slows down the CPU.
_MAX_SCALED_MARGIN = 60
# Beats near the margin are weighted in slices of this size so they fit in the CPU cache.
_BYTES_PER_SLICE = 2**19


class HingeSums(NamedTuple):
    """Sums over beats for one hyperplane, or for several along a leading axis.

    Attributes:
        hinge: The unsmoothed hinge loss.
        gap: The duality gap, which bounds how far the smoothed minimum is from the hinge minimum.
        smooth: The smoothed loss, at the given smoothing and at half that value.
        gradients: The gradients of both smoothed losses.
        curvature: The upper triangle of the first smoothed loss's Hessian, in single precision.
    """

    hinge: np.ndarray
    gap: np.ndarray
    smooth: np.ndarray
    gradients: np.ndarray
    curvature: np.ndarray


def compute_hinge_sums(
    inputs: np.ndarray, targets: np.ndarray, planes: np.ndarray, smoothing: np.ndarray
) -> HingeSums:
    """Sum the loss and its derivatives over the rows of `inputs`, for each row of `planes`.

    `targets` has one row per hyperplane with each beat's binary label: 1, -1, or 0 to exclude it.
    """
    *sums, sqrt_weights = _compute_sums_and_hessian_weights(
        inputs, targets, planes, smoothing
    )
    return HingeSums(
        *sums,
        _flatten_upper_triangle(
            np.array(_compute_hessians(inputs.astype(np.float32), sqrt_weights))
        )
    )


def compute_block_hinge_sums(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    planes: np.ndarray,
    smoothing: np.ndarray,
    scale: np.ndarray,
    shift: np.ndarray,
) -> HingeSums:
    """Blockwise `compute_hinge_sums`, with samples z scaled per hyperplane as `z * scale + shift`.

    A block is a (targets, inputs) pair with one column per beat. An input column holds the samples
    without trailing zero padding, followed by a constant 1. Hyperplanes are transformed to the
    blocks' scale and the sums transformed back, which avoids rescaling the beats for each
    hyperplane and multiplying the padding.
    """
    # Put the bias first so that each block's entries line up with a prefix of the coefficients.
    (n_planes, n_coefs), weights = planes.shape, planes[:, :-1]
    scaled_planes = np.column_stack(
        [planes[:, -1] + np.vecdot(weights, shift), weights * scale]
    )
    losses = [np.zeros(shape) for shape in (n_planes, n_planes, (n_planes, 2))]
    gradients = np.zeros((n_planes, 2, n_coefs))
    hessians = np.zeros((n_planes, n_coefs, n_coefs), np.float32)
    for targets, columns in blocks:
        inputs = np.roll(columns, 1, axis=0).T.copy()
        n = len(columns)
        *sums, block_gradients, sqrt_weights = _compute_sums_and_hessian_weights(
            inputs.astype(float), targets, scaled_planes[:, :n], smoothing
        )
        losses = list(map(np.add, losses, sums))
        gradients[:, :, :n] += block_gradients
        for hessian, block_hessian in zip(
            hessians, _compute_hessians(inputs, sqrt_weights)
        ):
            hessian[:n, :n] += block_hessian

    def rescale_sums(sums: np.ndarray, plane_idx: int) -> np.ndarray:
        plane_scale = scale[plane_idx].astype(sums.dtype)
        plane_shift = shift[plane_idx].astype(sums.dtype)
        return np.hstack(
            [sums[:, 1:] * plane_scale + sums[:, :1] * plane_shift, sums[:, :1]]
        )

    for plane_idx in range(n_planes):
        gradients[plane_idx] = rescale_sums(gradients[plane_idx], plane_idx)
        hessians[plane_idx] = rescale_sums(
            rescale_sums(hessians[plane_idx], plane_idx).T, plane_idx
        ).T
    return HingeSums(*losses, gradients, _flatten_upper_triangle(hessians))


def _compute_sums_and_hessian_weights(
    inputs: np.ndarray, targets: np.ndarray, planes: np.ndarray, smoothing: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the loss and gradient sums, plus the square root of each beat's Hessian weight."""
    violation = np.where(targets == 0, -np.inf, 1 - targets * (planes @ inputs.T))
    widths = np.stack([smoothing, smoothing / 2], axis=1)[:, :, None]
    distance = np.minimum(np.abs(violation)[:, None] / widths, _MAX_SCALED_MARGIN)
    odds = np.exp(-distance)
    tail_prob = odds / (1 + odds)

    hinge_loss = np.maximum(violation, 0).sum(axis=1)
    duality_gap = (tail_prob[:, 0] * np.where(targets == 0, 0, np.abs(violation))).sum(
        axis=1
    )
    smoothed_loss = hinge_loss[:, None] + (widths * np.log1p(odds)).sum(axis=2)
    score_gradients = -targets[:, None] * np.where(
        violation[:, None] > 0, 1 - tail_prob, tail_prob
    )
    gradients = np.tensordot(score_gradients, inputs, axes=1)

    sqrt_weights = np.sqrt(
        tail_prob[:, 0] * (1 - tail_prob[:, 0]) / widths[:, 0]
    ).astype(np.float32)
    sqrt_weights[distance[:, 0] >= _CURVATURE_CUTOFF] = 0
    return hinge_loss, duality_gap, smoothed_loss, gradients, sqrt_weights


def _compute_hessians(inputs: np.ndarray, sqrt_weights: np.ndarray) -> list[np.ndarray]:
    """Compute each hyperplane's Hessian, reusing it for identical ones (as at initialization)."""
    unique_weights = {weights.tobytes(): weights for weights in sqrt_weights}
    hessians = {
        key: _curvature(inputs, weights) for key, weights in unique_weights.items()
    }
    return [hessians[weights.tobytes()] for weights in sqrt_weights]


def _curvature(inputs: np.ndarray, sqrt_weights: np.ndarray) -> np.ndarray:
    """Compute the Hessian as the Gram matrix of the input rows scaled by `sqrt_weights`."""
    active_rows = np.flatnonzero(sqrt_weights)
    n_coefs = inputs.shape[1]
    rows_per_slice = max(n_coefs, _BYTES_PER_SLICE // (4 * n_coefs))

    def compute_slice_gram(start: int) -> np.ndarray:
        rows = active_rows[start : start + rows_per_slice]
        weighted = inputs.take(rows, axis=0)
        weighted *= sqrt_weights[rows, None]
        return weighted.T @ weighted

    return sum(
        map(
            compute_slice_gram, range(rows_per_slice, len(active_rows), rows_per_slice)
        ),
        compute_slice_gram(0),
    )


def _flatten_upper_triangle(matrices: np.ndarray) -> np.ndarray:
    """Flatten the upper triangle of each matrix in row-major order."""
    indices = np.flatnonzero(~np.tri(matrices.shape[1], k=-1, dtype=bool))
    return matrices.reshape(len(matrices), -1).take(indices, axis=1)
