"""One-vs-rest linear SVMs for all classes, folds and penalties of a search, fit in shared passes.

MLlib has only a binary SVM. One-vs-rest cross-validation fits it 50 times or more, each with its
own copy of the data and several hundred passes over it. Here one aggregation computes every
hyperplane's gradient and Hessian, and all of them converge in about 25 damped Newton steps. The
method follows Chapelle, "Training a Support Vector Machine in the Primal" (2007).
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from pulsegrid.families import SVM
from pulsegrid.functions.hinge import (
    HingeSums,
    compute_hinge_sums,
    compute_block_hinge_sums,
)
from pulsegrid.functions.inference import Classifier
from pulsegrid.operators.tiles import BeatArrays, sum_over_tiles
from pulsegrid.training.conditioning import (
    FeatureTransform,
    build_standardising_transform,
)
from pulsegrid.training.estimators import Solution
from pulsegrid.training.training_set import TrainingSet

# These bound a task's memory, regardless of the number of classes and the signal width.
_MAX_HYPERPLANES_PER_PASS = 128
_MAX_BYTES_PER_PASS = 8 * 2**20

# Damping shortens a step. It increases after a rejected step and decreases after an accepted one,
# down to a fraction of the curvature that covers the rounding error of single-precision sums.
_FIRST_DAMPING, _LEAST_DAMPING = 1e-2, 1e-6
_DAMPING_RISE, _DAMPING_FALL = 10, 3

# A rejected step is scaled by this factor and retried.
_BACKTRACK_FACTOR = 1 / 3

# Smoothing is halved once the predicted decrease is at most this multiple of the smoothing gap.
_GAIN_PER_GAP = 3

# Relative tolerance for treating two losses as equal.
_EPSILON = 1e-12


class Hyperplane(NamedTuple):
    """A one-vs-rest problem for the class `label`, trained on all beats that are not `held_out`.

    The objective is the mean hinge loss plus `reg_param` times half the squared L2 norm of the
    weights, with features standardised over the same training beats.
    """

    label: int
    reg_param: float = 0.0
    held_out: int | None = None


def fit_hyperplanes(
    data: TrainingSet,
    planes: Sequence[Hyperplane],
    iteration_limits: Collection[int],
    tolerance: float,
) -> Iterator[list[Solution]]:
    """Yield every hyperplane's solution per iteration limit, lowest first, until all converge."""
    transforms = {
        fold: build_standardising_transform(data.moments(fold))
        for fold in {p.held_out for p in planes}
    }
    optimisers = [
        _HyperplaneOptimiser(
            plane,
            data.class_counts(plane.held_out),
            transforms[plane.held_out],
            tolerance,
        )
        for plane in planes
    ]
    bytes_per_plane = _n_bytes(len(optimisers[0].trial))
    planes_per_pass = min(
        _MAX_HYPERPLANES_PER_PASS, math.ceil(_MAX_BYTES_PER_PASS / bytes_per_plane)
    )
    with _trial_evaluator(data) as evaluate:
        for max_iter in sorted(iteration_limits):
            while active := [
                opt
                for opt in optimisers
                if not opt.converged and opt.iterations < max_iter
            ]:
                for group in batched(active, planes_per_pass):
                    for optimiser, *sums in zip(group, *evaluate(group), strict=True):
                        optimiser.advance(
                            HingeSums(*(total / optimiser.n_beats for total in sums))
                        )
            solutions = [optimiser.solution(max_iter) for optimiser in optimisers]
            yield solutions
            if all(solution.converged for solution in solutions):
                return


class _HyperplaneOptimiser:
    """Damped Newton optimiser for one hyperplane. Each point holds the weights, then the bias.

    Attributes:
        trial: The point to evaluate in the next pass, with the smoothing parameter `softness`.
        best: The point with the lowest unsmoothed `objective` so far.
        iterations: The number of steps taken. The first pass only evaluates the initial point.
    """

    def __init__(
        self,
        plane: Hyperplane,
        class_counts: dict[int, int],
        transform: FeatureTransform,
        tolerance: float,
    ):
        self.plane = plane
        self.coordinates = transform
        self.n_beats = sum(class_counts.values())
        n_params = len(transform.mean) + 1
        self.trial = np.zeros(n_params)
        self.softness = 1.0
        self.best, self.objective = self.trial, np.inf
        self.iterations, self.converged = -1, False

        positive_fraction = class_counts[plane.label] / self.n_beats
        self._constant_loss = 2 * min(positive_fraction, 1 - positive_fraction)
        self._tolerance = tolerance
        self._ridge = np.append(np.full(n_params - 1, plane.reg_param), 0.0)
        self._damping = _FIRST_DAMPING
        # The last accepted point and its smoothed objective.
        self._origin = self.trial
        self._loss_to_beat = np.inf

    def advance(self, means: HingeSums) -> None:
        """Accept the trial unless it increased the smoothed objective, and choose the next one."""
        self.iterations += 1
        penalty = self._ridge @ self.trial**2 / 2
        if means.hinge + penalty < self.objective:
            self.best, self.objective = self.trial, means.hinge + penalty
        if means.smooth[0] + penalty <= self._loss_to_beat * (1 + _EPSILON):
            step = self._take_trial(means, penalty)
        else:
            self._damping *= _DAMPING_RISE
            step = (self.trial - self._origin) * _BACKTRACK_FACTOR
        self.trial = self._origin + step
        self.converged |= self.objective == 0

    def solution(self, max_iter: int) -> Solution:
        """Return the best hyperplane so far, as a model of raw features with one row of weights."""
        model = self.coordinates.restore(
            Classifier(SVM, self.best[None, :-1], self.best[-1:])
        )
        return Solution(model, float(self.objective), self.iterations, max_iter)

    def _take_trial(self, means: HingeSums, penalty: float) -> np.ndarray:
        """Accept the trial and return the next step. The Hessian is not stored, to save memory."""
        upper = np.zeros((len(self.trial),) * 2)
        upper[np.triu_indices_from(upper)] = means.curvature
        self._origin, hessian = self.trial, upper + np.triu(upper, 1).T + np.diag(
            self._ridge
        )
        min_damping = max(_LEAST_DAMPING * upper.diagonal().max(), _EPSILON)
        self._damping = max(self._damping / _DAMPING_FALL, min_damping)
        losses = means.smooth + penalty
        gradients = means.gradients + self._ridge * self.trial

        if self.plane.reg_param:
            damping, scale = min_damping, self.objective
        else:
            # The minimum may be 0 and lie at infinity, so use the damped step's predicted decrease.
            damping = self._damping
            scale = self._constant_loss
        predicted_decrease = -gradients[0] @ _newton_step(
            hessian, gradients[0], damping
        )
        self.converged = predicted_decrease + means.gap <= self._tolerance * scale

        n_halvings = int(predicted_decrease <= _GAIN_PER_GAP * means.gap)
        self.softness /= 2**n_halvings
        self._loss_to_beat = losses[n_halvings]
        return _newton_step(hessian, gradients[n_halvings], self._damping)


def _newton_step(
    hessian: np.ndarray, gradient: np.ndarray, damping: float
) -> np.ndarray:
    return -np.linalg.solve(hessian + damping * np.eye(len(gradient)), gradient)


@contextmanager
def _trial_evaluator(
    data: TrainingSet,
) -> Iterator[Callable[[Sequence[_HyperplaneOptimiser]], HingeSums]]:
    """Yield a function that evaluates trials. Large datasets are tiled once, not on every pass."""
    if data.is_worth_sharing():
        with data.tiles() as tiles:
            yield partial(_evaluate_trials_on_tiles, data, tiles)
    else:
        yield partial(_evaluate_trials, data)


def _evaluate_trials_on_tiles(
    data: TrainingSet, tiles: RDD, group: Sequence[_HyperplaneOptimiser]
) -> HingeSums:
    """Compute the same sums as `_evaluate_trials` from precomputed tiles."""
    trials = np.array([optimiser.trial for optimiser in group])
    smoothing = np.array([optimiser.softness for optimiser in group])
    classes = np.array([optimiser.plane.label for optimiser in group])
    means = np.array([optimiser.coordinates.mean for optimiser in group])
    inv_stds = np.array([optimiser.coordinates.basis.diagonal() for optimiser in group])
    train_masks = np.array(
        [data.training_parts(optimiser.plane.held_out) for optimiser in group]
    )
    part_stats, (n_planes, n_params) = data.scales(), trials.shape
    *split_indices, n_sums = np.cumsum(
        [1, 1, 2, 2 * n_params, n_params * (n_params + 1) // 2]
    )

    def compute_partial_sums(part_id: int, blocks: Iterator[BeatArrays]) -> np.ndarray:
        totals, (mean, std) = np.zeros((n_planes, n_sums)), part_stats[part_id]
        if (plane_mask := train_masks[:, part_id]).any():
            signed_blocks = (
                (np.where(y == classes[plane_mask, None], 1.0, -1.0), z)
                for y, z in blocks
            )
            scale = std * inv_stds[plane_mask]
            shift = (mean - means[plane_mask]) * inv_stds[plane_mask]
            sums = compute_block_hinge_sums(
                signed_blocks, trials[plane_mask], smoothing[plane_mask], scale, shift
            )
            totals[plane_mask] = np.hstack(
                [total.reshape(len(total), -1) for total in sums]
            )
        return totals

    totals = sum_over_tiles(
        tiles, compute_partial_sums, n_planes * n_sums * trials.itemsize
    )
    hinge_loss, gap, smoothed_loss, gradients, curvature = np.split(
        totals, split_indices, axis=1
    )
    return HingeSums(
        hinge_loss[:, 0],
        gap[:, 0],
        smoothed_loss,
        gradients.reshape(-1, 2, n_params),
        curvature,
    )


def _evaluate_trials(
    data: TrainingSet, group: Sequence[_HyperplaneOptimiser]
) -> HingeSums:
    """Compute the hinge sums at each hyperplane's trial point in one pass over the beats."""
    trials = np.array([optimiser.trial for optimiser in group])
    smoothing = np.array([optimiser.softness for optimiser in group])
    classes = np.array([optimiser.plane.label for optimiser in group])
    # Hyperplanes with the same held-out fold share the same feature transform.
    fold_specs = []
    for held_out, transform in {
        opt.plane.held_out: opt.coordinates for opt in group
    }.items():
        plane_indices = np.flatnonzero(
            [optimiser.plane.held_out == held_out for optimiser in group]
        )
        fold_specs.append(
            (
                plane_indices,
                data.training_parts(held_out),
                transform.mean,
                transform.basis.diagonal(),
            )
        )
    order = np.argsort(
        np.concatenate([plane_indices for plane_indices, *_ in fold_specs])
    )

    def compute_partial_sums(
        signals: np.ndarray, labels: np.ndarray, part_ids: np.ndarray
    ) -> list[np.ndarray]:
        sums = []
        augmented = np.ones((len(signals), trials.shape[1]))
        augmented[:, :-1], buffer = signals, np.empty_like(augmented)
        for plane_indices, train_mask, mean, scale in fold_specs:
            row_indices = np.flatnonzero(train_mask[part_ids])
            inputs = augmented.take(
                row_indices, axis=0, out=buffer[: len(row_indices)], mode="clip"
            )
            inputs -= np.append(mean, 0)
            inputs *= np.append(scale, 1)
            targets = np.where(
                labels[row_indices] == classes[plane_indices, None], 1.0, -1.0
            )
            sums.append(
                compute_hinge_sums(
                    inputs, targets, trials[plane_indices], smoothing[plane_indices]
                )
            )
        return [np.concatenate(fold_sums)[order] for fold_sums in zip(*sums)]

    return HingeSums(
        *data.total(compute_partial_sums, len(trials) * _n_bytes(trials.shape[1]))
    )


def _n_bytes(n_params: int) -> int:
    """Estimate the size in bytes of one hyperplane's sums, which is dominated by the Hessian."""
    return 2 * n_params * (n_params + 1)
