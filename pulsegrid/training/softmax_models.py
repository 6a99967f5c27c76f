"""Fit logistic regressions or networks for all folds and penalties of a search in shared passes.

MLlib caches and scans a separate double-precision copy of the data for every fit. Here all fits
share one cached copy and one aggregation per step, and lower iteration limits are served by
snapshots of a longer run. Objectives, initial weights and tolerance match MLlib.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark import RDD

from pulsegrid.families import NETWORK
from pulsegrid.functions.inference import Classifier
from pulsegrid.functions.log_loss import compute_log_loss_sums
from pulsegrid.operators.tiles import BeatArrays, sum_over_tiles
from pulsegrid.training.conditioning import (
    FeatureTransform,
    centred,
    decorrelated,
    rescale_to_unit_variance,
)
from pulsegrid.training.estimators import Solution, initialise_network
from pulsegrid.training.journal import OptimisationProblem
from pulsegrid.training.quasi_newton import QuasiNewtonOptimiser, L1QuasiNewtonOptimiser
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.training_set import TrainingSet

# Bounds per-task memory regardless of the grid size.
_MAX_MODELS_PER_PASS = 64
# Keeps the curvature estimate positive when some features are duplicates of others.
_MIN_CURVATURE = 1e-3
_MASKED_LOGIT = -1e30


def fit_softmax_models(
    data: TrainingSet,
    problems: dict[OptimisationProblem, Collection[int]],
    settings: TrainingSettings,
) -> Iterator[list[tuple[OptimisationProblem, Solution]]]:
    """Yield solutions to one family's problems as they converge or reach each iteration limit."""
    if next(iter(problems)).family == NETWORK:
        start = initialise_network(
            data.beats.sparkSession, settings.layers, settings.seed
        )
        fits = [
            _init_network_fit(data, problem, start, settings.tolerance)
            for problem in problems
        ]
    else:
        fits = [
            _init_logistic_fit(data, problem, settings.tolerance)
            for problem in problems
        ]
    limits = {fit: sorted(problems[fit.problem]) for fit in fits}
    with data.tiles() as tiles:
        while active_fits := [fit for fit in fits if limits[fit]]:
            for batch in batched(active_fits, _MAX_MODELS_PER_PASS):
                _run_training_pass(data, tiles, batch, settings.shape.n_classes)
            if ready_fits := [
                fit for fit in active_fits if fit.stops_at(limits[fit][0])
            ]:
                yield [
                    (fit.problem, fit.solution(limits[fit].pop(0)))
                    for fit in ready_fits
                ]
            limits |= {fit: [] for fit in ready_fits if fit.descent.converged}


class _FitState:
    """Optimisation state for one model.

    The parameter vector holds the first layer, in the transformed feature space given by
    `coordinates`, followed by the second layer.
    """

    def __init__(
        self,
        problem: OptimisationProblem,
        transform: FeatureTransform,
        optimiser: QuasiNewtonOptimiser,
        n_hidden: int = 0,
    ):
        self.problem = problem
        self.coordinates = transform
        self.descent = optimiser
        self._n_hidden = n_hidden
        self._rows = list(range(n_hidden) or problem.classes)

    def stops_at(self, max_iter: int) -> bool:
        return self.descent.converged or self.descent.iterations >= max_iter

    def layers(self, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the trial point's layers for mean-centred signals, masking absent classes."""
        first_params, second_layer = self._split(self.descent.trial)
        first_layer = np.zeros((self._n_hidden or n_classes, first_params.shape[1]))
        first_layer[:, -1] = _MASKED_LOGIT
        first_layer[self._rows] = np.column_stack(
            [first_params[:, :-1] @ self.coordinates.basis, first_params[:, -1]]
        )
        return first_layer, second_layer

    def advance(
        self, loss: float, first_grad: np.ndarray, second_grad: np.ndarray
    ) -> None:
        """Advance the optimiser using the mean loss and its gradients with respect to `layers`."""
        l2_penalty = self.problem.reg_param * (1 - self.problem.elastic_net)
        weights = self._split(self.descent.trial)[0][:, :-1]
        first_grad = first_grad[self._rows]
        first_grad[:, :-1] = (
            first_grad[:, :-1] @ self.coordinates.basis.T + l2_penalty * weights
        )
        self.descent.advance(
            loss + l2_penalty * np.sum(weights**2) / 2,
            np.append(first_grad, second_grad),
        )

    def solution(self, max_iter: int) -> Solution:
        first_layer, second_layer = self._split(self.descent.here.point)
        layers = (second_layer, first_layer) if self._n_hidden else (first_layer,)
        arrays = [
            array.copy() for layer in layers for array in (layer[:, :-1], layer[:, -1])
        ]
        model = self.coordinates.restore(Classifier(self.problem.family, *arrays))
        return Solution(
            model, float(self.descent.here.objective), self.descent.iterations, max_iter
        )

    def _split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_layer, second_layer = np.split(
            params, [len(self._rows) * (len(self.coordinates.mean) + 1)]
        )
        return first_layer.reshape(len(self._rows), -1), second_layer.reshape(
            -1, self._n_hidden + 1
        )


def _init_network_fit(
    data: TrainingSet, problem: OptimisationProblem, start: Classifier, tolerance: float
) -> _FitState:
    first_layer = np.column_stack([start.hidden_weights, start.hidden_bias])
    optimiser = QuasiNewtonOptimiser(
        np.append(first_layer, np.column_stack([start.weights, start.bias])), tolerance
    )
    return _FitState(
        problem, centred(data.moments(problem.held_out)), optimiser, len(first_layer)
    )


def _init_logistic_fit(
    data: TrainingSet, problem: OptimisationProblem, tolerance: float
) -> _FitState:
    moments = data.moments(problem.held_out)
    transform = rescale_to_unit_variance(
        (centred if problem.reg_param else decorrelated)(moments), moments
    )
    log_counts = np.log1p(list(data.class_counts(problem.held_out).values()))
    start = np.zeros((len(log_counts), len(moments.mean) + 1))
    start[:, -1] = log_counts - log_counts.mean()
    if not (l1_penalty := problem.reg_param * problem.elastic_net):
        return _FitState(
            problem, transform, QuasiNewtonOptimiser(start.ravel(), tolerance)
        )
    l1_weights = np.full_like(start, l1_penalty)
    l1_weights[:, -1] = 0
    correlation = np.pad(
        transform.basis @ moments.covariance @ transform.basis.T, (0, 1)
    )
    np.fill_diagonal(correlation, 1 + _MIN_CURVATURE)
    optimiser = L1QuasiNewtonOptimiser(
        start.ravel(), tolerance, l1_weights.ravel(), correlation
    )
    return _FitState(problem, transform, optimiser)


def _run_training_pass(
    data: TrainingSet, tiles: RDD, fits: Sequence[_FitState], n_classes: int
) -> None:
    """Compute the loss and gradients at every fit's trial point in one pass, then advance each."""
    first_layers, second_layers = map(
        np.array, zip(*(fit.layers(n_classes) for fit in fits))
    )
    means = np.array([fit.coordinates.mean for fit in fits])
    train_mask = np.array([data.training_parts(fit.problem.held_out) for fit in fits])
    scales = {
        part: scale
        for part, scale in data.scales().items()
        if train_mask[:, part].any()
    }

    def sum_losses_and_gradients(
        part: int, part_tiles: Iterator[BeatArrays]
    ) -> np.ndarray:
        totals = (
            np.zeros(len(first_layers)),
            np.zeros_like(first_layers),
            np.zeros_like(second_layers),
        )
        if part in scales:
            # Tiles are scaled per part, so convert the models to that scale and the gradients back.
            (mean, deviation), fit_mask = scales[part], train_mask[:, part]
            shift = (mean - means[fit_mask])[:, None]
            rescaled = first_layers[fit_mask]
            rescaled[:, :, -1] += np.vecdot(rescaled[:, :, :-1], shift)
            rescaled[:, :, :-1] *= deviation
            losses, first_grads, second_grads = compute_log_loss_sums(
                part_tiles, rescaled, second_layers[fit_mask]
            )
            first_grads[:, :, :-1] *= deviation
            first_grads[:, :, :-1] += first_grads[:, :, -1:] * shift
            for total, sums in zip(totals, (losses, first_grads, second_grads)):
                total[fit_mask] = sums
        return np.hstack([total.reshape(len(first_layers), -1) for total in totals])

    for fit, sums in zip(
        fits, sum_over_tiles(tiles, sum_losses_and_gradients), strict=True
    ):
        n_beats = sum(data.class_counts(fit.problem.held_out).values())
        (loss,), first_grad, second_grad = np.split(
            sums / n_beats, [1, 1 + first_layers[0].size]
        )
        fit.advance(loss, first_grad.reshape(first_layers[0].shape), second_grad)
