"""L-BFGS with an ask-and-tell interface, so that many fits can share each pass over the data.

Steps and line search follow Nocedal and Wright, "Numerical Optimization" (2006), as in MLlib.
L1 regularisation follows Lee, Sun and Saunders, "Proximal Newton-type Methods" (2014).
"""

from collections import deque
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

# The L-BFGS history size, and the number of recent objective values used to check convergence.
_STEPS_KEPT, _OBJECTIVES_KEPT = 100, 20
# As in MLlib, a fit initially uses only this many correction pairs. One that is still running when
# the history is full is ill-conditioned, and makes more progress per pass with the full history.
_INITIAL_HISTORY_SIZE = 10
# Strong Wolfe constants: c1 for sufficient decrease and c2 for the curvature condition.
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9
_MAX_LINE_SEARCH_TRIALS = 20
# A relative decrease below this is within the rounding error of single-precision products.
_EPSILON = 1e-8
_MAX_PROXIMAL_STEPS = 2000


class _LineSearchPoint(NamedTuple):
    """The objective and its directional derivative at a step `length` along a search direction."""

    length: float
    objective: float
    slope: float


class _Iterate(NamedTuple):
    point: np.ndarray
    objective: float
    gradient: np.ndarray


# Yields trial points, receives their smooth loss and gradient, and returns a new iterate or None.
_LineSearch = Generator[np.ndarray, tuple[float, np.ndarray], _Iterate | None]


class QuasiNewtonOptimiser:
    """L-BFGS optimiser that minimises the smooth loss of a single fit.

    Attributes:
        trial: The point to evaluate in the next pass.
        here: The current iterate: the last accepted `point`, with its `objective`.
        iterations: The number of accepted steps, each of which needs one or more trials.
    """

    def __init__(self, start: np.ndarray, tolerance: float):
        self.iterations = 0
        self.converged = False
        self.here = None
        self._history = deque(maxlen=_STEPS_KEPT)
        self._trials = self._descend(start, tolerance)
        self.trial = next(self._trials)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Process the loss and gradient at the trial point, and choose the next trial."""
        try:
            self.trial = self._trials.send((loss, gradient))
        except StopIteration:
            self.converged = True

    def _descend(self, start: np.ndarray, tolerance: float) -> _LineSearch:
        self.here = _Iterate(start, *(yield start))
        min_decrease = tolerance * self.here.objective
        recent_objectives = deque([np.inf], _OBJECTIVES_KEPT)
        while np.linalg.norm(self.here.gradient) > tolerance * self.here.objective:
            if (next_iterate := (yield from self._step())) is None:
                if not self._history:
                    return
                self._history.clear()
                continue
            step = next_iterate.point - self.here.point
            grad_diff = next_iterate.gradient - self.here.gradient
            if (curvature := step @ grad_diff) > 0:
                self._history.append((step, grad_diff, curvature))
            self.here, self.iterations = next_iterate, self.iterations + 1
            recent_objectives.append(next_iterate.objective)
            if recent_objectives[0] - next_iterate.objective <= min_decrease:
                return

    def _step(self) -> _LineSearch:
        direction = self._direction()
        origin = low = _LineSearchPoint(
            0.0, self.here.objective, self.here.gradient @ direction
        )
        step_size = 1.0 if self.iterations else 1 / np.linalg.norm(direction)
        high = None
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            if (
                -origin.slope * abs(step_size - low.length)
                <= _EPSILON * origin.objective
            ):
                break
            point = self.here.point + step_size * direction
            loss, gradient = yield point
            candidate = _LineSearchPoint(step_size, loss, gradient @ direction)
            armijo_bound = origin.objective + _LEAST_GAIN * step_size * origin.slope
            if not loss < min(armijo_bound, low.objective):
                high = candidate
            elif abs(candidate.slope) <= -_MOST_SLOPE * origin.slope:
                return _Iterate(point, loss, gradient)
            else:
                overshot = (
                    candidate.slope * (high.length - low.length if high else 1) >= 0
                )
                low, high = candidate, low if overshot else high
            step_size = (
                _interpolate_cubic_step(*sorted([low, high]))
                if high
                else 1.5 * step_size
            )
        return None

    def _direction(self) -> np.ndarray:
        direction = -self.here.gradient
        alphas = []
        history = list(self._history)
        if self.iterations < _STEPS_KEPT:
            history = history[-_INITIAL_HISTORY_SIZE:]
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step.dot(direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / grad_diff.dot(grad_diff)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff.dot(direction) / curvature) * step
        return direction


class L1QuasiNewtonOptimiser(QuasiNewtonOptimiser):
    """A `QuasiNewtonOptimiser` with the penalty `l1_weights @ abs(point)`, which must start at 0.

    A point is a row-major flattened weight matrix for inputs with the given `correlation`. Using
    that as the initial Hessian estimate saves hundreds of steps when adjacent inputs correlate.
    """

    def __init__(
        self,
        start: np.ndarray,
        tolerance: float,
        l1_weights: np.ndarray,
        correlation: np.ndarray,
    ):
        super().__init__(start, tolerance)
        self._costs = l1_weights
        self._correlation = correlation

    def _step(self) -> _LineSearch:
        current, direction = self.here, self._direction()
        penalty_decrease = self._costs @ (
            np.abs(current.point) - np.abs(current.point + direction)
        )
        predicted_decrease = penalty_decrease - current.gradient @ direction
        while predicted_decrease > _EPSILON * current.objective:
            point = current.point + direction
            loss, gradient = yield point
            objective = loss + self._costs @ np.abs(point)
            if objective <= current.objective - _LEAST_GAIN * predicted_decrease:
                return _Iterate(point, objective, gradient)
            direction = direction / 3
            predicted_decrease = predicted_decrease / 3
        return None

    def _direction(self) -> np.ndarray:
        """Return the step that minimises the penalised quadratic model, using FISTA."""
        hessian_product, step_size = self._curvature()
        start, _, gradient = self.here
        point, lookahead, momentum_steps = start, start, 0
        for _ in range(_MAX_PROXIMAL_STEPS):
            prox_input = lookahead - step_size * (
                gradient + hessian_product(lookahead - start)
            )
            next_point = prox_input - np.clip(
                prox_input, -step_size * self._costs, step_size * self._costs
            )
            if (
                np.abs(next_point - lookahead).max()
                <= 1e-6 * np.abs(next_point - start).max()
            ):
                return next_point - start
            momentum_steps = (
                0
                if (lookahead - next_point) @ (next_point - point) > 0
                else momentum_steps + 1
            )
            point, lookahead = next_point, next_point + momentum_steps / (
                momentum_steps + 3
            ) * (next_point - point)
        return point - start

    def _curvature(self):
        """Return an approximate Hessian-vector product function and a safe step size for it."""

        def apply_correlation(vector: np.ndarray) -> np.ndarray:
            return (
                vector.reshape(-1, len(self._correlation)) @ self._correlation
            ).ravel()

        def hessian_product(vector: np.ndarray) -> np.ndarray:
            return (
                scale * apply_correlation(vector) + signs * (updates @ vector) @ updates
            )

        scale, signs, updates = 1.0, np.empty(0), np.empty((0, len(self._costs)))
        if self._history:
            step, _, curvature = self._history[-1]
            scale = curvature / (step @ apply_correlation(step))
        for step, grad_diff, _ in list(self._history)[-_INITIAL_HISTORY_SIZE:]:
            predicted_grad_diff = hessian_product(step)
            update_pair = [
                vector / np.sqrt(step @ vector)
                for vector in (grad_diff, predicted_grad_diff)
            ]
            signs, updates = np.append(signs, [1, -1]), np.vstack(
                [updates, *update_pair]
            )
        pos_updates = updates[::2]
        lipschitz_bound = scale * np.linalg.norm(self._correlation) + np.linalg.norm(
            pos_updates @ pos_updates.T
        )
        return hessian_product, 1 / lipschitz_bound


def _interpolate_cubic_step(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the cubic interpolant's minimiser, clipped away from both ends, else the midpoint."""
    width = right.length - left.length
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.objective - left.objective) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return left.length + width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
