"""Sparse ensembles of conjunctive rules over numeric features.

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. A logistic lasso
then selects a small subset, which compiles to a native column expression. See Friedman and Popescu,
"Predictive Learning via Rule Ensembles" (2008).
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_SHRINKAGE = 0.2
_ROW_SHARE = 0.6
_STATISTIC_SHARE = 2 / 3
_FEWEST_STATISTICS = 4
_MIN_LEAF_SIZE = 2
_NEWTON_STEPS = 30
_SWEEPS_PER_STEP = 30
_TOLERANCE = 1e-4
_MIN_HESSIAN = 1e-4


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate on a struct column or a mapping of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_fits: int = 8,
    n_trees: int = 12,
    max_depth: int = 3,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels by minimising mean log loss plus an L1 `penalty`.

    A lasso relies on a single rule if that rule happens to fit all examples. To avoid this, the
    result averages `n_fits` models, each with its own `n_trees` trees on a random two thirds of the
    features (or all of them if there are few). Unless both classes are present, the model has no
    rules and predicts the smoothed base rate.
    """
    base_logit = float(
        np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25))
    )
    if len(set(labels)) < 2:
        return RuleEnsemble(base_logit, {})
    rng = np.random.default_rng(seed)
    weights = Counter()
    for _ in range(n_fits):
        subset = {
            name: features[name] for name in _sample_features(list(features), rng)
        }
        # Deduplicate rules that cover the same examples, keeping the shortest.
        by_coverage = {np.ones(len(labels), bool).tobytes(): ()}
        for rule in sorted(
            _generate_boosted_rules(
                subset, labels, base_logit, n_trees, max_depth, rng
            ),
            key=len,
        ):
            by_coverage.setdefault(_evaluate_rule(rule, subset).tobytes(), rule)
        coverage = np.column_stack([np.frombuffer(mask, bool) for mask in by_coverage])
        coefficients = logistic_lasso(coverage, labels, penalty) / n_fits
        weights.update(dict(zip(by_coverage.values(), coefficients.tolist())))
    return RuleEnsemble(
        weights.pop(()), {rule: weight for rule, weight in weights.items() if weight}
    )


def logistic_lasso(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic lasso to boolean columns by Newton's method. Column 0 is unpenalised."""
    bits = np.packbits(np.column_stack([indicators, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        bits, axis=0, return_index=True, return_counts=True
    )
    design = indicators[unique_idx].astype(float)
    targets = labels[unique_idx]
    row_weights = counts / len(labels)
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return row_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        curvature = row_weights * np.maximum(probs * (1 - probs), _MIN_HESSIAN)
        gradient = (row_weights * (probs - targets)) @ design
        hessian = design.T * curvature @ design
        step = _run_coordinate_descent(weights, gradient, hessian, penalties) - weights
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation around `initial_weights` plus the L1 penalties."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
    return weights


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    base_logit: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield each root-to-node path as a rule."""
    logits = np.full(len(labels), base_logit)
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        curvature = probs * (1 - probs)
        in_sample = rng.random(len(labels)) < _ROW_SHARE
        names = _sample_features(list(features), rng)
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            mask = in_node & in_sample
            node_features = {name: features[name][mask] for name in names}
            if len(path) < max_depth and (
                split := _find_best_split(node_features, residuals[mask])
            ):
                for condition in (split, split._replace(above=False)):
                    yield tuple(sorted((*path, condition)))
                    nodes.append(
                        ((*path, condition), in_node & condition.holds(features))
                    )
            else:
                logits[in_node] += (
                    _SHRINKAGE * residuals[mask].sum() / (curvature[mask].sum() + 1)
                )


def _sample_features(names: list[str], rng: np.random.Generator) -> list[str]:
    size = max(round(_STATISTIC_SHARE * len(names)), _FEWEST_STATISTICS)
    return rng.permutation(names).tolist()[:size]


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the midpoint split that most reduces the variance of the residuals, if any."""
    n = len(residuals)
    best_split = None
    best_gain = 1e-9
    if n < 2 * _MIN_LEAF_SIZE:
        return None
    n_left = np.arange(1, n)
    for name, values in features.items():
        order = np.argsort(values)
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(n_left, n - n_left) >= _MIN_LEAF_SIZE
        )
        gains = is_valid * left_sums**2 * n / (n_left * (n - n_left))
        if gains[idx := gains.argmax()] > best_gain:
            best_split = Condition(name, True, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise so the expression tree stays shallow for any number of terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
