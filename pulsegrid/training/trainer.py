"""Fit many models to one set of beats in as few passes as possible.

Every optimiser step is a Spark job over all training beats, so the number of steps determines the
cost of tuning. A `Trainer` reduces it in five ways, none of which narrows the search:

* Grid points that define the same optimisation problem are deduplicated.
* A converged fit is reused for every iteration limit that it did not reach.
* Searches share their fits: an 80/20 split is one of five folds, and both methods often end with
  the same refit.
* Features are transformed to improve conditioning.
* All SVMs in a search share each pass, as do the other models unless the dataset is small.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from operator import call
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from pulsegrid.families import (
    DEFAULT_MAX_ITER,
    MODEL_FAMILIES,
    LOGISTIC,
    NETWORK,
    SVM,
    GridPoint,
)
from pulsegrid.functions.inference import Classifier
from pulsegrid.training.conditioning import centred, decorrelated
from pulsegrid.training.estimators import fit_network, fit_softmax
from pulsegrid.training.journal import SolutionJournal, OptimisationProblem
from pulsegrid.training.planes import Hyperplane, fit_hyperplanes
from pulsegrid.training.settings import DEFAULT_SETTINGS, TrainingSettings
from pulsegrid.training.softmax_models import fit_softmax_models
from pulsegrid.training.threads import map_concurrently
from pulsegrid.training.training_set import TrainingSet

# The constant score of a class without training beats: finite, but never the highest.
ABSENT_CLASS_SCORE = -1e9

# The maximum number of partial gradients merged at one node of the tree aggregation.
_PARTIALS_PER_MERGE = 64


class FitRequest(NamedTuple):
    """A request to fit one model on all beats, excluding the `held_out` set if given."""

    family: str
    point: GridPoint = GridPoint()
    held_out: int | None = None


class FitResult(NamedTuple):
    """A fitted model and its final objective per class; the values differ only for one-vs-rest."""

    model: Classifier
    objectives: dict[int, float]


class Trainer:
    """Fits models to usable beats with `beat_id`, `features` and `label` columns.

    Different families may be fitted concurrently from different threads. If `journal_dir` is set,
    completed fits are persisted there for reuse with the same beats and settings. `fold` overrides
    the random fold assignment. Passing the row count as `n_beats` avoids an extra copy of the data.

    Attributes:
        data: The beats, with their folds and class counts.
    """

    def __init__(
        self,
        beats: DataFrame,
        settings: TrainingSettings = DEFAULT_SETTINGS,
        journal_dir: str | None = None,
        fold: Column | None = None,
        n_beats: int | None = None,
    ):
        self.settings = settings
        self.data = TrainingSet(beats, settings, fold, n_beats)
        self._journal = SolutionJournal(beats.sparkSession, journal_dir)
        self._concurrency = self.data.concurrent_fits()
        self._slots = threading.Semaphore(self._concurrency)

    def fit(self, family: str, point: GridPoint = GridPoint()) -> FitResult:
        """Fit one model on all beats."""
        return self.fit_all([FitRequest(family, point)])[0]

    def fit_all(self, requests: Sequence[FitRequest]) -> list[FitResult]:
        """Fit the requested models and return the results in request order."""
        limits = defaultdict(set)
        for request in requests:
            for problem in self._problems(request):
                if not self._journal.recall(problem, _resolve_max_iter(request)):
                    limits[problem].add(_resolve_max_iter(request))
        jobs = []
        for family in {problem.family for problem in limits}:
            family_limits = {
                problem: limits[problem]
                for problem in limits
                if problem.family == family
            }
            if family == SVM:
                jobs.append(
                    partial(
                        self._solve_planes,
                        family_limits,
                        set().union(*family_limits.values()),
                    )
                )
            elif self.shares_passes(family):
                jobs.append(partial(self._solve_together, family_limits))
            else:
                jobs += [partial(self._solve, *args) for args in family_limits.items()]
        max_workers = max(self._concurrency, len(MODEL_FAMILIES))
        map_concurrently(self.data.beats.sparkSession, call, jobs, max_workers)
        return [self._assemble(request) for request in requests]

    def shares_passes(self, family: str) -> bool:
        """Return whether the family's fits in one `fit_all` call share passes over the data."""
        return family == SVM or self.data.is_worth_sharing()

    def _problems(self, request: FitRequest) -> list[OptimisationProblem]:
        """Return a request's optimisation problems; empty if the data has too few classes."""
        family, point, held_out = request
        if family not in MODEL_FAMILIES:
            raise ValueError(
                f"Unknown classifier family {family!r}; expected one of {MODEL_FAMILIES}."
            )
        classes = tuple(self.data.class_counts(held_out))
        reg_param = point.reg_param or 0.0
        if family == NETWORK:
            return (
                [OptimisationProblem(NETWORK, 0.0, 0.0, held_out, classes)]
                if classes
                else []
            )
        if len(classes) < 2:
            return []
        if family == SVM:
            return [
                OptimisationProblem(SVM, reg_param, 0.0, held_out, (label,))
                for label in classes
            ]
        elastic_net = (point.elastic_net or 0.0) if reg_param else 0.0
        return [
            OptimisationProblem(LOGISTIC, reg_param, elastic_net, held_out, classes)
        ]

    def _assemble(self, request: FitRequest) -> FitResult:
        """Build a model that scores every class, including those absent from the training data."""
        max_iter = _resolve_max_iter(request)
        solutions = {
            problem: self._journal.recall(problem, max_iter)
            for problem in self._problems(request)
        }
        objectives = {
            k: solution.objective
            for problem, solution in solutions.items()
            for k in problem.classes
        }
        width, n_hidden, n_classes = self.settings.layers
        if request.family == NETWORK:
            shapes = (n_classes, n_hidden), n_classes, (n_hidden, width), n_hidden
            untrained = Classifier(NETWORK, *map(np.zeros, shapes))
            return FitResult(
                next((solution.model for solution in solutions.values()), untrained),
                objectives,
            )
        weights = np.zeros((n_classes, width))
        bias = np.full(n_classes, ABSENT_CLASS_SCORE)
        bias[list(self.data.class_counts(request.held_out))] = 0.0
        for problem, solution in solutions.items():
            class_indices = list(problem.classes)
            weights[class_indices], bias[class_indices] = (
                solution.model.weights,
                solution.model.bias,
            )
            if request.family == LOGISTIC:
                # Centre the biases, since softmax is invariant to a constant shift.
                bias[class_indices] -= bias[class_indices].mean()
        return FitResult(Classifier(request.family, weights, bias), objectives)

    def _solve_planes(
        self, problems: Iterable[OptimisationProblem], limits: set[int]
    ) -> None:
        # One candidate will be refitted on all beats, so include those fits in the same passes.
        hyperplanes = {
            problem._replace(held_out=fold): Hyperplane(
                *problem.classes, problem.reg_param, fold
            )
            for problem in problems
            for fold in (problem.held_out, None)
        }
        tolerance = self.settings.svm_tolerance
        for solutions in fit_hyperplanes(
            self.data, list(hyperplanes.values()), limits, tolerance
        ):
            self._journal.record(list(zip(hyperplanes, solutions, strict=True)))

    def _solve_together(self, problems: dict[OptimisationProblem, set[int]]) -> None:
        for solutions in fit_softmax_models(self.data, problems, self.settings):
            self._journal.record(solutions)

    def _solve(self, problem: OptimisationProblem, limits: set[int]) -> None:
        family, reg_param, elastic_net, held_out, classes = problem
        settings, data = self.settings, self.data
        # Networks also converge faster on decorrelated features, but overfit the noise.
        decorrelate = family == LOGISTIC and reg_param == 0
        train_df, transform = data.vectors(
            decorrelated if decorrelate else centred, held_out
        )

        params = {"tol": settings.tolerance}
        if family == NETWORK:
            solutions = fit_network(
                train_df, settings.layers, limits, seed=settings.seed, **params
            )
        else:
            depth = max(2, math.ceil(math.log(data.n_partitions, _PARTIALS_PER_MERGE)))
            params.update(
                regParam=reg_param, elasticNetParam=elastic_net, aggregationDepth=depth
            )
            solutions = fit_softmax(train_df, classes, limits, **params)
        with self._slots:
            for solution in solutions:
                restored = replace(solution, model=transform.restore(solution.model))
                self._journal.record([(problem, restored)])


def _resolve_max_iter(request: FitRequest) -> int:
    return (
        DEFAULT_MAX_ITER if request.point.max_iter is None else request.point.max_iter
    )
