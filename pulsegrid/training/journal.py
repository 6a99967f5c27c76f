"""Journal of completed fits, used to avoid refitting within a run or after a restart."""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from pulsegrid.functions.inference import Classifier
from pulsegrid.sources.model_store import ARRAY_COLUMNS, serialize_classifier
from pulsegrid.sources.storage import exists, write_if_absent
from pulsegrid.sources.tables import MODEL_ARRAYS_SCHEMA, create_local_dataframe
from pulsegrid.training.estimators import Solution

_SCHEMA = (
    "family string, reg_param double, elastic_net double, held_out int, classes array<int>, "
    f"objective double, iterations int, max_iter int, {MODEL_ARRAYS_SCHEMA}"
)


class OptimisationProblem(NamedTuple):
    """All parameters that determine the result of an optimisation, except the iteration limit."""

    family: str
    reg_param: float
    elastic_net: float
    held_out: int | None
    classes: tuple[int, ...]


class SolutionJournal:
    """Cache of the solutions for one training set, persisted as a table in `folder` if given.

    It has at most one row per grid point, fold and class, regardless of the number of beats.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark, self._folder = spark, folder
        self._solutions: dict[OptimisationProblem, list[Solution]] = defaultdict(list)
        if folder and exists(spark, folder):
            self._load()

    def recall(self, problem: OptimisationProblem, max_iter: int) -> Solution | None:
        """Return the cached solution for the problem and iteration limit, or None."""
        return next(
            (
                solution
                for solution in self._solutions[problem]
                if solution.answers(max_iter)
            ),
            None,
        )

    def record(self, results: Sequence[tuple[OptimisationProblem, Solution]]) -> None:
        """Cache the solutions and, if a folder is set, persist them atomically."""
        for problem, solution in results:
            self._solutions[problem].append(solution)
        if self._folder:
            rows = [
                prob._asdict() | vars(sol) | serialize_classifier(sol.model)
                for prob, sol in results
            ]
            entry_df = create_local_dataframe(self._spark, rows, _SCHEMA).coalesce(1)
            write_if_absent(entry_df, f"{self._folder}/{uuid.uuid4().hex}")

    def _load(self) -> None:
        entries_df = self._spark.read.schema(_SCHEMA).parquet(
            self._folder, recursiveFileLookup=True
        )
        for row in entries_df.collect():
            problem = OptimisationProblem(*row[:4], tuple(row.classes))
            model = Classifier(
                row.family, *(np.array(row[name]) for name in ARRAY_COLUMNS)
            )
            solution = Solution(model, row.objective, row.iterations, row.max_iter)
            self._solutions[problem].append(solution)
