"""Model families, validation methods and hyperparameter grids."""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

LOGISTIC = "logistic"
SVM = "svm"
NETWORK = "network"
HOLDOUT, KFOLD = "holdout", "kfold"

# Score ties are broken in favour of the family listed later.
MODEL_FAMILIES = (LOGISTIC, SVM, NETWORK)
VALIDATION_METHODS = (HOLDOUT, KFOLD)

DEFAULT_MAX_ITER = 100


class GridPoint(NamedTuple):
    """Regularization strength, L1 ratio, step size and maximum iterations for one fit.

    None selects the default: no regularization, and at most `DEFAULT_MAX_ITER` iterations.
    """

    reg_param: float | None = None
    elastic_net: float | None = None
    step_size: float | None = None
    max_iter: int | None = None


@dataclass(frozen=True)
class ParamGrid:
    """Candidate values for each `GridPoint` parameter; empty if the parameter is not tuned."""

    reg_params: tuple[float | None, ...] = ()
    elastic_nets: tuple[float | None, ...] = ()
    step_sizes: tuple[float | None, ...] = ()
    max_iters: tuple[int | None, ...] = ()

    @property
    def tuned(self) -> list[str]:
        """The names of the parameters that have candidate values."""
        return [
            name
            for name, grid_field in PARAM_GRID_COLUMNS.items()
            if getattr(self, grid_field)
        ]

    def points(self) -> list[GridPoint]:
        """Return all parameter combinations, with the first parameter varying slowest."""
        axes = (
            getattr(self, grid_field) or (None,)
            for grid_field in PARAM_GRID_COLUMNS.values()
        )
        return [GridPoint(*values) for values in product(*axes)]


# Maps each `GridPoint` field to the `ParamGrid` field holding its candidate values.
PARAM_GRID_COLUMNS = {
    "reg_param": "reg_params",
    "elastic_net": "elastic_nets",
    "step_size": "step_sizes",
    "max_iter": "max_iters",
}

# Hyperparameter grid for each family, used unless a job overrides it.
DEFAULT_GRIDS = {
    LOGISTIC: ParamGrid(
        reg_params=(1.0, 0.0), elastic_nets=(1.0, 0.0), max_iters=(100, 1000)
    ),
    SVM: ParamGrid(reg_params=(1.0, 0.0), max_iters=(100, 1000)),
    NETWORK: ParamGrid(step_sizes=(1.0, 0.01), max_iters=(100, 1000)),
}
