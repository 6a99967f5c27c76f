"""Expand the hyperparameter grids of logged searches on the executors, without a shuffle."""

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
)

from pulsegrid.families import PARAM_GRID_COLUMNS, KFOLD
from pulsegrid.operators.splits import N_FOLDS

# Composite key that identifies a logged fit.
FIT_KEYS = ["search_id", "grid_idx", "fold"]


def grid_size() -> Column:
    """Return the number of points in a search's parameter grid."""
    return _count_combinations(list(PARAM_GRID_COLUMNS))


def fits_per_point() -> Column:
    """Return the number of fits per grid point, one for each fold."""
    return when(col("method") == KFOLD, N_FOLDS).otherwise(1)


def get_grid_params(grid_idx: Column) -> dict[str, Column]:
    """Return the parameter values at `grid_idx`, or all nulls if the index is out of bounds."""
    in_bounds = (grid_idx >= 0) & (grid_idx < grid_size())
    return {
        name: when(in_bounds, get(_param_values(name), _place(name, grid_idx)))
        for name in PARAM_GRID_COLUMNS
    }


def expand_grids(searches: DataFrame) -> DataFrame:
    """Return one row per search and grid point, with its `grid_idx` and parameter values."""
    return _explode_grid_indices(searches).withColumns(get_grid_params(col("grid_idx")))


def find_redundant_points(searches: DataFrame) -> DataFrame:
    """Return the grid points that train the same model as an earlier point.

    Step size has no effect because the quasi-Newton solver chooses its own, and the L1 ratio has no
    effect without regularisation. `same_as` is the index of the earliest equivalent point. It is
    computed from the first matching value in each parameter list, which avoids a self-join.
    """

    def find_first_index(name: str) -> Column:
        matches = transform(
            _param_values(name), lambda value: value.eqNullSafe(col(name))
        )
        return array_position(matches, True) - 1

    param_indices = {
        "reg_param": find_first_index("reg_param"),
        "elastic_net": when(col("reg_param") == 0, 0).otherwise(
            find_first_index("elastic_net")
        ),
        "max_iter": find_first_index("max_iter"),
    }
    canonical_idx = sum(idx * _stride(name) for name, idx in param_indices.items())
    grid_points = expand_grids(searches).withColumn(
        "same_as", canonical_idx.cast("int")
    )
    return grid_points.filter(col("same_as") < col("grid_idx"))


def find_unfinished_fits(
    searches: DataFrame, validation_predictions: DataFrame
) -> DataFrame:
    """Return one row per search, `grid_idx` and `fold` that has no logged predictions."""
    folds = explode(sequence(lit(0), fits_per_point() - 1))
    expected_fits = _explode_grid_indices(searches).withColumn("fold", folds)
    return expected_fits.join(
        validation_predictions.select(*FIT_KEYS).distinct(), FIT_KEYS, "left_anti"
    )


def _explode_grid_indices(searches: DataFrame) -> DataFrame:
    return searches.withColumn("grid_idx", explode(sequence(lit(0), grid_size() - 1)))


def _param_values(name: str) -> Column:
    """Return a parameter's candidate values, or `[null]` if it is not tuned."""
    values = col(PARAM_GRID_COLUMNS[name])
    return when(size(values) > 0, values).otherwise(array(lit(None)))


def _count_param_values(name: str) -> Column:
    return greatest(size(PARAM_GRID_COLUMNS[name]), lit(1))


def _count_combinations(param_names: list[str]) -> Column:
    return prod(map(_count_param_values, param_names), start=lit(1))


def _stride(name: str) -> Column:
    """Return the `grid_idx` increment between consecutive values of a parameter."""
    param_names = list(PARAM_GRID_COLUMNS)
    return _count_combinations(param_names[param_names.index(name) + 1 :])


def _place(name: str, grid_idx: Column) -> Column:
    return floor(grid_idx / _stride(name)).cast("int") % _count_param_values(name)
