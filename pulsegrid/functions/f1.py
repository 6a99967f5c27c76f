"""Weighted F1 for dense confusion matrices, and its bootstrap standard error."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, sort_array, xxhash64

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enough replicates to estimate the standard deviation to within about 3%.
BOOTSTRAP_REPLICATES = 600


def weighted_f1(matrices: np.ndarray) -> np.ndarray:
    """Compute weighted F1 per confusion matrix (last two axes: label, prediction); 0 if empty."""
    support = matrices.sum(axis=-1)
    predicted_counts = matrices.sum(axis=-2)
    return f1_from_counts(
        support, predicted_counts, np.diagonal(matrices, axis1=-2, axis2=-1)
    )


def f1_from_counts(
    support: np.ndarray, predicted_counts: np.ndarray, true_positives: np.ndarray
) -> np.ndarray:
    """Compute weighted F1 from label, prediction and true positive counts per class (last axis)."""
    class_f1 = 2 * true_positives / np.maximum(support + predicted_counts, 1)
    return (support * class_f1).sum(axis=-1) / np.maximum(support.sum(axis=-1), 1)


def bootstrap_f1(cells: Column, seed: Column) -> Column:
    """Return a struct of the weighted `f1` and its bootstrap standard deviation, `f1_std`.

    `cells` is an array of (label, prediction, n) structs. Resampling rows only changes the count in
    each confusion matrix cell, so a replicate is one multinomial draw regardless of the row count.
    """

    @arrow_udf("f1 double, f1_std double")
    def resample_cells(groups: pa.Array, seeds: pa.Array) -> pa.Array:
        split_indices = np.cumsum(groups.value_lengths().to_numpy())[:-1]
        fields = (
            np.split(field.to_numpy(), split_indices)
            for field in groups.flatten().flatten()
        )
        estimates = np.array(
            list(map(_compute_bootstrap_f1, *fields, seeds.to_numpy().view(np.uint64)))
        )
        return pa.StructArray.from_arrays(list(estimates.T), ["f1", "f1_std"])

    return resample_cells(sort_array(cells), xxhash64(seed))


def _compute_bootstrap_f1(
    labels: np.ndarray, predictions: np.ndarray, counts: np.ndarray, seed: int
) -> tuple[float, float]:
    classes = np.unique(labels)
    label_mask = labels[:, None] == classes
    prediction_mask = predictions[:, None] == classes
    total = counts.sum()
    resampled_counts = np.random.default_rng(seed).multinomial(
        total, counts / total, BOOTSTRAP_REPLICATES
    )
    all_counts = np.vstack([counts, resampled_counts], dtype=np.float64)
    f1 = f1_from_counts(
        all_counts @ label_mask,
        all_counts @ prediction_mask,
        all_counts @ (label_mask & prediction_mask),
    )
    return f1[0], f1[1:].std()
