"""Apply a fitted classifier to a column of signals.

All three families reduce to one or two matrix products, which Spark SQL can only interpret element
by element. They run in NumPy on Arrow batches instead, for both batch and streaming DataFrames.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted model that predicts the argmax of `weights @ z + bias`; ties go to the lowest class.

    For the linear families z is the unscaled signal x. For a network it is
    `sigmoid(hidden_weights @ x + hidden_bias)`.
    """

    family: str
    weights: np.ndarray
    bias: np.ndarray
    hidden_weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    hidden_bias: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def has_hidden_layer(self) -> bool:
        return self.hidden_bias.size > 0

    @property
    def width(self) -> int:
        """The number of samples the model expects per signal."""
        return (self.hidden_weights if self.has_hidden_layer else self.weights).shape[1]

    def scores(self, signals: np.ndarray) -> np.ndarray:
        """Compute the class scores for each row of `signals`."""
        with np.errstate(over="ignore", invalid="ignore"):
            if self.has_hidden_layer:
                signals = 1 / (
                    1
                    + np.exp(
                        -_affine_transform(
                            signals, self.hidden_weights, self.hidden_bias
                        )
                    )
                )
            return _affine_transform(signals, self.weights, self.bias)


def classify(features: Column, model: Classifier) -> Column:
    """Return a struct of the class `scores`, their softmax `probability` and the `prediction`.

    Throughout this module, a missing, wrong-length or non-finite signal yields null, never a
    default class.
    """

    @arrow_udf("scores array<double>, probability array<double>, prediction double")
    def classify_signals(feature_lists: pa.Array) -> pa.Array:
        signals, valid_mask = _to_matrix(feature_lists, model.width)
        scores = model.scores(signals)
        fields = [
            _to_list_array(scores),
            _to_list_array(_softmax(scores)),
            pa.array(_argmax_classes(scores)),
        ]
        result = pa.StructArray.from_arrays(
            fields, ["scores", "probability", "prediction"]
        )
        return _scatter_with_nulls(result, valid_mask)

    return classify_signals(features)


def predict(features: Column, model: Classifier) -> Column:
    """Return the predicted class."""
    return predict_each(features, [model])[0]


def predict_each(features: Column, models: Sequence[Classifier]) -> Column:
    """Return an array with one prediction per model, transferring each signal only once."""
    return predict_routed(features, lit(0), [models])


def predict_routed(
    features: Column, route: Column, model_groups: Sequence[Sequence[Classifier]]
) -> Column:
    """Like `predict_each`, using `model_groups[route]`; null if the route matches no group.

    All groups must have the same number of models, and all models the same input width.
    """

    @arrow_udf("array<double>")
    def predict_signals(feature_lists: pa.Array, routes: pa.Array) -> pa.Array:
        signals, valid_mask = _to_matrix(feature_lists, model_groups[0][0].width)
        group_indices = routes.fill_null(-1).to_numpy()[valid_mask]
        predictions = np.full((len(signals), len(model_groups[0])), np.nan)
        for group_idx, models in enumerate(model_groups):
            group_mask = group_indices == group_idx
            group_signals = signals if group_mask.all() else signals[group_mask]
            for model_idx, model in enumerate(models):
                predictions[group_mask, model_idx] = _argmax_classes(
                    model.scores(group_signals)
                )
        scored_mask = ~np.isnan(predictions[:, 0])
        return _scatter_with_nulls(
            _scatter_with_nulls(_to_list_array(predictions[scored_mask]), scored_mask),
            valid_mask,
        )

    return predict_signals(features, route.cast("int"))


def change_basis(features: Column, origin: np.ndarray, basis: np.ndarray) -> Column:
    """Project each signal x to `basis @ (x - origin)`."""
    # Broadcast the matrix to keep it out of the input plan, which is resent on every training step.
    broadcast_basis = SparkSession.active().sparkContext.broadcast(basis)

    @arrow_udf("array<double>")
    def project_signals(feature_lists: pa.Array) -> pa.Array:
        signals, valid_mask = _to_matrix(feature_lists, len(origin))
        return _scatter_with_nulls(
            _to_list_array((signals - origin) @ broadcast_basis.value.T), valid_mask
        )

    return project_signals(features)


def _affine_transform(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    # BLAS summation order depends on a row's position in the batch. einsum's does not, so equal
    # signals get bitwise-identical scores.
    return np.einsum("nj,kj->nk", inputs, np.ascontiguousarray(weights)) + bias


def _argmax_classes(scores: np.ndarray) -> np.ndarray:
    return scores.argmax(axis=1).astype(np.float64)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.nan_to_num(scores)
    with np.errstate(over="ignore"):
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _to_matrix(feature_lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite signals of length `width` as a float64 matrix, and a mask of their rows."""
    valid_mask = pc.list_value_length(feature_lists).fill_null(-1).to_numpy() == width
    samples = (
        feature_lists if valid_mask.all() else feature_lists.filter(valid_mask)
    ).flatten()
    signals = samples.to_numpy(zero_copy_only=False).reshape(-1, width)
    finite_mask = np.isfinite(signals).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return (
        np.asarray(
            signals if finite_mask.all() else signals[finite_mask], dtype=np.float64
        ),
        valid_mask,
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _scatter_with_nulls(values: pa.Array, mask: np.ndarray) -> pa.Array:
    """Scatter the values to the positions where `mask` is true, filling the rest with nulls."""
    return (
        values if mask.all() else values.take(pa.array(mask.cumsum() - 1, mask=~mask))
    )
