"""Wrappers for MLlib's logistic regression and MLP that return fitted models as NumPy arrays.

Each fit function takes a DataFrame with `features` and `label` columns, iteration limits and MLlib
parameters. It yields one solution per limit, in ascending order, and stops on convergence.
Each limit is fitted from scratch, so its model does not depend on the other limits requested.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, array_repeat, col, lit

from pulsegrid.families import LOGISTIC, NETWORK
from pulsegrid.functions.inference import Classifier

LayerSizes = tuple[int, int, int]


@dataclass(frozen=True)
class Solution:
    """Result of an optimiser run that used `iterations` out of at most `max_iter` iterations."""

    model: Classifier
    objective: float
    iterations: int
    max_iter: int

    @property
    def converged(self) -> bool:
        return self.iterations < self.max_iter

    def answers(self, max_iter: int) -> bool:
        """Return whether a run with the given iteration limit would produce this same solution."""
        return max_iter == self.max_iter or (
            self.converged and self.iterations < max_iter
        )


def fit_softmax(
    train_df: DataFrame,
    classes: Sequence[int],
    iteration_limits: Collection[int],
    **params
) -> Iterator[Solution]:
    """Fit multinomial logistic regression, with one row of weights per observed class."""
    class_index = array_position(lit(list(classes)), col("label").cast("int")) - 1.0
    estimator = LogisticRegression(family="multinomial", **params)
    for max_iter in sorted(iteration_limits):
        mllib_model = estimator.setMaxIter(max_iter).fit(
            train_df.withColumn("label", class_index)
        )
        weights = mllib_model.coefficientMatrix.toArray()
        bias = mllib_model.interceptVector.toArray()
        model = Classifier(LOGISTIC, weights, bias)
        solution = _build_solution(
            model, mllib_model.summary.objectiveHistory, max_iter
        )
        yield solution
        if solution.converged:
            return


def fit_network(
    train_df: DataFrame, layers: LayerSizes, iteration_limits: Collection[int], **params
) -> Iterator[Solution]:
    """Fit a multilayer perceptron with one sigmoid hidden layer."""
    estimator = MultilayerPerceptronClassifier(layers=list(layers), **params)
    for max_iter in sorted(iteration_limits):
        mllib_model = estimator.setMaxIter(max_iter).fit(train_df)
        model = _unpack_weights(mllib_model.weights.toArray(), layers)
        solution = _build_solution(
            model, mllib_model.summary().objectiveHistory, max_iter
        )
        yield solution
        if solution.converged:
            return


def initialise_network(
    spark: SparkSession, layers: LayerSizes, seed: int
) -> Classifier:
    """Return the random initial weights of `fit_network`, which do not depend on the data."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), layers[0]))
    dummy_df = spark.range(0, 1, 1, 1).select(
        lit(0.0).alias("label"), zero_vector.alias("features")
    )
    estimator = MultilayerPerceptronClassifier(
        layers=list(layers), seed=seed, maxIter=0
    )
    return _unpack_weights(estimator.fit(dummy_df).weights.toArray(), layers)


def _unpack_weights(flat_weights: np.ndarray, layers: LayerSizes) -> Classifier:
    """Unpack MLlib's flat vector, which holds each layer's column-major weights, then biases."""
    n_inputs, n_hidden, n_outputs = layers
    split_indices = np.cumsum([n_inputs * n_hidden, n_hidden, n_hidden * n_outputs])
    hidden_weights, hidden_bias, weights, bias = np.split(flat_weights, split_indices)
    return Classifier(
        NETWORK,
        weights.reshape(n_hidden, n_outputs).T,
        bias,
        hidden_weights.reshape(n_inputs, n_hidden).T,
        hidden_bias,
    )


def _build_solution(
    model: Classifier, objective_history: list[float], max_iter: int
) -> Solution:
    return Solution(model, objective_history[-1], len(objective_history) - 1, max_iter)
