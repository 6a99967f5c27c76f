"""Log loss and its gradient over blocks of beats, for multiple softmax models at once."""

import sys
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower odds are lost to rounding next to the top class, and underflow would slow down the CPU.
_MIN_LOG_ODDS = -40


def compute_log_loss_sums(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    layer1: np.ndarray,
    layer2: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each model's total loss and its gradients with respect to `layer1` and `layer2`.

    A block is a (labels, inputs) pair. The inputs have one column per beat: the samples without
    trailing zero padding, followed by a constant 1. A layer has one matrix per model, with the bias
    in the last column. If `layer2` is empty, `layer1` outputs the class scores; otherwise it feeds
    sigmoid units.

    The first layers of all models are stacked into one matrix, because a single model has so few
    rows that BLAS takes longer to load the inputs than to multiply them.
    """
    (n_models, n_units, n_inputs), has_hidden_layer = layer1.shape, layer2.size > 0
    # sigmoid(z) = (tanh(z / 2) + 1) / 2. Fold everything except the tanh into the weights.
    gain = 0.5 if has_hidden_layer else 1.0
    tanh_to_sigmoid = np.eye(layer2.shape[2]) / 2
    tanh_to_sigmoid[:, -1] += 0.5
    stacked_weights = (gain * layer1).reshape(-1, n_inputs).astype(np.float32)
    output_weights = (layer2 @ tanh_to_sigmoid).astype(np.float32)

    losses, layer1_gradients, layer2_gradients = map(
        np.zeros, (n_models, stacked_weights.shape, layer2.shape)
    )
    for labels, inputs in blocks:
        n_features = len(inputs) - 1
        weights = np.concatenate(
            [stacked_weights[:, :n_features], stacked_weights[:, -1:]], axis=1
        )
        activations = (weights @ inputs).reshape(n_models, n_units, -1)
        if has_hidden_layer:
            hidden = np.empty((n_models, n_units + 1, len(labels)), np.float32)
            hidden[:, :-1], hidden[:, -1] = np.tanh(activations, out=activations), 1
            loss, layer2_deltas = _compute_loss_and_gradients(
                output_weights @ hidden, labels
            )
            layer2_gradients += layer2_deltas @ hidden.mT
            layer1_deltas = output_weights[:, :, :-1].mT @ layer2_deltas
            layer1_deltas *= np.subtract(
                1, np.square(activations, out=activations), out=activations
            )
        else:
            loss, layer1_deltas = _compute_loss_and_gradients(activations, labels)
        losses += loss
        block_gradients = layer1_deltas.reshape(len(stacked_weights), -1) @ inputs.T
        layer1_gradients[:, :n_features] += block_gradients[:, :-1]
        layer1_gradients[:, -1] += block_gradients[:, -1]
    return (
        losses,
        gain * layer1_gradients.reshape(layer1.shape),
        layer2_gradients @ tanh_to_sigmoid.T,
    )


def _compute_loss_and_gradients(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each model's total loss and its score gradients, overwriting `scores` in place."""
    n_models, n_classes, n_beats = scores.shape
    scores -= scores.max(axis=1, keepdims=True)
    true_class_scores = scores.reshape(n_models, -1).take(
        labels * n_beats + np.arange(n_beats), axis=1
    )
    probs = np.exp(np.maximum(scores, _MIN_LOG_ODDS, out=scores), out=scores)
    sum_exp = probs.sum(axis=1)
    probs *= 1 / sum_exp[:, None]
    probs -= (labels == np.arange(n_classes, dtype=labels.dtype)[:, None]).astype(
        probs.dtype
    )
    return (np.log(sum_exp) - true_class_scores).sum(axis=1, dtype=np.float64), probs
