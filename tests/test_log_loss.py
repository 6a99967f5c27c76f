"""Tests for log loss batched across multiple models, using synthetic beats."""

import numpy as np
import pytest

from pulsegrid.functions.log_loss import compute_log_loss_sums

RNG = np.random.default_rng(0)
LABELS = RNG.integers(0, 5, 300, dtype=np.int32)
INPUTS = np.vstack([RNG.normal(size=(187, 300)), np.ones(300)]).astype(np.float32)
NETWORK_WEIGHTS = RNG.normal(size=(6, 8, 188)) / 10, RNG.normal(size=(6, 5, 9))
LOGISTIC_WEIGHTS = RNG.normal(size=(6, 5, 188)) / 10, np.empty((6, 0, 1))

parametrize_families = pytest.mark.parametrize(
    "layers", [NETWORK_WEIGHTS, LOGISTIC_WEIGHTS], ids=["network", "logistic"]
)


def compute_reference_losses(
    first_layer: np.ndarray, second_layer: np.ndarray
) -> np.ndarray:
    scores = first_layer @ INPUTS
    if second_layer.size:
        scores = (
            second_layer[:, :, :-1] @ (1 / (1 + np.exp(-scores)))
            + second_layer[:, :, -1:]
        )
    true_class_scores = scores[:, LABELS, np.arange(len(LABELS))]
    return (np.log(np.exp(scores).sum(axis=1)) - true_class_scores).sum(axis=1)


@parametrize_families
def test_computes_all_losses_and_gradients_with_two_matmuls_per_tile(layers):
    class UfuncSpy(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands):
            operand_ndims.append([operand.ndim for operand in operands])
            return getattr(ufunc, method)(*map(np.asarray, operands))

    operand_ndims = []
    losses, *gradients = compute_log_loss_sums(
        [(LABELS, INPUTS.view(UfuncSpy))], *layers
    )
    assert operand_ndims == [[2, 2], [2, 2]]
    assert losses == pytest.approx(compute_reference_losses(*layers), rel=1e-6)
    deltas = [RNG.normal(size=layer.shape) for layer in layers]
    perturbed_losses = compute_reference_losses(
        *(layer + 1e-8 * delta for layer, delta in zip(layers, deltas))
    )
    derivatives = sum(
        (grad * delta).sum(axis=(1, 2)) for grad, delta in zip(gradients, deltas)
    )
    assert derivatives == pytest.approx(
        (perturbed_losses - compute_reference_losses(*layers)) / 1e-8, abs=1e-2
    )
