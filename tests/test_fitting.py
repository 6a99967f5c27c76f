"""Test single fits on realistic beats for held-out quality and against brute-force objectives."""

import numpy as np
import pytest

from pulsegrid.families import MODEL_FAMILIES
from pulsegrid.plans import fitting
from pulsegrid.sources.model_store import ARRAY_COLUMNS, ModelStore
from tests import made_up
from tests.compare import columns, reference_f1, softmax, load_usable_arrays


@pytest.fixture(scope="module")
def beats(spark, sample_warehouse) -> tuple[np.ndarray, ...]:
    return load_usable_arrays(sample_warehouse)


def standardise(features: np.ndarray) -> np.ndarray:
    std = features.std(axis=0, ddof=1)
    return (features - features.mean(axis=0)) / np.where(std > 0, std, np.inf)


def log_loss(scores: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(softmax(scores)[np.arange(len(labels)), labels]).mean()


def min_logistic_objective(features, labels, l1: float, l2: float) -> float:
    """Minimise the objective by accelerated proximal gradient descent on standardised features."""
    inputs = np.column_stack([standardise(features), np.ones(len(labels))])
    targets = np.eye(5)[labels]
    penalty_mask = np.append(np.ones(187), 0)[:, None]
    step_size = 1 / (np.linalg.norm(inputs, 2) ** 2 / len(labels) / 2 + l2)
    weights = lookahead = np.zeros((188, 5))
    for step in range(600):
        gradient = inputs.T @ (softmax(inputs @ lookahead) - targets) / len(labels)
        updated = lookahead - step_size * (gradient + l2 * penalty_mask * lookahead)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    penalty = (penalty_mask * (l1 * np.abs(weights) + l2 * weights**2 / 2)).sum()
    return log_loss(inputs @ weights, labels) + penalty


def hinge_objective_lower_bound(features: np.ndarray, signs: np.ndarray) -> float:
    """Compute a lower bound on the SVM objective by projected gradient ascent on the dual."""
    signed_features = standardise(features) * signs[:, None]
    step_size = len(signs) / np.linalg.norm(signed_features, 2) ** 2
    duals = lookahead = np.zeros(len(signs))
    for step in range(300):
        updated = lookahead + step_size * (
            1 - signed_features @ (lookahead @ signed_features) / len(signs)
        )
        low, high = -10.0, 10.0
        while high - low > 1e-10:
            mid = (low + high) / 2
            projected = np.clip(updated - mid * signs, 0, 1)
            low, high = (mid, high) if projected @ signs > 0 else (low, mid)
        duals, lookahead = projected, projected + step / (step + 3) * (
            projected - duals
        )
    return duals.mean() - np.sum((duals @ signed_features / len(signs)) ** 2) / 2


@pytest.mark.parametrize(
    "query, link",
    [
        (fitting.logistic_fit_predict, softmax),
        (fitting.svm_fit_predict, np.asarray),
        (fitting.network_fit_predict, softmax),
    ],
)
def test_saved_model_meets_f1_threshold_on_held_out_beats(
    spark, sample_warehouse, beats, tmp_path, query, link
):
    result_df = query(spark, sample_warehouse, str(tmp_path))
    ids, split, labels, scores, predictions = columns(
        result_df, "beat_id", *result_df.columns
    )
    usable_ids, features, usable_labels = beats
    assert np.array_equal(ids, usable_ids) and np.array_equal(labels, usable_labels)
    saved_model = ModelStore(spark, f"{tmp_path}/models").newest().classifier
    assert np.allclose(scores, link(saved_model.scores(features)))
    assert np.array_equal(predictions, scores.argmax(axis=1))
    assert reference_f1(labels[split == "test"], predictions[split == "test"]) >= 0.85


@pytest.mark.parametrize(
    "query, reg_params, l2, slack",
    [
        (fitting.logistic_ridge_weights, [0.0], 1.0, 1.001),
        (fitting.logistic_lasso_path, [1.0, 0.1, 0.01], 0.0, 1.002),
    ],
)
def test_logistic_weights_minimise_objective(
    spark, sample_warehouse, beats, query, reg_params, l2, slack
):
    _, features, labels = beats
    result_df = query(spark, sample_warehouse)
    for l1 in reg_params:
        model_df = result_df.filter(f"reg_param = {l1}") if l1 else result_df
        weights, bias, objectives = columns(
            model_df, "label", "weights", "bias", "objective"
        )
        scaled_weights = weights * features.std(axis=0, ddof=1)
        penalty = l1 * np.abs(scaled_weights).sum() + l2 * (scaled_weights**2).sum() / 2
        assert objectives == pytest.approx(
            log_loss(features @ weights.T + bias, labels) + penalty
        )
        assert objectives[0] <= slack * min_logistic_objective(features, labels, l1, l2)
        assert bias.sum() == pytest.approx(0, abs=1e-9)
        assert weights.any() == (l1 < 1)


def test_svm_weights_minimise_objective(spark, warehouse):
    _, features, labels = load_usable_arrays(warehouse)
    hyperplanes = fitting.svm_ridge_weights(spark, warehouse).collect()
    assert {row.label: row.n for row in hyperplanes} == dict(
        zip(*np.unique_counts(labels))
    )
    for label, _, bias, weights, objective in hyperplanes:
        signs = np.where(labels == label, 1.0, -1.0)
        variance = features.var(axis=0, ddof=1)
        hinge = np.maximum(0, 1 - signs * (features @ weights + bias))
        assert objective == pytest.approx(
            hinge.mean() + variance @ np.square(weights) / 2
        )
        assert objective <= 1.005 * hinge_objective_lower_bound(features, signs)
        assert not np.array(weights)[np.ptp(features, axis=0) == 0].any()


def test_exported_network_reproduces_reported_loss(
    spark, sample_warehouse, beats, tmp_path
):
    _, features, labels = beats
    (export,) = fitting.network_fit_weights(
        spark, sample_warehouse, str(tmp_path)
    ).collect()
    hidden = 1 / (
        1 + np.exp(-features @ np.transpose(export.hidden_weights) - export.hidden_bias)
    )
    scores = hidden @ np.transpose(export.weights) + export.bias
    assert export.n == len(labels)
    assert export.loss == pytest.approx(log_loss(scores, labels)) and export.loss <= 0.4
    assert export.accuracy == pytest.approx(np.mean(scores.argmax(axis=1) == labels))
    saved_model = ModelStore(spark, f"{tmp_path}/models").newest().classifier
    assert all(
        np.array_equal(getattr(saved_model, name), export[name])
        for name in ARRAY_COLUMNS
    )


def test_infers_width_and_classes_from_data(spark, tmp_path):
    label_map = {0.0: -3, 1.0: 4, 2.0: 90}
    vectors = [
        {
            "vec_id": beat["beat_id"],
            "embedding": beat["features"],
            "label": label_map[beat["label"]],
        }
        for beat in made_up.make_separable_beats([0, 1, 2] * 10)
    ]
    invalid_vectors = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0], [made_up.NAN] * 4]
    vectors += [
        {"vec_id": -i, "embedding": v, "label": 7}
        for i, v in enumerate(invalid_vectors, 1)
    ]
    vectors += [{"vec_id": 99, "embedding": [1.0] * 4, "label": None}]
    data_dir = made_up.write_warehouse(tmp_path, {"embeddings": vectors})
    rows = fitting.fit_other_signal_shape(spark, data_dir).collect()
    assert len({(row.family, row.vec_id) for row in rows}) == len(rows) == 3 * 30
    assert all(
        (row.width, row.n_classes, row.prediction) == (4, 3, row.label) for row in rows
    )


def test_fits_on_other_signals_outperform_majority_baseline(spark, sample_warehouse):
    result_df = fitting.fit_other_signal_shape(spark, sample_warehouse)
    families, labels, predictions = columns(
        result_df, "vec_id", "family", "label", "prediction"
    )
    baseline_accuracy = np.unique_counts(labels).counts.max() / len(labels)
    for family in MODEL_FAMILIES:
        assert np.mean((labels == predictions)[families == family]) > baseline_accuracy


@pytest.mark.parametrize(
    "query",
    [
        fitting.svm_fit_predict,
        fitting.network_fit_predict,
        fitting.logistic_lasso_path,
        fitting.svm_ridge_weights,
        fitting.network_fit_weights,
        fitting.fit_other_signal_shape,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_warehouse, query):
    assert query(spark, empty_warehouse).collect() == []
