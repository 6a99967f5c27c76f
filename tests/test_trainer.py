"""Trainer tests on small synthetic beats: MLlib parity, shared computation and edge cases."""

from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsegrid.families import MODEL_FAMILIES, LOGISTIC, NETWORK, SVM, GridPoint
from pulsegrid.functions.hinge import HingeSums, compute_hinge_sums
from pulsegrid.operators.array_sum import FAN_IN, MAX_COLLECT_BYTES, sum_over_batches
from pulsegrid.training import estimators, training_set
from pulsegrid.training.conditioning import centred
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.trainer import FitRequest, Trainer
from pulsegrid.training.training_set import VALIDATION_SET
from tests.compare import columns, softmax
from tests.made_up import TINY_SHAPE, make_beats_df, make_separable_beats

SETTINGS = TrainingSettings(shape=TINY_SHAPE)
OVERLAPPING_BEATS = make_separable_beats([0, 0, 0, 1, 1, 2] * 25, noise=0.7)
SIGNALS = np.array([beat["features"] for beat in OVERLAPPING_BEATS])
LABELS = np.array([beat["label"] for beat in OVERLAPPING_BEATS])


def make_trainer(
    spark, beats: list[dict], settings: TrainingSettings = SETTINGS
) -> Trainer:
    return Trainer(make_beats_df(spark, beats).coalesce(1), settings)


def vectorize_features(trainer: Trainer):
    return trainer.data.beats.withColumn("features", array_to_vector("features"))


def fit_each_family(trainer: Trainer) -> list:
    requests = [FitRequest(family, GridPoint(max_iter=20)) for family in MODEL_FAMILIES]
    return [fit.model for fit in trainer.fit_all(requests)]


@pytest.mark.parametrize("reg_param", [1.0, 0.0])
def test_svm_objective_is_no_worse_than_mllib(spark, reg_param):
    def compute_objective(weights: np.ndarray, bias: float) -> float:
        hinge = np.maximum(
            0, 1 - np.where(LABELS == 1, 1, -1) * (SIGNALS @ weights + bias)
        )
        return hinge.mean() + reg_param * SIGNALS.var(axis=0, ddof=1) @ weights**2 / 2

    trainer = make_trainer(spark, OVERLAPPING_BEATS)
    model, objectives = trainer.fit(SVM, GridPoint(reg_param))
    one_vs_rest_df = vectorize_features(trainer).withColumn(
        "label", (col("label") == 1).cast("double")
    )
    mllib_model = LinearSVC(regParam=reg_param, maxIter=30).fit(one_vs_rest_df)
    assert objectives[1] == pytest.approx(
        compute_objective(model.weights[1], model.bias[1])
    )
    assert objectives[1] <= 1.002 * compute_objective(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )


def test_svm_converges_to_minimum_at_hinge_point(spark):
    # After standardisation, the nine identical beats are sqrt(187 * 10) away from the tenth. The
    # optimal hyperplane puts all ten exactly on its margin.
    beats = [
        {"beat_id": i, "features": [i // 9] * 187, "label": i // 9} for i in range(10)
    ]
    fit = make_trainer(spark, beats, TrainingSettings()).fit(
        SVM, GridPoint(reg_param=1.0)
    )
    assert fit.objectives[1] == pytest.approx(2 / (187 * 10), rel=2e-3)


@pytest.mark.parametrize("held_out", [2, VALIDATION_SET])
def test_held_out_beats_do_not_leak_into_training(spark, held_out):
    def fit_and_score(beats: list[dict]) -> list[np.ndarray]:
        requests = [
            FitRequest(f, GridPoint(1.0, max_iter=10), held_out) for f in MODEL_FAMILIES
        ]
        requests.append(FitRequest(LOGISTIC, GridPoint(0.0, max_iter=10), held_out))
        fits = make_trainer(spark, beats, settings).fit_all(requests)
        return [fit.model.scores(SIGNALS) for fit in fits]

    settings = TrainingSettings(TINY_SHAPE, train_ratio=0.7)
    data = make_trainer(spark, OVERLAPPING_BEATS, settings).data
    held_out_id = (
        data.beats.filter(data.is_held_out(held_out)).agg(F.min("beat_id")).first()[0]
    )
    perturbed = [*OVERLAPPING_BEATS]
    perturbed[held_out_id] = perturbed[held_out_id] | {
        "features": [100.0] * TINY_SHAPE.width
    }
    assert np.array_equal(fit_and_score(OVERLAPPING_BEATS), fit_and_score(perturbed))


def test_regularised_candidate_matches_direct_fit_on_training_folds(spark):
    trainer = make_trainer(spark, OVERLAPPING_BEATS)
    (cv_fit,) = trainer.fit_all([FitRequest(SVM, GridPoint(1.0), held_out=2)])
    direct_fit = Trainer(trainer.data.beats.filter("fold != 2"), SETTINGS).fit(
        SVM, GridPoint(1.0)
    )
    assert cv_fit.objectives == pytest.approx(direct_fit.objectives, rel=1e-5)
    assert cv_fit.objectives != pytest.approx(
        trainer.fit(SVM, GridPoint(1.0)).objectives, rel=1e-2
    )


def test_hinge_derivatives_match_finite_differences():
    targets = np.random.default_rng(1).choice([-1.0, 0.0, 1.0], (1, len(SIGNALS)))

    def evaluate(weights: np.ndarray) -> HingeSums:
        sums = compute_hinge_sums(SIGNALS, targets, weights[None], np.array([0.8]))
        return HingeSums(*(values[0] for values in sums))

    weights = np.array([0.3, -0.2, 0.5, 0.1])
    steps = np.eye(4) * 1e-6
    base = evaluate(weights)
    perturbed = [evaluate(weights + step) for step in steps]
    numeric_gradients = (
        np.array([result.smooth - base.smooth for result in perturbed]) / 1e-6
    )
    numeric_hessian = (
        np.array([result.gradients[0] - base.gradients[0] for result in perturbed])
        / 1e-6
    )
    assert base.gradients == pytest.approx(numeric_gradients.T, abs=1e-3)
    assert base.curvature == pytest.approx(
        numeric_hessian[np.triu_indices(4)], abs=1e-3
    )


def test_tree_aggregation_merges_many_partial_sums(spark):
    def count_and_sum(batch):
        return len(batch), batch["id"].to_numpy().sum()

    df = spark.range(0, 30, numPartitions=FAN_IN + 8)
    totals = sum_over_batches(df, count_and_sum, FAN_IN + 8, MAX_COLLECT_BYTES)
    assert list(totals) == [30, sum(range(30))]


def test_moments_are_stable_with_large_offset_and_constant_feature(spark):
    signals = (
        (SIGNALS * [1, 0, 1, 1] + [1e6, 0.1, 0, 0]).astype("float32").astype(float)
    )
    beats = [
        beat | {"features": list(signal)}
        for beat, signal in zip(OVERLAPPING_BEATS, signals)
    ]
    moments = make_trainer(spark, beats).data.moments()
    assert moments.mean == pytest.approx(signals.mean(axis=0), rel=1e-12)
    assert moments.covariance == pytest.approx(np.cov(signals.T), rel=1e-10)
    assert moments.deviation[1] == 0


def test_unpacked_network_matches_mllib_predictions(spark):
    train_df = vectorize_features(make_trainer(spark, OVERLAPPING_BEATS))
    layers = SETTINGS.layers
    short_fit, long_fit = estimators.fit_network(train_df, layers, [5, 12], seed=3)
    mllib_model = MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=5, seed=3
    ).fit(train_df)
    scored_df = mllib_model.transform(train_df).select(
        "beat_id", vector_to_array("probability").alias("p")
    )
    assert softmax(short_fit.model.scores(SIGNALS)) == pytest.approx(
        *columns(scored_df, "beat_id", "p")
    )
    assert (short_fit.iterations, long_fit.iterations) == (5, 12)
    assert long_fit.objective < short_fit.objective


def test_restarted_trainer_reuses_completed_fits(spark, tmp_path, monkeypatch):
    beats_df = make_beats_df(spark, OVERLAPPING_BEATS)
    original_models = fit_each_family(Trainer(beats_df, SETTINGS, f"{tmp_path}/fits"))
    for data_accessor in ("total", "vectors"):
        monkeypatch.delattr(training_set.TrainingSet, data_accessor)
    restored_models = fit_each_family(Trainer(beats_df, SETTINGS, f"{tmp_path}/fits"))
    for original, restored in zip(original_models, restored_models, strict=True):
        assert np.array_equal(original.scores(SIGNALS), restored.scores(SIGNALS))


def test_max_iter_stops_svm_training_early(spark):
    requests = [FitRequest(SVM, GridPoint(max_iter=limit)) for limit in (0, 1, 100)]
    fits = make_trainer(spark, OVERLAPPING_BEATS).fit_all(requests)
    initial_loss, one_step_loss, final_loss = (fit.objectives[0] for fit in fits)
    assert initial_loss == 1 > one_step_loss > final_loss


@pytest.mark.parametrize(
    "labels", [[0, 2] * 20, [1] * 12, [2, 0, 1]], ids=["gap", "one", "few"]
)
def test_training_handles_missing_classes_and_tiny_datasets(spark, labels):
    beats = make_separable_beats(labels)
    signals = np.array([beat["features"] for beat in beats])
    for model in fit_each_family(make_trainer(spark, beats)):
        scores = model.scores(signals)
        assert np.isfinite(scores).all() and scores.argmax(axis=1).tolist() == labels


@pytest.mark.parametrize(
    "labels", [[0, 1] * 10, [1, 1, 2] * 10], ids=["even", "uneven"]
)
def test_models_predict_a_most_frequent_class_for_identical_beats(spark, labels):
    beats = [
        beat | {"features": [0.5] * TINY_SHAPE.width}
        for beat in make_separable_beats(labels)
    ]
    for model in fit_each_family(make_trainer(spark, beats)):
        prediction = model.scores(np.full((1, TINY_SHAPE.width), 0.5)).argmax()
        assert labels.count(prediction) == max(Counter(labels).values())


def test_network_fit_is_independent_of_row_order(spark):
    dfs = make_beats_df(spark, OVERLAPPING_BEATS), make_beats_df(
        spark, OVERLAPPING_BEATS[::-1]
    ).repartition(3)
    first, second = (
        Trainer(df, SETTINGS).fit(NETWORK, GridPoint(max_iter=15)) for df in dfs
    )
    assert np.array_equal(first.model.hidden_weights, second.model.hidden_weights)


def test_network_fit_is_identical_standalone_in_grid_and_after_resume(spark, tmp_path):
    def fit_and_get_last_weights(
        max_iters: list[int], fits_dir: str | None = None
    ) -> np.ndarray:
        requests = [
            FitRequest(NETWORK, GridPoint(max_iter=limit), held_out=0)
            for limit in max_iters
        ]
        trainer = Trainer(make_beats_df(spark, OVERLAPPING_BEATS), SETTINGS, fits_dir)
        return trainer.fit_all(requests)[-1].model.hidden_weights

    fit_and_get_last_weights([5], f"{tmp_path}/fits")
    standalone = fit_and_get_last_weights([15])
    in_grid = fit_and_get_last_weights([5, 15])
    resumed = fit_and_get_last_weights([5, 15], f"{tmp_path}/fits")
    assert np.array_equal(standalone, in_grid) and np.array_equal(standalone, resumed)


def test_fits_are_independent_of_core_count_and_use_multiple_partitions(
    spark, monkeypatch
):
    scores = []
    for n_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        trainer = make_trainer(spark, OVERLAPPING_BEATS)
        assert trainer.data.vectors(centred, 0)[0].rdd.getNumPartitions() == 2
        scores.append([model.scores(SIGNALS) for model in fit_each_family(trainer)])
    assert np.array_equal(*scores)


@pytest.mark.parametrize("n_beats", [2, 5, 9])
def test_folds_and_splits_are_non_empty_given_enough_beats(spark, n_beats):
    beats = make_trainer(spark, OVERLAPPING_BEATS[:n_beats]).data.beats.collect()
    assert {beat.fold for beat in beats} == set(range(min(n_beats, 5)))
    assert {beat.validates for beat in beats} == {True, False}


@pytest.mark.parametrize(
    "setting",
    [
        {"test_share": 0},
        {"test_share": float("nan")},
        {"train_ratio": 1},
        {"n_folds": 1},
    ],
)
def test_invalid_split_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        TrainingSettings(**setting)
