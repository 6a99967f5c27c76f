"""Test shared-pass training, normally used for large datasets, on small synthetic beats."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from pulsegrid.families import LOGISTIC, NETWORK, SVM, ParamGrid, GridPoint
from pulsegrid.training import softmax_models, training_set
from pulsegrid.training.conditioning import centred
from pulsegrid.training.estimators import fit_network
from pulsegrid.training.recordings import validate_by_recording
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.trainer import FitRequest, Trainer
from tests.made_up import TINY_SHAPE, make_beats_df, make_separable_beats

MLLIB_SETTINGS = TrainingSettings(shape=TINY_SHAPE)
SHARED_PASS_SETTINGS = replace(MLLIB_SETTINGS, shared_from_bytes=0)
BEATS = make_separable_beats([0, 0, 0, 1, 1, 2] * 25, noise=0.7)
SIGNALS = np.array([beat["features"] for beat in BEATS])
MAX_ITER_GRID = ParamGrid(max_iters=(4, 12))
# Pass budget for one fit: 12 iterations, the initial evaluation and a few line search retries.
# Two sequential fits would exceed it.
SINGLE_FIT_SIZE = 17


@pytest.fixture
def passes(monkeypatch) -> Mock:
    spy = Mock(wraps=softmax_models.sum_over_tiles)
    monkeypatch.setattr(softmax_models, "sum_over_tiles", spy)
    return spy


def make_trainer(
    spark, beats: list[dict] = BEATS, settings: TrainingSettings = SHARED_PASS_SETTINGS
) -> Trainer:
    return Trainer(make_beats_df(spark, beats).coalesce(1), settings)


def test_network_matches_mllib_at_each_max_iter_in_one_run(spark, passes):
    trainer = make_trainer(spark)
    shared_fits = trainer.fit_all(
        [FitRequest(NETWORK, point, held_out=0) for point in MAX_ITER_GRID.points()]
    )
    # MLlib averages per-block means, so use a single block to weight all beats equally.
    vectors_df, coordinates = trainer.data.vectors(centred, 0)
    params = {"seed": SHARED_PASS_SETTINGS.seed, "blockSize": len(BEATS)}
    mllib_fits = fit_network(
        vectors_df.coalesce(1),
        SHARED_PASS_SETTINGS.layers,
        MAX_ITER_GRID.max_iters,
        **params
    )
    for actual, expected in zip(shared_fits, mllib_fits, strict=True):
        scores = coordinates.restore(expected.model).scores(SIGNALS)
        assert actual.objectives[0] == pytest.approx(expected.objective, rel=1e-4)
        assert actual.model.scores(SIGNALS) == pytest.approx(scores, abs=1e-2)
    assert 0 < passes.call_count <= SINGLE_FIT_SIZE


def test_tiles_contain_each_beat_once_and_are_unpersisted_on_exit(spark):
    signal = array(*(col("id") * i + 1e9 for i in range(187)))
    beats_df = spark.range(9000).select(
        col("id").alias("beat_id"), signal.alias("features")
    )
    data = Trainer(beats_df.withColumn("label", col("beat_id") % 5.0)).data
    with data.tiles() as tiles_rdd:
        tiles, scales = tiles_rdd.collect(), data.scales()
    assert not tiles_rdd.is_cached
    ids = [
        z[1] * scales[part].deviation[1] + scales[part].mean[1]
        for _, part, _, z in tiles
    ]
    ids = np.rint(np.concatenate(ids) - 1e9)
    assert sorted(ids) == list(range(9000))
    assert np.array_equal(
        np.concatenate([labels for _, _, labels, _ in tiles]), ids % 5
    )


def test_shared_fits_are_independent_of_parallelism(spark, monkeypatch):
    weights = []
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        weights.append(
            make_trainer(spark).fit(NETWORK, GridPoint(max_iter=5)).model.hidden_weights
        )
    assert np.array_equal(*weights)


def test_folds_share_passes_without_data_leakage(spark, passes):
    requests = [FitRequest(NETWORK, GridPoint(max_iter=12), fold) for fold in range(5)]
    trainer = make_trainer(spark)
    before = trainer.fit_all(requests)
    assert 0 < passes.call_count <= SINGLE_FIT_SIZE
    outlier_id = trainer.data.beats.filter("fold = 2").agg(F.min("beat_id")).first()[0]
    modified_beats = [*BEATS]
    modified_beats[outlier_id] = modified_beats[outlier_id] | {
        "features": [3e38] * TINY_SHAPE.width
    }
    after = make_trainer(spark, modified_beats).fit_all(requests)
    is_unchanged = [
        np.array_equal(a.model.weights, b.model.weights) for a, b in zip(before, after)
    ]
    assert is_unchanged == [False, False, True, False, False]
    assert all(np.isfinite(fit.model.scores(SIGNALS)).all() for fit in after)


def test_lasso_path_converges_in_few_passes_on_correlated_features(spark, passes):
    correlated_signals = SIGNALS + 3 * SIGNALS[:, :1]
    beats = [
        beat | {"features": list(signal)}
        for beat, signal in zip(BEATS, correlated_signals)
    ]
    points = [
        GridPoint(1.0, 1.0, None, 500),
        GridPoint(0.01, 1.0, None, 500),
        GridPoint(0.1, 0.5),
    ]
    requests = [FitRequest(LOGISTIC, point) for point in points]
    shared_fits, mllib_fits = (
        make_trainer(spark, beats, settings).fit_all(requests)
        for settings in (SHARED_PASS_SETTINGS, MLLIB_SETTINGS)
    )
    for actual, expected in zip(shared_fits, mllib_fits, strict=True):
        assert actual.objectives == pytest.approx(expected.objectives, rel=1e-4)
        assert np.array_equal(actual.model.weights == 0, expected.model.weights == 0)
    assert 0 < passes.call_count <= 40


def test_recordings_are_held_out_without_copying_data_per_fit(spark, monkeypatch):
    monkeypatch.delattr(training_set.TrainingSet, "vectors")
    beats_df = make_beats_df(spark, make_separable_beats([0, 1, 2] * 20))
    result_df = validate_by_recording(
        beats_df.withColumn("record_id", col("beat_id") % 5), SHARED_PASS_SETTINGS
    )
    assert [(row.n, row.accuracy) for row in result_df.collect()] == [(12, 1.0)] * 15


def test_logistic_fits_match_mllib_with_missing_class_and_constant_feature(
    spark, passes
):
    beats = [beat | {"features": [*beat["features"][:3], 7.0]} for beat in BEATS]
    beats = [beat for beat in beats if beat["label"] != 1]
    requests = [FitRequest(LOGISTIC, GridPoint(reg_param)) for reg_param in (1.0, 0.0)]
    shared_fits, mllib_fits = (
        make_trainer(spark, beats, settings).fit_all(requests)
        for settings in (SHARED_PASS_SETTINGS, MLLIB_SETTINGS)
    )
    for actual, expected in zip(shared_fits, mllib_fits, strict=True):
        assert actual.objectives == pytest.approx(expected.objectives)
        assert actual.model.weights == pytest.approx(expected.model.weights, abs=1e-3)
        assert (
            not actual.model.weights[1].any() and not actual.model.weights[:, 3].any()
        )
    assert 0 < passes.call_count <= 25


def test_tiled_svm_matches_untiled_without_reconverting_beats(spark, monkeypatch):
    beats = [
        b | {"features": [b["features"][0] + 50, *b["features"][1:3], 0.0]}
        for b in BEATS
    ]
    requests = [
        FitRequest(SVM, GridPoint(reg), fold)
        for reg in (1.0, 0.0)
        for fold in (1, None)
    ]
    expected = make_trainer(spark, beats, MLLIB_SETTINGS).fit_all(requests)
    trainer = make_trainer(spark, beats)
    trainer.data.moments()
    monkeypatch.delattr(training_set.TrainingSet, "total")
    for tiled, untiled in zip(trainer.fit_all(requests), expected, strict=True):
        assert tiled.objectives == pytest.approx(untiled.objectives, rel=1e-5)
        assert tiled.model.weights == pytest.approx(untiled.model.weights, abs=1e-4)
