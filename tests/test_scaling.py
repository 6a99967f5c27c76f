"""Tests for cluster scalability: efficient plans, no hot-key skew, and safe task retries."""

import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from pulsegrid.families import MODEL_FAMILIES, LOGISTIC, SVM, GridPoint
from pulsegrid.operators.metrics import confusion_counts
from pulsegrid.plans import archive, deliveries, evaluation, saved_models, search_log
from pulsegrid.training import training_set
from pulsegrid.training.conditioning import centred
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.trainer import FitRequest, Trainer
from tests.made_up import TINY_SHAPE, make_beats_df, make_separable_beats


@pytest.fixture(scope="module")
def large(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan_of(large, sample_warehouse, capsys):
    def explain(query) -> str:
        query(large, sample_warehouse).explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|BroadcastExchange|BatchEvalPython", plan)
        return plan

    return explain


@pytest.mark.parametrize(
    "query",
    [
        deliveries.csv_positional_scan,
        deliveries.assemble_features_and_label,
        archive.validation_split,
        archive.kfold_split,
        saved_models.score_beats_network,
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        search_log.pending_fits,
        search_log.fold_missing_classes,
        search_log.holdout_grid_choice,
        search_log.kfold_grid_choice,
        search_log.best_params_report,
        search_log.champion_choice,
        search_log.validation_test_gap,
        evaluation.class_frequency_per_search,
        evaluation.per_class_scores,
        evaluation.confusion_cells,
        evaluation.confusion_matrix_wide,
        evaluation.recording_scores,
        evaluation.f1_bootstrap_spread,
    ],
)
def test_prediction_logs_are_aggregated_before_any_shuffle_or_join(plan_of, query):
    *fragments_above_scans, _ = re.split(
        r"FileScan parquet \[[^\]]*(?:label|fold)#", plan_of(query)
    )
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        assert re.findall("Aggregate|Exchange|Join|Window", fragment)[-1] == "Aggregate"


def test_lines_are_split_once_and_sent_to_python_once(plan_of):
    plan = plan_of(saved_models.csv_to_confusion)
    assert plan.count("split(") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [saved_models.saved_model_leaderboard, saved_models.saved_model_calibration],
)
def test_multiple_models_share_one_scan(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_recording_scores_prunes_features_column(plan_of):
    assert "features" not in plan_of(evaluation.recording_scores)


def test_fold_coverage_scans_prediction_log_once(plan_of):
    plan = plan_of(search_log.fold_missing_classes)
    assert len(re.findall(r"FileScan parquet \[[^\]]*label#", plan)) == 1


def test_trainer_reads_once_checkpoints_once_and_scales_features_in_jvm(
    spark, monkeypatch, capsys
):
    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    n_read = spark.sparkContext.accumulator(0)
    checkpoint_spy = Mock(wraps=training_set.checkpoint)
    monkeypatch.setattr(training_set, "checkpoint", checkpoint_spy)
    beats_df = make_beats_df(spark, make_separable_beats([0, 1, 2] * 10))
    trainer = Trainer(
        beats_df.mapInArrow(count_rows, beats_df.schema), TrainingSettings(TINY_SHAPE)
    )
    trainer.fit_all(
        [FitRequest(family, GridPoint(max_iter=2), 1) for family in MODEL_FAMILIES]
    )
    trainer.data.vectors(centred, 1)[0].explain()
    assert (n_read.value, checkpoint_spy.call_count) == (30, 1)
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_trainer_shuffles_beats_without_caching_in_executor_memory(spark, monkeypatch):
    def get_in_memory_rdd_ids() -> set[int]:
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id() for info in rdd_infos if info.storageLevel().useMemory()}

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        new_rdd_ids.append(get_in_memory_rdd_ids() - initial_rdd_ids)
        return checkpointed_df

    new_rdd_ids = []
    initial_rdd_ids = get_in_memory_rdd_ids()
    checkpoint = training_set.checkpoint
    monkeypatch.setattr(training_set, "checkpoint", checkpoint_spy)
    beats_df = make_beats_df(spark, make_separable_beats([0, 1, 2] * 10) * 2)
    data = Trainer(beats_df, TrainingSettings(TINY_SHAPE)).data
    cols = ["beat_id", "features", "label"]
    assert new_rdd_ids == [set()]
    assert sorted(data.beats.select(cols).collect()) == sorted(
        beats_df.select(cols).collect()
    )


def test_known_row_count_gives_same_partitioning_without_spooling(spark, monkeypatch):
    beats_df = make_beats_df(spark, make_separable_beats([0, 1, 2] * 10) * 2)
    settings = TrainingSettings(TINY_SHAPE)
    expected = Trainer(beats_df, settings).data.beats.rdd.glom().collect()
    monkeypatch.delattr(training_set, "spooled")
    assert (
        Trainer(beats_df, settings, n_beats=60).data.beats.rdd.glom().collect()
        == expected
    )
    assert Trainer(beats_df, settings, n_beats=7).data.n_beats == 60


def test_fits_are_unaffected_by_task_retries(spark):
    def fail_first_attempts(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made up for the test")

    def fit(df):
        trainer = Trainer(df, TrainingSettings(TINY_SHAPE))
        return trainer.fit_all([FitRequest(LOGISTIC), FitRequest(SVM)])

    beats_df = make_beats_df(
        spark, make_separable_beats([0, 1, 2] * 30, noise=0.8)
    ).coalesce(3)
    baseline_fits = fit(beats_df)
    retried_fits = fit(beats_df.mapInArrow(fail_first_attempts, beats_df.schema))
    for baseline, retried in zip(baseline_fits, retried_fits, strict=True):
        assert np.allclose(baseline.model.weights, retried.model.weights, atol=1e-3)
