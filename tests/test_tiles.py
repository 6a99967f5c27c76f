"""Tests for tile layout and the cost of a pass over the tiles, using synthetic beats."""

import gc

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sequence, transform, when

from pulsegrid.families import LOGISTIC, NETWORK, GridPoint
from pulsegrid.operators.tiles import sum_over_tiles
from pulsegrid.training import training_set
from pulsegrid.training.settings import TrainingSettings
from pulsegrid.training.trainer import Trainer
from tests.compare import softmax


@pytest.fixture(scope="module")
def padded(spark) -> Trainer:
    """Return a trainer on zero-padded beats of 0 to 60 samples, plus a few with the full 187."""
    length = when(col("id") % 100 == 0, 187).otherwise(col("id") % 5 * 15)

    def make_sample(index):
        return when(index < length, pmod(F.hash("id", index), 1000) / 1000).otherwise(0)

    signal = transform(sequence(lit(0), lit(186)), make_sample).cast("array<float>")
    columns = {"beat_id": col("id"), "features": signal, "label": col("id") % 5.0}
    return Trainer(
        spark.range(30_000).withColumns(columns), TrainingSettings(n_folds=2)
    )


def collect_signals_and_labels(trainer: Trainer) -> tuple[np.ndarray, np.ndarray]:
    beats = trainer.data.beats.toArrow()
    signals = np.stack(beats["features"].to_numpy()).astype(float)
    return signals, beats["label"].to_numpy().astype(int)


def test_tiles_trim_padding_without_losing_samples(padded):
    signals, labels = collect_signals_and_labels(padded)
    with padded.data.tiles() as tiles:
        inputs = [tile[-1][:-1] for tile in tiles.collect()]
        fits = [
            padded.fit(family, GridPoint(max_iter=3)) for family in (LOGISTIC, NETWORK)
        ]
    assert sum(matrix.size for matrix in inputs) < signals.size / 2
    assert sum(map(np.count_nonzero, inputs)) == np.count_nonzero(signals)
    for model, objectives in fits:
        true_class_probs = softmax(model.scores(signals))[
            np.arange(len(labels)), labels
        ]
        assert objectives[0] == pytest.approx(
            -np.log(true_class_probs).mean(), rel=1e-5
        )


def test_task_yields_partial_sum_without_waiting_for_end_of_input(padded, monkeypatch):
    def yield_then_time_out(partition):
        yield from partition
        raise TimeoutError("made up for the test")

    def collect_first_per_partition(rdd):
        return original_collect(rdd.mapPartitions(lambda partition: [next(partition)]))

    def count_beats(_, tile_group):
        return sum(len(labels) for labels, _ in tile_group)

    original_collect = RDD.collect
    monkeypatch.setattr(RDD, "collect", collect_first_per_partition)
    with padded.data.tiles() as tiles:
        assert (
            sum_over_tiles(tiles.mapPartitions(yield_then_time_out), count_beats)
            == 30_000
        )


def test_worker_gc_skips_library_objects_between_passes(padded):
    with padded.data.tiles() as tiles:
        n_calls, n_objects = sum_over_tiles(
            tiles, lambda *_: np.array([1, len(gc.get_objects())])
        )
    assert n_objects / n_calls < 15_000


def test_partitions_are_balanced_across_cores(padded, monkeypatch):
    monkeypatch.setattr(training_set, "_MOST_BYTES_PER_PARTITION", 5 * 2**20)
    data = Trainer(padded.data.beats).data
    for n_cores in (4, 6):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with data.tiles() as tiles:
            partition_sizes = (
                tiles.map(lambda tile: len(tile[2])).glom().map(sum).collect()
            )
        assert (
            sum(partition_sizes) == 30_000
            and max(partition_sizes) < 1.1 * 30_000 / n_cores
        )


def test_tiles_are_fully_cached_before_first_pass(padded, spark):
    with padded.data.tiles() as tiles:
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        n_cached = sum(
            info.numCachedPartitions() for info in rdd_infos if info.id() == tiles.id()
        )
        assert n_cached == tiles.getNumPartitions()
