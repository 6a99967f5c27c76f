"""Test that random splits have the expected fractions and depend only on the beat and the seed."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from pulsegrid.operators import splits
from pulsegrid.plans import archive
from pulsegrid.sources.tables import read_table, table_path
from tests.compare import columns, load_usable_arrays

SPLIT_FRACTIONS = {
    archive.holdout_split: {"train": 0.9, "test": 0.1},
    archive.validation_split: {"fit": 0.72, "validation": 0.18, "test": 0.1},
    archive.kfold_split: {None: 0.1} | dict.fromkeys(range(5), 0.18),
}
parametrize_splits = pytest.mark.parametrize(
    "split", SPLIT_FRACTIONS, ids=lambda split: split.__name__
)


def is_within_sampling_tolerance(count: int, total: int, fraction: float) -> bool:
    return (
        abs(count - fraction * total)
        <= 5 * math.sqrt(fraction * (1 - fraction) * total) + 1
    )


@parametrize_splits
def test_each_class_matches_expected_split_fractions(spark, warehouse, split):
    result_df = split(spark, warehouse)
    ids, labels, assignments = columns(result_df, "beat_id", *result_df.columns)
    usable_ids, _, usable_labels = load_usable_arrays(warehouse)
    assert np.array_equal(ids, usable_ids) and np.array_equal(labels, usable_labels)
    assert set(assignments) == set(SPLIT_FRACTIONS[split])
    for group in (
        assignments,
        *(assignments[labels == label] for label in set(labels)),
    ):
        for subset, fraction in SPLIT_FRACTIONS[split].items():
            assert is_within_sampling_tolerance(
                list(group).count(subset), len(group), fraction
            )


@parametrize_splits
def test_split_is_independent_of_row_order_and_partitioning(
    spark, hostile_warehouse, tmp_path, split
):
    beats_df = (
        read_table(spark, hostile_warehouse, "beats").orderBy(rand(3)).repartition(7)
    )
    beats_df.write.parquet(table_path(str(tmp_path), "beats"))
    original_df, shuffled_df = (
        split(spark, data_dir) for data_dir in (hostile_warehouse, str(tmp_path))
    )
    assert set(original_df.collect()) == set(shuffled_df.collect())


def test_writes_train_and_test_sets_with_features(spark, hostile_warehouse, tmp_path):
    result_df = archive.holdout_split(spark, hostile_warehouse, str(tmp_path))
    (assignments,) = columns(result_df, "beat_id", "split")
    _, features, _ = load_usable_arrays(hostile_warehouse)
    for subset in ("train", "test"):
        written_df = spark.read.parquet(f"{tmp_path}/beats/split={subset}")
        assert np.array_equal(
            *columns(written_df, "beat_id", "features"), features[assignments == subset]
        )


def test_assignments_are_independent_across_seeds_and_split_types(spark):
    # IDs with identical low bits would expose a weak hash function.
    beats_df = spark.range(200_000).select((col("id") * 2**20).alias("beat_id"))
    overlap_df = beats_df.filter(splits.is_test(seed=1) & splits.is_test(seed=2))
    counts = overlap_df.groupBy(splits.assign_fold(seed=1)).count().collect()
    assert len(counts) == splits.N_FOLDS
    assert all(
        is_within_sampling_tolerance(count, 200_000, 0.1 * 0.1 * 0.2)
        for _, count in counts
    )


@pytest.mark.parametrize("n_groups", [1, 2, 7, 20_003])
def test_group_fold_sizes_differ_by_at_most_one(spark, n_groups):
    groups_df = spark.range(n_groups)
    sizes = dict(
        groups_df.groupBy(splits.build_group_fold_assigner(groups_df).alias("fold"))
        .count()
        .collect()
    )
    assert (
        set(sizes) <= set(range(5))
        and np.ptp([sizes.get(fold, 0) for fold in range(5)]) <= 1
    )
