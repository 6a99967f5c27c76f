"""Deterministic random splits.

A beat's assignment depends only on its `beat_id` and the seed. Splits therefore need no shuffle or
sort, and are stable across file layouts, task retries and appends of new beats.
"""

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    shiftright,
    when,
    xxhash64,
)

from pulsegrid.functions.expressions import deterministic_rand

DEFAULT_SEED = 0
TEST_FRACTION = 0.1
TRAIN_RATIO = 0.8
N_FOLDS = 5

# Rank groups within 2**12 hash ranges to avoid sorting all of them in a single task.
_RANGE_BITS = 12


def is_sampled(fraction: float, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return true for a random `fraction` of beats, sampled independently for each `salt`."""
    return deterministic_rand(col("beat_id"), salt, seed) < fraction


def is_test(seed: int = DEFAULT_SEED, fraction: float = TEST_FRACTION) -> Column:
    """Return true for test beats, which are held out from training and hyperparameter search."""
    return is_sampled(fraction, "test", seed)


def assign_fold(seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS) -> Column:
    """Assign each beat to a cross-validation fold, independently of `is_test`."""
    return (deterministic_rand(col("beat_id"), "fold", seed) * n_folds).cast("int")


def validates(seed: int = DEFAULT_SEED, train_ratio: float = TRAIN_RATIO) -> Column:
    """Return true for hold-out validation beats. At 80/20, these match fold 0 of five."""
    return is_sampled(1 - train_ratio, "fold", seed)


def with_folds(
    beats_df: DataFrame, n_folds: int, train_ratio: float, seed: int
) -> DataFrame:
    """Add `fold` and `validates` columns, ensuring that no fold or split is empty.

    One random beat is reserved for each fold, and only the first of these is used for validation.
    The remaining beats are assigned by `assign_fold` and `validates`.
    """
    ids_df = beats_df.select("beat_id").distinct()
    reserved_rows = ids_df.orderBy(
        deterministic_rand(col("beat_id"), "first", seed), "beat_id"
    ).take(n_folds)
    reserved_ids = lit([row.beat_id for row in reserved_rows]).cast("array<bigint>")
    reserved_fold = (
        nullif(array_position(reserved_ids, col("beat_id")), lit(0)).cast("int") - 1
    )
    return beats_df.withColumns(
        {
            "fold": coalesce(reserved_fold, assign_fold(seed, n_folds)),
            "validates": coalesce(reserved_fold == 0, validates(seed, train_ratio)),
        }
    )


def build_group_fold_assigner(
    groups_df: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Build an expression that maps each group ID to a random fold.

    `groups_df` must contain a single column of distinct IDs. Group counts per fold differ by at
    most one. Folds are hash ranges, so assigning rows needs no join, regardless of group size.
    """
    group_hash = xxhash64(lit(f"group:{seed}"), *groups_df.columns)
    hashes_df = groups_df.select(
        group_hash.alias("code"),
        shiftright(group_hash, 64 - _RANGE_BITS).alias("range"),
    )
    range_counts = sorted(hashes_df.groupBy("range").count().collect())
    *offsets, n_groups = accumulate((size for _, size in range_counts), initial=0)
    boundary_ranks = [
        math.ceil(fold * n_groups / n_folds) for fold in range(1, n_folds)
    ]
    rank_locations = [
        (rank, bisect_right(offsets, rank) - 1)
        for rank in boundary_ranks
        if rank < n_groups
    ]
    boundary_keys = [
        (range_counts[index][0], rank - offsets[index] + 1)
        for rank, index in rank_locations
    ]

    row_number = F.row_number().over(Window.partitionBy("range").orderBy("code"))
    ranked_df = hashes_df.filter(
        col("range").isin([range_id for range_id, _ in boundary_keys])
    ).withColumn("no", row_number)
    predicates = [
        "false",
        *(
            f"(range = {range_id} AND no = {row_no})"
            for range_id, row_no in boundary_keys
        ),
    ]
    boundary_hashes = {
        (row.range, row.no): row.code
        for row in ranked_df.filter(" OR ".join(predicates)).collect()
    }
    return sum(
        ((group_hash >= boundary_hashes[key]).cast("int") for key in boundary_keys),
        lit(0),
    )


def assign_train_test_split(seed: int = DEFAULT_SEED) -> Column:
    """Assign 90% of beats to 'train' and the rest to 'test'."""
    return when(is_test(seed), "test").otherwise("train")


def assign_fit_validation_test_split(seed: int = DEFAULT_SEED) -> Column:
    """Assign 10% of beats to 'test' and split the rest 80/20 into 'fit' and 'validation'."""
    return (
        when(is_test(seed), "test").when(validates(seed), "validation").otherwise("fit")
    )


def assign_training_fold(seed: int = DEFAULT_SEED) -> Column:
    """Return `assign_fold` for training beats and null for test beats."""
    return when(~is_test(seed), assign_fold(seed))
