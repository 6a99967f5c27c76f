"""Usable beats, assigned to folds and partitioned for iterative training."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, pmod

from pulsegrid.families import KFOLD
from pulsegrid.operators.array_sum import Arrays, sum_over_batches
from pulsegrid.operators.splits import with_folds
from pulsegrid.operators.tiles import Scale, cache_tiles
from pulsegrid.sources.storage import checkpoint, spooled
from pulsegrid.training.conditioning import FeatureTransform, Moments
from pulsegrid.training.settings import TrainingSettings

TransformFactory = Callable[[Moments], FeatureTransform]
SummaryFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], Arrays]

# Sentinel used in place of a fold index to select the validation set of hold-out tuning.
VALIDATION_SET = -1

_BYTES_PER_SAMPLE = 8
_MOST_BYTES_PER_PARTITION = 128 * 2**20
# Launching a task and merging its result take about as long as scanning this many bytes.
_BYTES_PER_LAUNCH = 4 * 2**20
# Target input size per task on large datasets, to amortise emitting megabytes of partial sums.
_BYTES_PER_SUM = 2**30
# Partition counts above the threshold are rounded up to a multiple of a highly divisible number.
_FEW_PARTITIONS, _PARTITIONS_PER_SET = 8, 24


class TrainingSet:
    """Usable beats with `beat_id`, `features` and `label` columns. Thread-safe.

    Folds are assigned at random unless `fold` is given. A `held_out` argument is a fold index,
    `VALIDATION_SET` or None; held-out beats do not affect the result.

    Partitioning depends on the row count. Without `n_beats`, the data is spooled to count it.

    Attributes:
        beats: The single checkpointed copy of the beats, with `fold` and `validates` columns.
            Partitioning and row order depend only on the ids and row count, so fits are
            reproducible across file layouts and clusters.
        n_beats: The number of beats.
        n_partitions: The number of tasks per pass; at least two.
    """

    def __init__(
        self,
        beats: DataFrame,
        settings: TrainingSettings,
        fold: Column | None = None,
        n_beats: int | None = None,
    ):
        self._settings = settings
        self._lock = threading.Lock()
        self._part_moments = {}
        self._tiles, self._tile_users = None, 0
        fold_cols = {} if fold is None else {"fold": fold, "validates": fold == 0}
        selected_df = beats.withColumns(fold_cols).select(
            "beat_id", "features", "label", *fold_cols
        )
        with (
            spooled(selected_df) if n_beats is None else nullcontext(selected_df)
        ) as df:
            n_beats = df.count() if n_beats is None else n_beats
            self._n_bytes = max(n_beats, 1) * settings.shape.width * _BYTES_PER_SAMPLE
            self.n_partitions = _round_up_partitions(
                self._n_tasks(_MOST_BYTES_PER_PARTITION)
            )
            partitioned_df = df.repartition(self.n_partitions, "beat_id")
            beats_df = checkpoint(partitioned_df.sortWithinPartitions("beat_id"))
        if fold is None:
            beats_df = with_folds(
                beats_df, settings.n_folds, settings.train_ratio, settings.seed
            )
        # Every held-out set is a union of whole parts, so counts and moments are stored per part.
        self.beats = beats_df.withColumn(
            "part", 2 * col("fold") + col("validates").cast("int")
        )
        self._counts, self._first_ids = self._count_parts()
        self.n_beats = int(self._counts.sum())

    def validation_sets(self, method: str) -> list[int]:
        """Return the held-out sets that a tuning method validates on."""
        if method == KFOLD:
            return list(range(self._settings.n_folds))
        # If the validation set equals the first fold, the two methods share their fits.
        differing_parts = self.training_parts(VALIDATION_SET) != self.training_parts(0)
        return [VALIDATION_SET if self._counts[differing_parts].any() else 0]

    def training_parts(self, held_out: int | None) -> np.ndarray:
        """Return a boolean mask, indexed by `part`, of the parts used for training."""
        folds, is_validation = np.divmod(np.arange(2 * self._settings.n_folds), 2)
        return is_validation == 0 if held_out == VALIDATION_SET else folds != held_out

    def is_held_out(self, held_out: int | None) -> Column:
        """Return a predicate matching the `beats` excluded from training."""
        return col("part").isin(np.flatnonzero(~self.training_parts(held_out)).tolist())

    def held_out_in_turn(self, held_out_sets: Sequence[int]) -> DataFrame:
        """Return the `beats` in the given disjoint held-out sets, with the set's index as `turn`.

        Catalyst inlines the fold assignment expression into every predicate on `part`, so all sets
        share a single filter.
        """
        is_held_out = ~np.array(
            [self.training_parts(held_out) for held_out in held_out_sets]
        )
        parts = np.flatnonzero(is_held_out.any(axis=0))
        set_indices = is_held_out.argmax(axis=0)
        beats = self.beats.filter(col("part").isin(parts.tolist()))
        return beats.withColumn("turn", get(lit(set_indices.tolist()), "part"))

    def class_counts(self, held_out: int | None = None) -> dict[int, int]:
        """Return the number of training beats per class, omitting absent classes."""
        counts = self._counts[self.training_parts(held_out)].sum(axis=0)
        return {label: int(n) for label, n in enumerate(counts) if n}

    def moments(self, held_out: int | None = None) -> Moments:
        """Return the training beats' feature moments. One pass serves every `held_out` value."""
        train_mask = self.training_parts(held_out)
        return Moments.pool(
            [stats for part, stats in self._by_part().items() if train_mask[part]]
        )

    def scales(self) -> dict[int, Scale]:
        """Return the feature scaling applied to each part's `tiles`."""
        part_stats = self._by_part().items()
        return {
            part: Scale.keeping_zeros(stats.mean, stats.deviation)
            for part, stats in part_stats
        }

    @contextmanager
    def tiles(self) -> Iterator[RDD]:
        """Yield all beats as tiles. Threads share one RDD, cached until the last user exits."""
        scales = self.scales()
        partition = pmod(F.hash("beat_id"), lit(self.n_partitions))
        with self._lock:
            if not self._tile_users:
                df = self.beats.withColumn("partition", partition)
                self._tiles = cache_tiles(df, scales, self.n_beats)
            self._tile_users += 1
        try:
            yield self._tiles
        finally:
            with self._lock:
                self._tile_users -= 1
                if not self._tile_users:
                    self._tiles.unpersist()

    def is_worth_sharing(self) -> bool:
        """Return whether the dataset is large enough for fits to benefit from shared passes."""
        return self._n_bytes >= self._settings.shared_from_bytes

    def concurrent_fits(self) -> int:
        """Return how many MLlib fits can cache their copy of the beats at the same time."""
        n_cores = self.beats.sparkSession.sparkContext.defaultParallelism
        max_copies = n_cores * self._settings.cache_bytes_per_core // self._n_bytes
        return max(1, min(self._settings.max_concurrent_fits, max_copies))

    def total(self, summary_fn: SummaryFunction, n_bytes: int) -> Arrays:
        """Sum `summary_fn(signals, labels, parts)` over all batches in one pass.

        `n_bytes` is the approximate size of one summary.
        """

        def summarise_batch(batch: pa.RecordBatch) -> Arrays:
            signals = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            return summary_fn(
                signals, batch["label"].to_numpy(), batch["part"].to_numpy()
            )

        df = self.beats.select("features", "label", "part")
        return sum_over_batches(
            df, summarise_batch, self._n_tasks(_BYTES_PER_SUM), n_bytes
        )

    def vectors(
        self, transform_factory: TransformFactory, held_out: int | None
    ) -> tuple[DataFrame, FeatureTransform]:
        """Return the training beats as MLlib vectors, and the feature transform applied to them."""
        transform = transform_factory(self.moments(held_out))
        features = transform.of(col("features")).alias("features")
        return (
            self.beats.filter(~self.is_held_out(held_out)).select("label", features),
            transform,
        )

    def _n_tasks(self, max_task_bytes: int) -> int:
        """Return the task count. The square root balances launch overhead against task duration."""
        balanced_tasks = math.ceil(math.sqrt(self._n_bytes / _BYTES_PER_LAUNCH))
        return 1 + balanced_tasks + self._n_bytes // max_task_bytes

    def _count_parts(self) -> tuple[np.ndarray, dict[int, int]]:
        """Return beat counts by part and class, and the minimum id of each non-empty part."""
        shape, min_ids = self._settings.shape, {}
        counts = np.zeros((2 * self._settings.n_folds, shape.n_classes), dtype=np.int64)
        counts_df = self.beats.groupBy("part", "label").agg(
            count("*"), F.min("beat_id")
        )
        # More rows than (part, class) pairs implies an invalid label, so one extra row is enough.
        for part, label, n, min_id in counts_df.take(counts.size + 1):
            if label not in shape.classes:
                raise ValueError(
                    f"The label {label} is no class. Screen the beats first."
                )
            counts[part, int(label)] = n
            min_ids[part] = min(min_id, min_ids.get(part, min_id))
        return counts, min_ids

    def _by_part(self) -> dict[int, Moments]:
        with self._lock:
            self._part_moments = self._part_moments or self._measure_parts()
        return self._part_moments

    def _measure_parts(self) -> dict[int, Moments]:
        # Shifting a part by one of its beats keeps sums small, and exactly 0 for constant features.
        first_beats_df = self.beats.filter(
            col("beat_id").isin(list(self._first_ids.values()))
        )
        origins = sorted(
            first_beats_df.groupBy("part").agg(F.min("features")).collect()
        )
        origins = {part: np.array(features) for part, features in origins}

        def compute_power_sums(signals: np.ndarray, _, parts: np.ndarray) -> Arrays:
            offsets = [
                signals[parts == part] - origin for part, origin in origins.items()
            ]
            return np.array([o.sum(axis=0) for o in offsets]), np.array(
                [o.T @ o for o in offsets]
            )

        n_bytes = len(origins) * _BYTES_PER_SAMPLE * self._settings.shape.width**2
        totals = self.total(compute_power_sums, n_bytes)
        moments = {}
        for (part, origin), sums, products in zip(origins.items(), *totals):
            n = int(self._counts[part].sum())
            moments[part] = Moments(
                n, origin + sums / n, products - np.outer(sums, sums) / n
            )
        return moments


def _round_up_partitions(n_partitions: int) -> int:
    """Round up all but small partition counts to divide evenly across common core counts.

    Every pass waits for the core with the most partitions. The count cannot be derived from the
    actual number of cores, since results would then depend on the cluster.
    """
    if n_partitions <= _FEW_PARTITIONS:
        return n_partitions
    return _PARTITIONS_PER_SET * math.ceil(n_partitions / _PARTITIONS_PER_SET)
