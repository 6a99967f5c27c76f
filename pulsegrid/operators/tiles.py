"""Cache beats as small dense matrices (tiles) for iterative jobs that aggregate them repeatedly.

Each pass skips query planning and row conversion, which would take far longer than the computation
itself. Spark spills tiles that do not fit in memory and recomputes lost tiles from lineage.
"""

import gc
import math
import sys
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a tile stays in the CPU cache while the models process it.
_BYTES_PER_TILE = 384 * 2**10
# A run is a sequence of consecutive tiles from the same part. Models are prepared once per run.
_TILES_PER_RUN = 16
_MAX_BYTES_PER_TASK = 2**29
# Limits on the number and total size of partial sums combined in a single merge.
_PARTIALS_PER_MERGE = 64
_BYTES_PER_MERGE = 64 * 2**20
# Multiples of this value sum without rounding error, making the total independent of order.
_RESOLUTION = 2.0**-20
# Skipping centring loses at most two bits if the mean is within this many standard deviations of 0.
_MAX_OFFSET_STDDEVS = 4
# Well above the number of objects a task allocates, but below that of importing a large library.
_GC_FREEZE_THRESHOLD = 10_000

# (run index within the task, whether this is the task's last tile)
TilePosition = tuple[int, bool]
# (position, part, labels, inputs), with one input column per beat: its samples and a trailing 1.
# Signals are padded to a fixed width, so trailing samples that are 0 across the tile are omitted.
Tile = tuple[TilePosition, int, np.ndarray, np.ndarray]
# A tile's labels and input matrix.
BeatArrays = tuple[np.ndarray, np.ndarray]


class Scale(NamedTuple):
    """Scaling parameters. Tiles store a signal x as `(x - mean) / deviation` to fit float32."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def keeping_zeros(cls, mean: np.ndarray, deviation: np.ndarray) -> "Scale":
        """Create a scale that preserves zero padding by centring only where precision needs it."""
        return cls(
            np.where(np.abs(mean) > _MAX_OFFSET_STDDEVS * deviation, mean, 0), deviation
        )


def cache_tiles(beats_df: DataFrame, scales: Mapping[int, Scale], n_beats: int) -> RDD:
    """Pack `features` and `label` into tiles by `part`, cached until the caller unpersists them.

    The cache is materialised eagerly. Concurrent passes over a cold cache would build some tiles on
    multiple executors, and later tasks would queue on those executors while others sit idle.
    """
    tile_height = len(next(iter(scales.values())).mean) + 1
    n_columns = max(1, _BYTES_PER_TILE // (4 * tile_height * 16)) * 16

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_index, (part, rows) in enumerate(
            _runs(batches, n_columns * _TILES_PER_RUN)
        ):
            for labels, inputs in _split_into_tiles(rows, scales[part], n_columns):
                values = run_index, part, labels.tobytes(), inputs.tobytes()
                yield pa.record_batch(
                    [[v] for v in values], ["run", "part", "labels", "inputs"]
                )

    # Passes are short, so use as few full waves of tasks as the per-task memory limit allows.
    n_cores = beats_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(
        4 * tile_height * n_beats / _MAX_BYTES_PER_TASK / n_cores
    )
    rows = beats_df.select("partition", "part", "features", "label").coalesce(n_tasks)
    tiles = rows.mapInArrow(
        build_tiles, "run bigint, part bigint, labels binary, inputs binary"
    )
    cached_rdd = tiles.rdd.mapPartitions(_deserialize_tiles).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        cached_rdd.count()
    except BaseException:
        cached_rdd.unpersist()
        raise
    return cached_rdd


def sum_over_tiles(
    tiles: RDD,
    summarise: Callable[[int, Iterator[BeatArrays]], np.ndarray],
    n_bytes: int = 1,
) -> np.ndarray:
    """Apply `summarise` to each run's part and tiles and sum the results.

    The total does not depend on how runs are distributed across tasks. `n_bytes` is the size of one
    partial sum; large ones are tree-reduced on the executors before reaching the driver.
    """

    def sum_partition(partition_tiles: Iterator[Tile]) -> Iterator[np.ndarray]:
        _freeze_gc()
        runs = groupby(_iter_task_tiles(partition_tiles), lambda tile: tile[:2])
        run_sums = (
            summarise(part, (tile[2:] for tile in run)) for (_, part), run in runs
        )
        yield sum(np.rint(run_sum / _RESOLUTION) for run_sum in run_sums)
        # Drain the iterator last: waiting for Spark's end of input can take longer than the work.
        deque(partition_tiles, maxlen=0)

    partial_sums = tiles.mapPartitions(sum_partition)
    fan_in = max(2, min(_PARTIALS_PER_MERGE, _BYTES_PER_MERGE // n_bytes))
    depth = math.ceil(math.log(tiles.getNumPartitions(), fan_in))
    total = (
        partial_sums.treeReduce(np.add, depth)
        if depth > 1
        else sum(partial_sums.collect())
    )
    return total * _RESOLUTION


def _freeze_gc() -> None:
    """Freeze live objects so Spark's GC after each task skips large libraries such as pandas."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _iter_task_tiles(
    tiles: Iterator[Tile],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield a task's tiles with their run index, without reading past the last tile."""
    for (run_index, is_last), *payload in tiles:
        yield run_index, *payload
        if is_last:
            return


def _deserialize_tiles(rows: Iterator[Row]) -> Iterator[Tile]:
    for row, next_row in pairwise(chain(rows, [None])):
        labels = np.frombuffer(row.labels, np.int32)
        inputs = np.frombuffer(row.inputs, np.float32)
        yield (row.run, next_row is None), row.part, labels, inputs.reshape(
            -1, len(labels)
        )


def _split_into_tiles(
    rows: np.ndarray, scale: Scale, n_columns: int
) -> Iterator[BeatArrays]:
    """Scale labelled rows and split them into tiles of up to `n_columns` similar-length beats."""
    mean = scale.mean
    deviation = np.where(scale.deviation > 0, scale.deviation, np.inf)
    differs_from_mean = rows[:, :-1] != mean
    lengths = np.where(
        differs_from_mean.any(axis=1),
        len(mean) - differs_from_mean[:, ::-1].argmax(axis=1),
        0,
    )
    sorted_indices = np.argsort(lengths, kind="stable")
    for row_indices in np.split(sorted_indices, range(n_columns, len(rows), n_columns)):
        max_length = lengths[row_indices[-1]]
        inputs = np.ones((max_length + 1, len(row_indices)), np.float32)
        inputs[:-1] = (
            (rows[row_indices, :max_length] - mean[:max_length])
            / deviation[:max_length]
        ).T
        yield rows[row_indices, -1].astype(np.int32), inputs


def _runs(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group each partition's rows by part into runs of up to `max_rows`, across batch boundaries."""
    for _, chunks in groupby(_split_batches_by_part(batches), lambda chunk: chunk[0]):
        buffers = defaultdict(list)
        for _, part, rows in chunks:
            buffers[part].append(rows)
            if (n_buffered := sum(map(len, buffers[part]))) > max_rows:
                split_indices = range(max_rows, n_buffered, max_rows)
                *full_runs, remainder = np.split(
                    np.concatenate(buffers[part]), split_indices
                )
                buffers[part] = [remainder.copy()]
                yield from ((part, run) for run in full_runs)
        yield from (
            (part, np.concatenate(remainder)) for part, remainder in buffers.items()
        )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split each batch by partition and part into rows of samples followed by a label."""
    for batch in batches:
        signals = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack([signals, batch["label"].to_numpy()])
        partitions = batch["partition"].to_numpy()
        parts = batch["part"].to_numpy()
        for partition in dict.fromkeys(partitions.tolist()):
            for part in np.unique(parts[partitions == partition]).tolist():
                yield partition, part, rows[(partitions == partition) & (parts == part)]
