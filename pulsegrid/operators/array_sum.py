"""Sum fixed-size arrays of statistics over all rows of a DataFrame."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

Arrays = Sequence[np.ndarray]

# Limits on the number of partial sums merged per task and on the bytes collected to the driver.
FAN_IN = 32
MAX_COLLECT_BYTES = 8 * 2**20


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Arrays],
    n_partitions: int,
    partial_bytes: int,
) -> Arrays:
    """Apply `aggregate_batch` to each Arrow batch of a non-empty DataFrame and sum the results.

    Each of up to `n_partitions` partitions emits one partial sum of about `partial_bytes`. These
    are merged by tree reduction in a fixed order, so task completion order cannot affect the result.
    """

    def sum_arrays(partials: Iterable[Arrays]) -> Arrays:
        return reduce(
            lambda acc, arrays: list(map(np.add, acc, arrays)) or arrays, partials, []
        )

    def sum_in_order(partials: pa.Table) -> Arrays:
        sorted_indices = np.argsort(partials["place"].to_numpy())
        return sum_arrays(
            pickle.loads(partials["sums"][idx].as_buffer()) for idx in sorted_indices
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := sum_arrays(map(aggregate_batch, batches)):
            yield pa.record_batch({"sums": [pickle.dumps(list(sums))]})

    def merge_partials(partials: pa.Table) -> pa.Table:
        group_id = partials["place"][0].as_py() // FAN_IN
        return pa.table(
            {"sums": [pickle.dumps(sum_in_order(partials))], "place": [group_id]}
        )

    partials = df.coalesce(n_partitions).mapInArrow(sum_partition, "sums binary")
    partials = partials.withColumn("place", spark_partition_id().cast("bigint"))
    while n_partitions > max(1, MAX_COLLECT_BYTES // partial_bytes):
        n_partitions = math.ceil(n_partitions / FAN_IN)
        grouped_partials = partials.groupBy(floor(col("place") / FAN_IN))
        partials = grouped_partials.applyInArrow(
            merge_partials, "sums binary, place bigint"
        )
    return sum_in_order(partials.toArrow())
