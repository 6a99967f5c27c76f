"""Helpers that limit executor memory use across consecutive text operators.

Spark reuses its Python workers, whose allocators retain freed memory. Unless it is released, every
idle worker stays at the peak memory footprint of its most demanding task.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from pulsegrid.llm.arrays import TEXT_BYTES_PER_STEP

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark ends a batch only after a row exceeds the limit, so leave headroom to fit in two steps.
_MAX_BATCH_BYTES = TEXT_BYTES_PER_STEP * 15 // 8

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return this process's freed memory to the system, as far as its allocators allow."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(function: BatchFunction) -> BatchFunction:
    """Wrap a `mapInArrow` function to call `release_memory` after its last batch."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return run_and_release


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes of whole rows for the rest of the session.

    Tasks process no more than that at once anyway, and each batch has several off-heap copies.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(BATCH_BYTES_SETTING, min(current_limit, _MAX_BATCH_BYTES))
