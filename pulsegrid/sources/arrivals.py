"""Rate limits and file tracking options for streaming file sources."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


@dataclass(frozen=True)
class Arrivals:
    """File source options. Each file is read once, in full; files over a batch's limit are deferred.

    Attributes:
        bytes_per_core: Maximum bytes per micro-batch for each core in the cluster.
        files_per_batch: Maximum files per micro-batch. Overrides `bytes_per_core` when set.
        memory_days: Spark's `maxFileAge` in days. Files up to this much older than the newest are
            tracked, and older ones are ignored. The default ignores none; if modification times
            are reliable, setting a few days bounds the memory use of a long-running job.
    """

    bytes_per_core: int
    files_per_batch: int | None = None
    memory_days: int = 36_500

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("maxFileAge", f"{self.memory_days}d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        cores = spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", self.bytes_per_core * cores)


# Limits how much data a load caches at once and how much work is lost if it is interrupted.
BULK = Arrivals(bytes_per_core=2**30)
# About one second of work per batch, so a backlog delays neither triggers nor shutdown.
LOW_LATENCY = Arrivals(bytes_per_core=4 * 2**20)
