"""A Parquet table for frequent streaming appends whose cost depends only on the batch size."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from pulsegrid.sources.storage import ManagedFolders, list_names

MergeFunction = Callable[[DataFrame], DataFrame]

FAN_IN = 16
# A folder at this level holds 4,096 batches (about an hour) and is not compacted further.
_MAX_COMPACTION_LEVEL = 3
_FOLDER_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)")


def keep_latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest `batch_id` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "batch_id")]
        latest = max_by(struct(*value_cols), "batch_id").alias("newest")
        return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")

    return merge


class _BatchFolder(NamedTuple):
    first: int
    last: int
    level: int = 0

    def __str__(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}"


class BatchTable:
    """A micro-batch table at `path`. Every row stores a `batch_id`, which `schema` may include.

    If `merge` is given, it is applied on read to return one row per key across all batches. It
    must reduce each key's rows to one row with the same columns, regardless of how the rows were
    split into batches. Sums, minima and `keep_latest_by_key` all qualify.

    Each batch is written atomically to its own folder. A background thread compacts every 16
    folders into one, and readers skip the superseded folders. A writer deletes only the superseded
    folders it wrote itself; `covered_folders` lists the few left by earlier runs. The table
    supports one writer at a time, which must use it as a context manager.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._schema = StructType.fromDDL(schema)
        self._content = StructType(
            [field for field in self._schema if field.name != "batch_id"]
        )
        self._own = ManagedFolders(spark)
        self._combiner = ThreadPoolExecutor(1)
        self._combining: Future | None = None
        self._last_batch_id: int | None = None

    def __enter__(self) -> Self:
        self._last_batch_id = max(
            (folder.last for folder in self._folders()[0]), default=-1
        )
        return self

    def __exit__(self, *_) -> None:
        self._combiner.shutdown()
        if self._combining:
            self._combining.result()
            self._own.remove(self.covered_folders())

    def add(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append a batch, using the next id by default. Skip a replayed batch and return False."""
        batch_id = self._last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= self._last_batch_id:
            return False
        self._write(df.select(*self._content.names), _BatchFolder(batch_id, batch_id))
        self._last_batch_id = batch_id
        if (
            self._combining is None
            or self._combining.done()
            and not self._combining.exception()
        ):
            self._combining = self._combiner.submit(self._combine)
        return True

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        active, _ = self._folders()
        return self._read(active).select(*self._schema.names)

    def covered_folders(self) -> list[str]:
        """Return the paths of folders superseded by compaction."""
        return [f"{self._path}/{folder}" for folder in self._folders()[1]]

    def _combine(self) -> None:
        active, _ = self._folders()
        for level in range(_MAX_COMPACTION_LEVEL):
            candidates = [folder for folder in active if folder.level == level]
            if len(candidates) >= FAN_IN:
                # Cleanup of the previous compaction is deferred until now to protect in-flight reads.
                self._own.remove(self.covered_folders())
                compacted_df = self._read(candidates).hint("rebalance")
                return self._write(
                    compacted_df,
                    _BatchFolder(candidates[0].first, candidates[-1].last, level + 1),
                )

    def _folders(self) -> tuple[list[_BatchFolder], list[_BatchFolder]]:
        """Return the active folders, oldest first, and the folders they supersede."""
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, list_names(self._spark, self._path)
        )
        folders = [
            _BatchFolder(*map(int, match.groups())) for match in matches if match
        ]
        active, superseded = [], []
        for folder in sorted(folders, key=lambda folder: (folder.first, -folder.last)):
            (
                superseded if active and folder.last <= active[-1].last else active
            ).append(folder)
        return active, superseded

    def _read(self, folders: list[_BatchFolder]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._content]).add("batch_id", "long")
        )
        df = reader.parquet(*(f"{self._path}/{folder}" for folder in folders))
        return self._merge(df) if self._merge and len(folders) > 1 else df

    def _write(self, df: DataFrame, folder: _BatchFolder) -> None:
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", lit(folder.last).cast("bigint"))
        self._own.write(df, f"{self._path}/{folder}")
