"""Shared scratch space and atomic writes.

Existing data is never overwritten. Output is written to a hidden staging folder and renamed on
completion, so its presence tells a restarted job that the step is done. Like Structured Streaming
checkpoints, this requires a file system with atomic directory renames.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="pulsegrid-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame as Parquet in the shared folder for the duration of the block.

    Use this instead of `cached` for data that exceeds executor memory. Spark's cache does not
    compress arrays, and it reads each spilled partition back in full into an already full heap.
    """
    spark = rows.sparkSession
    managed_folders = ManagedFolders(spark)
    path = new_scratch_path(spark, "spool")
    managed_folders.write(rows, path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        managed_folders.remove([path])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename files from `old_suffix` to `new_suffix`, since Spark's writers cannot set a suffix."""
    stems = [
        name.removesuffix(old_suffix)
        for name in list_names(spark, folder)
        if name.endswith(old_suffix)
    ]
    for stem in stems:
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{stem}")
        if not fs.rename(
            hadoop_path.suffix(old_suffix), hadoop_path.suffix(new_suffix)
        ):
            raise OSError(f"Could not rename {folder}/{stem}{old_suffix}")


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the path's modification time in milliseconds since the epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def require_visible_files(spark: SparkSession, folder: str) -> None:
    """Raise if a local folder has file names the JVM would silently skip under an ASCII locale."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.getUri().getScheme() != "file" or _get_file_name_encoding(spark) == "UTF-8":
        return
    for path in Path(hadoop_path.toUri().getPath()).rglob("*"):
        if not path.name.isascii():
            raise OSError(f"Spark cannot see {path}. Start it with LC_ALL=C.UTF-8.")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to `path` if the block succeeds.

    Raises `FileExistsError` if another writer has already created `path`.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    staging_name = f"_staging-{uuid.uuid4().hex}"
    _, staging_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/{staging_name}"
    )
    # On most file systems, renaming onto an existing folder moves the source inside it.
    _, nested_path = _resolve_hadoop_path(spark, f"{path}/{staging_name}")
    try:
        yield staging_path.toString()
        renamed = not fs.exists(target_path) and fs.rename(staging_path, target_path)
        if not fs.exists(target_path):
            raise OSError(f"Could not move the finished output to {path}")
        if not renamed or fs.exists(nested_path):
            raise FileExistsError(path)
    except BaseException:
        fs.delete(staging_path, True)
        fs.delete(nested_path, True)
        raise


def write_if_absent(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> bool:
    """Write a Parquet table atomically. Skip the write and return False if `path` exists."""
    if exists(rows.sparkSession, path):
        return False
    with staged(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return True


class ManagedFolders:
    """Writes tables and tracks their paths, so that it only ever deletes its own output."""

    def __init__(self, spark: SparkSession):
        self._spark, self._written = spark, set()

    def write(self, rows: DataFrame, path: str) -> None:
        if write_if_absent(rows, path):
            self._written.add(path)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this instance did not write."""
        for path in filter(self._written.__contains__, paths):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)


def append_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch to a table as one partition. Replayed batches are skipped."""
    write_if_absent(rows, f"{table_path}/batch_id={batch_id}")


def read_or_empty(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    paths = [table_path] if exists(spark, table_path) else []
    spark_schema = StructType.fromDDL(schema)
    return spark.read.schema(spark_schema).parquet(*paths).select(*spark_schema.names)


def _get_file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.System.getProperty("sun.jnu.encoding")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
