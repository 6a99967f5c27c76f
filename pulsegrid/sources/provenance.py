"""Provenance checks that allow existing outputs to be reused only when their inputs match."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from pulsegrid.sources.storage import write_if_absent
from pulsegrid.sources.tables import create_local_dataframe

_PROVENANCE_SCHEMA = "name string, value string"


class StaleOutputError(FileExistsError):
    """Raised when an output folder contains results from different inputs or settings."""


class Fingerprint(NamedTuple):
    """A table's row count and checksum, independent of row order and file layout."""

    n_rows: int
    checksum: int


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute the row count and checksum in a single scan, without shuffling the rows."""
    checksum_expr = F.sum(xxhash64(*sorted(df.columns)).cast("decimal(38)"))
    n_rows, checksum = df.agg(count("*"), checksum_expr).first()
    return Fingerprint(n_rows, int(checksum or 0))


def record_or_verify_inputs(spark: SparkSession, folder: str, **inputs: object) -> None:
    """Record a job's inputs in its folder. Raise `StaleOutputError` if an earlier run's differ."""
    path = f"{folder}/inputs"
    current_inputs = {
        name: json.dumps(value, default=repr) for name, value in inputs.items()
    }
    rows = [{"name": name, "value": value} for name, value in current_inputs.items()]
    if not write_if_absent(
        create_local_dataframe(spark, rows, _PROVENANCE_SCHEMA).coalesce(1), path
    ):
        recorded_inputs = dict(
            spark.read.schema(_PROVENANCE_SCHEMA).parquet(path).collect()
        )
        if changed := sorted(
            {name for name, _ in current_inputs.items() ^ recorded_inputs.items()}
        ):
            raise StaleOutputError(
                f"{folder} was used with other {changed}. Choose a new folder."
            )


def write_or_verify_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to Parquet if absent and return the table. An existing table must match `df`."""
    is_new = write_if_absent(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if not is_new and compute_fingerprint(stored_df) != compute_fingerprint(df):
        raise StaleOutputError(
            f"{path} was made from other input. Choose a new folder."
        )
    return stored_df
