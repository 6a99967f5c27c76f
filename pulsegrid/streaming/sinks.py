"""Append, merge and upsert streaming sinks, with exactly-once semantics across restarts.

Each sink writes to `<folder>/table` and returns the table's contents when the query stops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulsegrid.sources.batch_table import BatchTable, MergeFunction, keep_latest_by_key
from pulsegrid.sources.storage import read_or_empty
from pulsegrid.streaming.runner import Pace, run_batches, run_stream


def append_rows(stream_df: DataFrame, folder: str, policy: Pace) -> DataFrame:
    """Append every row of the stream to the table."""
    table_path = f"{folder}/table"
    run_stream(
        stream_df.writeStream.format("parquet").option("path", table_path),
        folder,
        policy,
    )
    return read_or_empty(stream_df.sparkSession, table_path, _to_ddl(stream_df))


def merge_rows(
    stream_df: DataFrame, merge: MergeFunction, folder: str, policy: Pace
) -> DataFrame:
    """Reduce each batch by key with `merge`, and merge the result into the table.

    Use this for keys with a time component. The table is the only state, so none accumulates on the
    executors, and there is no need for a watermark, which would drop late rows.
    """
    with BatchTable(
        stream_df.sparkSession, f"{folder}/table", _to_ddl(stream_df), merge
    ) as table:
        run_batches(
            stream_df,
            lambda batch_df, batch_id: table.add(merge(batch_df), batch_id),
            folder,
            policy,
        )
    return table.read()


def upsert_rows(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, policy: Pace
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into the table by key.

    Use this for key sets that do not grow over time, since Spark keeps one state row per key.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_df, batch_id):
            # Spark's state only advances when the batch is computed, so a replay must still run.
            batch_df.write.format("noop").mode("append").save()

    spark = aggregated_df.sparkSession
    with BatchTable(
        spark, f"{folder}/table", _to_ddl(aggregated_df), keep_latest_by_key(keys)
    ) as table:
        run_batches(aggregated_df, write_batch, folder, policy)
    return table.read()


def _to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
