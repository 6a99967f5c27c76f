"""Streaming sources for the live feed. Each row holds its samples in a `line` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulsegrid.sources.arrivals import LOW_LATENCY, Arrivals
from pulsegrid.sources.storage import require_visible_files
from pulsegrid.sources.tables import SCHEMAS
from pulsegrid.sources.text_folder import stream_lines

DEFAULT_HOST, DEFAULT_PORT = "localhost", 9999


def folder_feed(
    spark: SparkSession, folder: str, arrivals: Arrivals = LOW_LATENCY
) -> DataFrame:
    """Stream `live_lines` Parquet files from a landing folder. This source is replayable."""
    require_visible_files(spark, folder)
    return arrivals.reader(spark).schema(SCHEMAS["live_lines"]).parquet(folder)


def text_feed(
    spark: SparkSession, folder: str, arrivals: Arrivals = LOW_LATENCY
) -> DataFrame:
    """Stream plain text files with one beat per line. This source is replayable."""
    return stream_lines(spark, folder, arrivals)


def read_socket_feed(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream text lines from a TCP socket using the `live_lines` schema.

    The socket source has no sender id and is not replayable, so use it for console previews rather
    than jobs that cannot tolerate data loss.
    """
    # Use one partition; otherwise Spark distributes lines round-robin and loses arrival order.
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    return to_anonymous_feed(
        spark.readStream.format("socket").options(**options).load()
    )


def to_anonymous_feed(lines_df: DataFrame) -> DataFrame:
    """Map `value` and `timestamp` to the feed schema. Serving assigns line ids on arrival."""
    return lines_df.select(
        lit(None).cast("bigint").alias("line_id"),
        lit(None).cast("bigint").alias("monitor_id"),
        lit(None).cast("timestamp").alias("sent_at"),
        col("timestamp").alias("received_at"),
        col("value").alias("line"),
    )
