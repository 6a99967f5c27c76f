"""Helpers to start a streaming query and shut it down gracefully.

Each job stores its checkpoint in `<folder>/checkpoint`, next to its output tables. Rerunning it
with the same folder resumes from that checkpoint.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Pace:
    """Trigger interval and stop condition for a streaming query.

    Without an interval, micro-batches run back to back until the input available at startup has
    been processed. Without a time limit, the query stops once it has caught up with its input; with
    `math.inf` it runs indefinitely.
    """

    interval_s: float | None = 1.0
    time_limit_s: float | None = 50.0


LIVE = Pace()
UNTIL_CAUGHT_UP = Pace(time_limit_s=None)
BACKLOG = Pace(interval_s=None, time_limit_s=None)


def run_stream(writer: DataStreamWriter, folder: str, policy: Pace) -> None:
    """Run the query until the stop condition of `policy` is met, propagating any batch error."""
    if policy.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{policy.interval_s} seconds")
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        if policy.time_limit_s is None and policy.interval_s is not None:
            query.processAllAvailable()
        elif policy.time_limit_s in (None, math.inf):
            query.awaitTermination()
        elif not query.awaitTermination(policy.time_limit_s):
            _await_current_batch(query)
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    policy: Pace,
) -> None:
    """Call `process_batch(batch_df, batch_id)` per micro-batch. A crash may replay the last one."""
    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        policy,
    )


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch, so that one longer than the time limit can still complete."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
