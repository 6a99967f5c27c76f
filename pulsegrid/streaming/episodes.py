"""Per-monitor episode detection: runs of three or more consecutive abnormal beats (not class 0).

A late or resent line can extend, merge, split or remove any past episode. To avoid scanning a
monitor's full history, runs are stored per event-time minute (`sent_at`), and each batch recomputes
only the affected minutes. Runs that span minute boundaries are merged on read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    unix_micros,
)

from pulsegrid.functions.expressions import floor_timestamp
from pulsegrid.shape import HEARTBEAT, SignalShape
from pulsegrid.sources.batch_table import BatchTable
from pulsegrid.sources.storage import cached
from pulsegrid.streaming.monitoring import filter_with_sender_and_time
from pulsegrid.streaming.runner import LIVE, Pace, run_batches

MIN_EPISODE_BEATS = 3

_MINUTE_KEYS = ["monitor_id", "minute_start"]
_DEDUP_STRUCT_FIELDS = ["received_at", "line_id", "prediction"]
_BEATS_SCHEMA = (
    "monitor_id bigint, minute_start timestamp, sent_at timestamp, received_at timestamp, "
    "line_id bigint, prediction double"
)
_RUNS_SCHEMA = (
    "monitor_id bigint, minute_start timestamp, started_at timestamp, ended_at timestamp, "
    "is_abnormal boolean, opens boolean, closes boolean, n_beats bigint, class_counts array<bigint>"
)
# Maximum number of minutes to push down as a filter so that the beats scan can skip other files.
_MAX_FILTER_MINUTES = 1000


@dataclass(frozen=True)
class EpisodeTracker:
    """Maintains the `beats` and `runs` tables in `folder` and derives one row per episode."""

    spark: SparkSession
    folder: str
    shape: SignalShape = HEARTBEAT

    def track(self, classified_df: DataFrame, trigger_policy: Pace = LIVE) -> None:
        """Ingest a stream of valid lines with a `prediction`, keeping the latest record per beat."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(_deduplicate_beats(batch_df)) as new_beats_df:
                beats_table.add(new_beats_df, batch_id)
                runs_table.add(
                    self._runs_of(
                        _filter_to_affected_minutes(beats_table.read(), new_beats_df)
                    ),
                    batch_id,
                )

        minute_start = floor_timestamp(col("sent_at"), 60).alias("minute_start")
        lines = filter_with_sender_and_time(classified_df).select(
            "monitor_id", minute_start, "sent_at", *_DEDUP_STRUCT_FIELDS
        )
        beats_table = BatchTable(
            self.spark, f"{self.folder}/beats", _BEATS_SCHEMA, _deduplicate_beats
        )
        with beats_table, self._runs() as runs_table:
            run_batches(lines, process_batch, self.folder, trigger_policy)

    def episodes(self) -> DataFrame:
        """Return each episode so far with its monitor, first and last `sent_at`, and class counts."""
        runs = self._runs().read()
        monitor_window = Window.partitionBy("monitor_id").orderBy("started_at")
        # A monitor has at most two boundary runs per minute, however many beats it sends.
        boundary_df = runs.filter("opens OR closes")
        is_continuation = col("opens") & lag("is_abnormal").over(
            monitor_window
        ).eqNullSafe(True)
        boundary_df = boundary_df.withColumn("is_new", ~is_continuation).filter(
            "is_abnormal"
        )
        merged_df = boundary_df.withColumn(
            "run", count_if("is_new").over(monitor_window)
        )
        merged_df = merged_df.groupBy("monitor_id", "run").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_beats").alias("n_beats"),
            array(*(F.sum(col("class_counts")[k]) for k in self.shape.classes)).alias(
                "counts"
            ),
        )
        interior_df = runs.filter("NOT (opens OR closes)")
        interior_df = interior_df.select(
            "monitor_id", "started_at", "ended_at", "n_beats", "class_counts"
        )
        return interior_df.union(
            merged_df.drop("run").filter(col("n_beats") >= MIN_EPISODE_BEATS)
        )

    def _runs(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/runs",
            _RUNS_SCHEMA,
            _keep_latest_batch_per_minute,
        )

    def _runs_of(self, beats_df: DataFrame) -> DataFrame:
        """Return each minute's first run (`opens`), last run (`closes`) and any episodes within it."""
        minute_window = Window.partitionBy(*_MINUTE_KEYS).orderBy("sent_at")
        beats_df = beats_df.withColumn("is_abnormal", col("prediction") != 0)
        prev_abnormal = lag("is_abnormal").over(minute_window)
        next_abnormal = lead("is_abnormal").over(minute_window)
        beats_df = beats_df.withColumns(
            {"before": prev_abnormal, "after": next_abnormal}
        )
        run_id = count_if(~col("before").eqNullSafe(col("is_abnormal"))).over(
            minute_window
        )
        class_counts = array(
            *(count_if(col("prediction") == k) for k in self.shape.classes)
        )
        return (
            beats_df.withColumn("run", run_id)
            .groupBy(*_MINUTE_KEYS, "run", "is_abnormal")
            .agg(
                bool_or(isnull("before")).alias("opens"),
                bool_or(isnull("after")).alias("closes"),
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                count("*").alias("n_beats"),
                class_counts.alias("class_counts"),
            )
            .filter(
                f"opens OR closes OR is_abnormal AND n_beats >= {MIN_EPISODE_BEATS}"
            )
            .drop("run")
        )


def _deduplicate_beats(lines: DataFrame) -> DataFrame:
    beats_df = lines.groupBy(*_MINUTE_KEYS, "sent_at").agg(
        F.max(struct(*_DEDUP_STRUCT_FIELDS)).alias("last")
    )
    return beats_df.select(*_MINUTE_KEYS, "sent_at", "last.*")


def _keep_latest_batch_per_minute(runs: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy(*_MINUTE_KEYS))
    return (
        runs.withColumn("newest", latest_batch_id)
        .filter("batch_id = newest")
        .drop("newest")
    )


def _filter_to_affected_minutes(
    beats_df: DataFrame, new_beats_df: DataFrame
) -> DataFrame:
    affected_minutes_df = new_beats_df.select(unix_micros("minute_start")).distinct()
    minutes = affected_minutes_df.take(_MAX_FILTER_MINUTES + 1)
    if len(minutes) <= _MAX_FILTER_MINUTES:
        in_list = ", ".join(f"timestamp_micros({micros}L)" for (micros,) in minutes)
        beats_df = beats_df.filter(f"minute_start IN ({in_list or 'NULL'})")
    return beats_df.join(
        new_beats_df.select(*_MINUTE_KEYS).distinct(), _MINUTE_KEYS, "semi"
    )
