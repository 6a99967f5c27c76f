"""Streaming aggregations for monitoring the live feed.

Late data is never dropped, and results do not depend on line order or micro-batch boundaries. Each
job pre-aggregates by key before the shuffle, so a hub that sends a large share of the feed does not
cause task skew. `classified_df` is a stream of valid lines with a `prediction` column, as produced
by `serving.classified_lines`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, row_number, struct

from pulsegrid.functions.expressions import floor_timestamp, micros_between
from pulsegrid.operators.metrics import sum_columns
from pulsegrid.streaming.runner import LIVE, Pace
from pulsegrid.streaming.serving import PREVIEW_ROWS
from pulsegrid.streaming.sinks import merge_rows, upsert_rows

# Accuracy for `percentile_approx`: the reciprocal of the delay quantiles' relative rank error.
_QUANTILE_ACCURACY = 400


def log_arrivals(
    parsed_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Aggregate valid and rejected line counts and the line id range per arrival second."""
    valid_flag = col("is_valid").cast("bigint")
    lines_df = parsed_df.select(
        _arrival_second(),
        _unit_count("n_lines"),
        valid_flag.alias("n_valid"),
        (1 - valid_flag).alias("n_rejected"),
        col("line_id").alias("first_line_id"),
        col("line_id").alias("last_line_id"),
    )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_time").agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "n_valid", "n_rejected")),
            F.min("first_line_id").alias("first_line_id"),
            F.max("last_line_id").alias("last_line_id"),
        )

    return merge_rows(lines_df, merge, folder, trigger_policy)


def preview_arrivals(
    classified_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Keep the first 20 predictions per arrival second, setting `truncated` if there were more."""
    arrival_window = Window.partitionBy("batch_time")
    row_no = row_number().over(arrival_window.orderBy("received_at", "line_id"))

    def merge(df: DataFrame) -> DataFrame:
        # Keep one extra row to detect truncation. Spark applies the limit within each task.
        ranked_df = df.withColumn("row_no", row_no)
        return ranked_df.filter(col("row_no") <= PREVIEW_ROWS + 1).drop("row_no")

    lines_df = classified_df.select(
        _arrival_second(), "received_at", "line_id", "prediction"
    )
    preview_df = merge_rows(lines_df, merge, folder, trigger_policy)
    is_truncated = count("*").over(arrival_window) > PREVIEW_ROWS
    return preview_df.select(
        "batch_time",
        row_no.alias("row_no"),
        "line_id",
        "prediction",
        is_truncated.alias("truncated"),
    ).filter(col("row_no") <= PREVIEW_ROWS)


def count_classes(
    classified_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Count lines by monitor, event-time minute and predicted class."""
    minute_start = floor_timestamp(col("sent_at"), 60).alias("minute_start")
    lines_df = filter_with_sender_and_time(classified_df).select(
        "monitor_id", minute_start, "prediction", _unit_count("n")
    )
    keys = ["monitor_id", "minute_start", "prediction"]
    return merge_rows(
        lines_df, lambda df: sum_columns(df, keys, ["n"]), folder, trigger_policy
    )


def upsert_beats(
    classified_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Upsert beats by `monitor_id` and `sent_at`, keeping the most recently received record."""
    keys = ["monitor_id", "sent_at"]
    value_cols = ["received_at", "line_id", "prediction"]

    def merge(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*value_cols)).alias("last")
        beats_df = df.groupBy(*keys).agg(latest, F.sum("n_lines").alias("n_lines"))
        return beats_df.select(*keys, "last.*", "n_lines")

    lines_df = filter_with_sender_and_time(classified_df).select(
        *keys, *value_cols, _unit_count("n_lines")
    )
    return merge_rows(lines_df, merge, folder, trigger_policy)


def track_latest_beats(
    classified_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Track each monitor's most recently sent beat and total line count."""
    latest = F.max(struct("sent_at", "line_id", "prediction"))
    latest_cols = (
        latest[name].alias(name) for name in ("line_id", "sent_at", "prediction")
    )
    by_monitor = filter_with_sender_and_time(classified_df).groupBy("monitor_id")
    status_df = by_monitor.agg(*latest_cols, count("*").alias("n_lines"))
    return upsert_rows(status_df, ["monitor_id"], folder, trigger_policy)


def track_delays(
    feed_df: DataFrame, folder: str, trigger_policy: Pace = LIVE
) -> DataFrame:
    """Track each monitor's maximum delay and estimate its p50 and p95 with a mergeable sketch."""
    delay_us = micros_between(col("sent_at"), col("received_at"))
    quantiles = percentile_approx(delay_us, [0.5, 0.95], _QUANTILE_ACCURACY)
    delays_df = (
        filter_with_sender_and_time(feed_df)
        .groupBy("monitor_id")
        .agg(
            count("*").alias("n"),
            F.max(delay_us).alias("max_us"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p95_us"),
        )
    )
    return upsert_rows(delays_df, ["monitor_id"], folder, trigger_policy)


def filter_with_sender_and_time(lines_df: DataFrame) -> DataFrame:
    """Keep rows where both `monitor_id` and `sent_at` are non-null."""
    return lines_df.filter(col("monitor_id").isNotNull() & col("sent_at").isNotNull())


def _arrival_second() -> Column:
    return floor_timestamp(col("received_at"), 1).alias("batch_time")


def _unit_count(name: str) -> Column:
    return lit(1).cast("bigint").alias(name)
