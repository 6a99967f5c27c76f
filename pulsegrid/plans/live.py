"""Streaming jobs that process all available data in the warehouse's feed tables, then stop.

Each job returns the current state of its output table. Rerunning with the same `output` reads only
the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import parsing
from pulsegrid.plans import application
from pulsegrid.sources.arrivals import LOW_LATENCY
from pulsegrid.sources.model_store import ModelStore
from pulsegrid.sources.storage import new_scratch_path
from pulsegrid.sources.tables import stream_table, table_path
from pulsegrid.streaming import monitoring, serving
from pulsegrid.streaming.episodes import EpisodeTracker
from pulsegrid.streaming.runner import BACKLOG, UNTIL_CAUGHT_UP
from pulsegrid.streaming.running_scores import track_metrics
from pulsegrid.streaming.sinks import append_rows


def serve_live_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the feed in one-second batches with the latest model, quarantining invalid lines."""
    return _serve(spark, data_dir, output, echo=False)


def replay_to_console(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded feed instead of reading a socket; print each batch's first predictions.

    The result is empty if no model has been saved yet.
    """
    if ModelStore.in_warehouse(spark, data_dir).newest() is None:
        return serving.FeedServer(spark, _folder(spark, output)).predictions()
    return _serve(spark, data_dir, output, echo=True)


def stream_model_rollover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each line with the model that was active when it arrived."""
    feed = stream_table(spark, data_dir, "live_lines", LOW_LATENCY)
    store = ModelStore.in_warehouse(spark, data_dir)
    predictions = serving.serve_with_rollover(
        feed, store, _folder(spark, output), BACKLOG
    )
    return predictions.drop("batch_id")


def stream_score_each_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each line with the latest logistic, SVM and network models side by side."""
    predictions = serving.family_votes(
        _read_feed(spark, data_dir), ModelStore.in_warehouse(spark, data_dir)
    )
    return append_rows(predictions, _folder(spark, output), BACKLOG)


def stream_parse_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse valid lines into feature vectors as they arrive."""
    valid_lines = parsing.get_valid_rows(_read_parsed_feed(spark, data_dir)).select(
        "line_id", "monitor_id", "features"
    )
    return append_rows(valid_lines, _folder(spark, output), BACKLOG)


def stream_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed lines to a dead-letter table with their rejection reason."""
    invalid_lines = parsing.get_invalid_rows(_read_parsed_feed(spark, data_dir)).drop(
        "sent_at"
    )
    return append_rows(invalid_lines, _folder(spark, output), BACKLOG)


def stream_batch_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log the total and rejected line counts for each second of the feed."""
    return monitoring.log_arrivals(
        _read_parsed_feed(spark, data_dir), _folder(spark, output), BACKLOG
    )


def stream_batch_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the first 20 predictions of each second of the feed."""
    classified = _classified(spark, data_dir)
    return monitoring.preview_arrivals(classified, _folder(spark, output), BACKLOG)


def stream_class_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the predicted classes per monitor and minute, including late-arriving lines."""
    return monitoring.count_classes(
        _classified(spark, data_dir), _folder(spark, output), BACKLOG
    )


def stream_beat_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one prediction per beat, replacing it when a monitor resends the beat."""
    beats = monitoring.upsert_beats(
        _classified(spark, data_dir), _folder(spark, output), BACKLOG
    )
    return beats.drop("received_at")


def stream_monitor_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the predicted class of each monitor's latest beat."""
    classified = _classified(spark, data_dir)
    return monitoring.track_latest_beats(classified, _folder(spark, output), BACKLOG)


def stream_abnormal_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track episodes of 3+ consecutive abnormal beats per monitor, updating them for late data."""
    tracker = EpisodeTracker(spark, _folder(spark, output))
    tracker.track(_classified(spark, data_dir), BACKLOG)
    return tracker.episodes()


def live_delay_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track arrival latency quantiles for each monitor."""
    return monitoring.track_delays(
        _read_feed(spark, data_dir), _folder(spark, output), BACKLOG
    )


def stream_running_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each search's accuracy and weighted F1 as its test predictions arrive."""
    predictions = stream_table(spark, data_dir, "test_predictions")
    return track_metrics(predictions, _folder(spark, output), BACKLOG)


def _serve(
    spark: SparkSession, data_dir: str, output: str | None, *, echo: bool
) -> DataFrame:
    feed = stream_table(spark, data_dir, "live_lines", LOW_LATENCY)
    models_path = table_path(data_dir, "saved_models")
    return application.serve(
        feed, models_path, _folder(spark, output), UNTIL_CAUGHT_UP, echo=echo
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "live_lines")


def _read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_live_lines(_read_feed(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ModelStore.in_warehouse(spark, data_dir).newest()
    return serving.classified_lines(_read_feed(spark, data_dir), model)
