"""Tests that streaming job output is independent of micro-batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from pulsegrid.plans import deliveries, deliveries_sql, live, live_sql
from pulsegrid.sources.arrivals import Arrivals
from pulsegrid.sources.batch_table import BatchTable
from pulsegrid.sources.feeds import folder_feed, read_socket_feed
from pulsegrid.sources.model_store import ModelStore
from pulsegrid.sources.tables import (
    SCHEMAS,
    create_local_dataframe,
    stream_table,
    table_path,
)
from pulsegrid.streaming.episodes import EpisodeTracker
from pulsegrid.streaming.runner import BACKLOG
from pulsegrid.streaming.running_scores import track_metrics
from tests import made_up
from tests.compare import assert_matches_sql, run_sql

TABLES = made_up.make_edge_case_tables()
ONE_FILE_PER_BATCH = Arrivals(0, files_per_batch=1)
VALID_LINE = made_up.to_csv_line([0.5] * 187)
STREAMING_JOBS = {
    deliveries.stream_csv_arrivals: ("csv_lines", deliveries_sql.CLASS_TOTALS),
    live.stream_running_scores: ("test_predictions", live_sql.RUNNING_METRICS),
    live.stream_parse_lines: ("live_lines", live_sql.PARSED_LINES),
    live.stream_rejected_lines: ("live_lines", live_sql.REJECTED_LINES),
    live.stream_batch_log: ("live_lines", live_sql.ARRIVAL_LOG),
    live.stream_batch_preview: ("live_lines", live_sql.ARRIVAL_PREVIEW),
    live.stream_class_counts: ("live_lines", live_sql.CLASS_COUNTS),
    live.stream_beat_upsert: ("live_lines", live_sql.DEDUPLICATED_BEATS),
    live.stream_monitor_latest: ("live_lines", live_sql.LATEST_BEATS),
    live.stream_model_rollover: ("live_lines", live_sql.PREDICTIONS_BY_RELEASE),
    live.stream_abnormal_episodes: ("live_lines", live_sql.ABNORMAL_EPISODES),
}


def write_part_file(
    data_dir: Path, table_name: str, part: int, rows: list[dict]
) -> None:
    made_up.write_table(
        f"{table_path(str(data_dir), table_name)}/part-{part}.parquet", table_name, rows
    )


def delete_checkpoint_commit(output: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (output / "checkpoint" / "commits" / filename).unlink()


@pytest.fixture
def store(spark, hostile_warehouse) -> ModelStore:
    return ModelStore.in_warehouse(spark, hostile_warehouse)


@pytest.fixture
def feed(spark, tmp_path):
    """Stream the edge-case lines in three micro-batches, the second of which is empty."""
    lines = TABLES["live_lines"]
    for part, rows in enumerate([lines[::2], [], lines[1::2]]):
        path = tmp_path / "feed" / f"{part}.parquet"
        made_up.write_table(path, "live_lines", rows)
        os.utime(path, (time.time() + part,) * 2)
    return folder_feed(spark, f"{tmp_path}/feed", ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_output_is_exactly_once_after_crash_and_restart(
    spark, hostile_warehouse, tmp_path, job
):
    (table_name, expected_sql), data_dir, output = (
        STREAMING_JOBS[job],
        tmp_path / "tables",
        tmp_path / "output",
    )
    write_part_file(data_dir, "saved_models", 0, TABLES["saved_models"])
    write_part_file(data_dir, table_name, 0, TABLES[table_name][::2])
    job(spark, str(data_dir), str(output))
    delete_checkpoint_commit(output, 0)
    write_part_file(data_dir, table_name, 1, TABLES[table_name][1::2])
    assert_matches_sql(
        job(spark, str(data_dir), str(output)), expected_sql, hostile_warehouse
    )


def test_serving_requires_a_model(spark, modelless_warehouse):
    with pytest.raises(LookupError, match="no model to serve"):
        live.serve_live_feed(spark, modelless_warehouse)


def test_console_shows_first_twenty_predictions(spark, hostile_warehouse, capsys):
    served_df = live.replay_to_console(spark, hostile_warehouse)
    expected = run_sql(
        f"""SELECT prediction::INT::VARCHAR FROM ({live_sql.LINE_PREDICTIONS})
            JOIN live_lines USING (line_id) ORDER BY received_at, line_id LIMIT 20""",
        hostile_warehouse,
    )
    header, printed = capsys.readouterr().out.split(" UTC: ")
    assert (
        header.startswith("Batch 0 at ") and printed.split() == expected[0].to_pylist()
    )
    predictions_df = served_df.drop("batch_id", "batch_time")
    assert_matches_sql(predictions_df, live_sql.LINE_PREDICTIONS, hostile_warehouse)


def test_socket_feed_schema_matches_folder_feed(spark):
    # The socket source does not connect until a query starts.
    feed = read_socket_feed(spark)
    assert feed.isStreaming
    assert ", ".join(map(" ".join, feed.dtypes)) == SCHEMAS["live_lines"]


def test_running_metrics_do_not_reread_previous_batches(
    spark, hostile_warehouse, tmp_path
):
    for part in range(4):
        write_part_file(
            tmp_path, "test_predictions", part, TABLES["test_predictions"][part::4]
        )
    predictions_df = stream_table(
        spark, str(tmp_path), "test_predictions", ONE_FILE_PER_BATCH
    )
    with patch.object(
        BatchTable, "_read", autospec=True, side_effect=BatchTable._read
    ) as read_spy:
        metrics_df = track_metrics(predictions_df, f"{tmp_path}/output", BACKLOG)
    assert read_spy.call_count == 1
    assert_matches_sql(metrics_df, live_sql.RUNNING_METRICS, hostile_warehouse)


def test_late_data_extends_merges_splits_and_removes_episodes(spark, tmp_path):
    def process_batch(batch_index: int, predictions: dict[int, float]) -> list[tuple]:
        received_at = made_up.START_TIME + timedelta(hours=batch_index)
        lines = [
            {
                "monitor_id": 1,
                "sent_at": made_up.START_TIME + timedelta(seconds=offset),
                "line_id": 0,
            }
            | {"received_at": received_at, "prediction": prediction}
            for offset, prediction in predictions.items()
        ]
        create_local_dataframe(spark, lines, schema).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        tracker.track(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"), BACKLOG
        )
        start = made_up.START_TIME.timestamp()
        return [
            (
                row.started_at.timestamp() - start,
                row.ended_at.timestamp() - start,
                row.class_counts,
            )
            for row in sorted(tracker.episodes().collect())
        ]

    schema = f"{SCHEMAS['live_lines']}, prediction double"
    tracker = EpisodeTracker(spark, f"{tmp_path}/output")
    first_batch = {
        0: 0,
        1: 1,
        2: 1,
        3: 2,
        4: 0,
        59: 3,
        60: 3,
        300: 4,
        301: 0,
        302: 1,
        900: 1,
    }
    assert process_batch(0, first_batch) == [
        (1, 3, [0, 2, 1, 0, 0]),
        (59, 300, [0, 0, 0, 2, 1]),
    ]
    assert process_batch(1, {4: 1, 301: 2}) == [(1, 900, [0, 5, 2, 2, 1])]
    assert process_batch(2, {3: 0, 30: 0, 200: 0}) == [(300, 900, [0, 2, 1, 0, 1])]
