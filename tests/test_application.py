"""End-to-end tests on small synthetic signals, from CSV files to served predictions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from pulsegrid import cli
from pulsegrid.families import MODEL_FAMILIES, ParamGrid
from pulsegrid.training.recordings import validate_by_recording
from pulsegrid.training.settings import TrainingSettings
from tests import made_up
from tests.compare import f1_from_confusion_matrix
from tests.made_up import TINY_SHAPE, to_csv_line, make_beats_df, make_separable_beats

LIVE_LABELS = [2, 0, 1] * 4
SHORT_GRID = ParamGrid(max_iters=(15,))


def write_live_lines(output_dir: str, part_id: int) -> None:
    lines = [
        to_csv_line(beat["features"]) for beat in make_separable_beats(LIVE_LABELS)
    ] + ["1,2"]
    rows = [
        {"line_id": 100 * part_id + i, "received_at": made_up.START_TIME, "line": line}
        for i, line in enumerate(lines)
    ]
    made_up.write_table(f"{output_dir}/{part_id}.parquet", "live_lines", rows)


def test_validation_holds_out_entire_recordings(spark):
    # Only recording 0 has class 2, so models evaluated on it are never trained on that class.
    beats = make_separable_beats([0, 1] * 40 + [2] * 10)
    beats = [
        b | {"record_id": 0 if b["label"] == 2 else 1 + b["beat_id"] // 20}
        for b in beats
    ]
    beats_df = make_beats_df(
        spark, [*beats, beats[0] | {"beat_id": -1, "record_id": None}]
    )
    settings = TrainingSettings(TINY_SHAPE, n_folds=2)
    rows = validate_by_recording(beats_df, settings).collect()
    for family in MODEL_FAMILIES:
        family_rows = sorted(row for row in rows if row.family == family)
        assert [(row.n, row.accuracy) for row in family_rows] == [(10, 0)] + [
            (20, 1)
        ] * 4
        assert sorted(row.fold for row in family_rows) == [0, 0, 0, 1, 1]
        pooled_confusion = np.sum([row.confusion for row in family_rows], axis=0)
        assert family_rows[0].family_f1 == pytest.approx(
            f1_from_confusion_matrix(pooled_confusion)
        )
    assert (
        validate_by_recording(beats_df.filter("record_id = 1"), settings).collect()
        == []
    )


def test_cli_saves_named_query_result(spark, hostile_warehouse, tmp_path):
    cli.main(
        [
            "query",
            "beats_training_check",
            hostile_warehouse,
            "--save",
            f"{tmp_path}/states",
        ]
    )
    assert (
        sum(row.n_beats for row in spark.read.parquet(f"{tmp_path}/states").collect())
        == 300
    )


def test_cli_validates_and_forwards_output_option(spark, hostile_warehouse, tmp_path):
    cli.main(
        ["query", "csv_rejected_lines", hostile_warehouse, "--output", str(tmp_path)]
    )
    assert not spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()
    with pytest.raises(SystemExit, match="needs --output"):
        cli.main(["query", "svm_fit_predict", hostile_warehouse])
    with pytest.raises(SystemExit, match="takes no --output"):
        cli.main(
            ["query", "csv_file_audit", hostile_warehouse, "--output", str(tmp_path)]
        )
