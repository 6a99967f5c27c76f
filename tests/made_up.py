"""Test data generators. All beats, monitors and malformed lines here are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid import HEARTBEAT, SignalShape
from pulsegrid.families import MODEL_FAMILIES, VALIDATION_METHODS
from pulsegrid.sources.tables import SCHEMAS, create_local_dataframe, table_path

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
TINY_SHAPE = SignalShape(width=4, n_classes=3)

EDGE_CASE_NUMBERS = [
    "+0.3",
    ".25",
    "0.",
    "25E-2",
    " 0.5",
    "\t0.2\x0b",
    "-0",
    "1e-60",
    "3.5e+39",
    "007",
]
INVALID_NUMBERS = [
    *(
        "",
        " ",
        "x",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "4.1e",
        "e5",
        ".",
        "+",
        "+-1",
    ),
    *("1f", "2d", "0x1p3", "1_0", "0.3.1", "0.2 5", "\x010.5", "\xa00.25", '"1"'),
    *("０.５", "−0.1"),
]
LABEL_STRINGS = [
    "0",
    "1.0",
    "2e0",
    " 3 ",
    "+4.",
    "-0",
    "0\r",
    "5",
    "-1",
    "1.5",
    "N",
    "",
    "1e39",
]


def write_table(path: Path | str, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_warehouse(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a warehouse with the given rows and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def make_separable_beats(
    labels, shape: SignalShape = TINY_SHAPE, noise: float = 0.1
) -> list[dict]:
    """Generate one beat per label by adding Gaussian noise to its class centroid."""
    rng = np.random.default_rng(7)
    centroids = (
        np.arange(shape.width) % shape.n_classes == np.arange(shape.n_classes)[:, None]
    )
    return [
        {
            "beat_id": beat_id,
            "features": rng.normal(centroids[label], noise).astype("float32").tolist(),
            "label": float(label),
        }
        for beat_id, label in enumerate(labels)
    ]


def make_beats_df(spark: SparkSession, beats: list[dict]) -> DataFrame:
    return create_local_dataframe(spark, beats, SCHEMAS["beats"])


def to_csv_line(values) -> str:
    return ",".join(f"{value:.9e}" for value in values)


def make_model_row(
    model_id: int, family: str, saved_at: datetime, scale: float = 1.0
) -> dict:
    rng = np.random.default_rng(model_id)
    n_hidden = 8 if family == "network" else 0

    def random_weights(n_rows: int, n_cols: int) -> list:
        values = rng.normal(0, scale, (n_rows, n_cols))
        return (values - values.mean(axis=1, keepdims=True)).tolist()

    return {
        "model_id": model_id,
        "family": family,
        "saved_at": saved_at,
        "weights": random_weights(5, n_hidden or HEARTBEAT.width),
        "bias": rng.normal(0, scale / 10, 5).tolist(),
        "hidden_weights": random_weights(n_hidden, HEARTBEAT.width),
        "hidden_bias": rng.normal(0, scale, n_hidden).tolist(),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    file_names = ["a.csv", "A.csv", "a.csv ", "unité [1].csv"]
    return {
        "csv_lines": [
            {
                "line_id": line_id,
                "file_name": rng.choice(file_names),
                "line_no": rng.randint(1, 90),
                "line": _random_line(
                    rng, _random_cells(rng) + [rng.choice(LABEL_STRINGS)]
                ),
            }
            for line_id in range(300)
        ],
        "csv_cells": [_random_cell_row(rng, row_id) for row_id in range(150)],
        "beats": [_random_beat(rng, beat_id) for beat_id in range(-20, 280)],
        "live_lines": [
            _random_live_line(rng, line_id) for line_id in rng.sample(range(999), 400)
        ],
        "saved_models": [
            make_model_row(1, "logistic", START_TIME + timedelta(seconds=1), scale=0),
            make_model_row(2, "network", START_TIME + timedelta(seconds=1), scale=0),
            make_model_row(4, "logistic", START_TIME + timedelta(seconds=3), scale=300),
            make_model_row(6, "network", START_TIME + timedelta(days=1)),
            make_model_row(9, "network", START_TIME + timedelta(seconds=2)),
        ],
        "tuning_searches": [_search(rng, search_id) for search_id in range(60)],
        "validation_predictions": [
            _random_prediction(rng)
            | {
                "grid_idx": rng.choice([-1, 0, 0, 1, 2, 3, 40]),
                "fold": rng.randint(0, 5),
            }
            for _ in range(1500)
        ],
        "test_predictions": [_random_prediction(rng) for _ in range(500)],
    }


def _random_cells(rng: random.Random) -> list[str]:
    cells = [f"{rng.random():.6e}" for _ in range(HEARTBEAT.width)]
    for candidates, probability in (
        (EDGE_CASE_NUMBERS, 0.5),
        (INVALID_NUMBERS, 0.25),
        (INVALID_NUMBERS, 0.05),
    ):
        if rng.random() < probability:
            cells[rng.choice([0, 2, 10, 186])] = rng.choice(candidates)
    return cells


def _random_line(rng: random.Random, cells: list[str]) -> str | None:
    line = ",".join(cells)
    malformed_lines = [None, "", " \t\r", "\xa0", ",", "," * 187, "," * 186]
    malformed_lines += [line[:99], line + ",", line * 3]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _random_cell_row(rng: random.Random, row_id: int) -> dict:
    cells = [*_random_cells(rng), rng.choice(LABEL_STRINGS)]
    if rng.random() < 0.15:
        cells[rng.choice([0, 50, 187])] = rng.choice([None, "1,2"])
    return {
        "row_id": row_id,
        "file_name": "a.csv",
        **{f"c{i}": c for i, c in enumerate(cells)},
    }


def _random_beat(rng: random.Random, beat_id: int) -> dict:
    features = [rng.random() for _ in range(HEARTBEAT.width - 2)] + [0.1, 0.0]
    if rng.random() < 0.15:
        features[rng.choice([0, 90, 184])] = rng.choice(
            [None, NAN, INF, -INF, -7.0, 1e6]
        )
    if rng.random() < 0.1:
        features = rng.choice([None, [], features[1:], features * 2])
    return {
        "beat_id": beat_id,
        "record_id": rng.choice([None, 1, 1, 1, 2, 3]),
        "features": features,
        "label": rng.choice(
            [0.0, 0.0, 1.0, 2.0, 4.0] * 3 + [None, NAN, INF, -1.0, 4.5, 1.5]
        ),
    }


def _random_live_line(rng: random.Random, line_id: int) -> dict:
    sent_times = [
        START_TIME + timedelta(seconds=offset)
        for offset in (-86400, -0.5, 0, 59.999999, 60, 7200)
    ]
    before_epoch = datetime(1969, 1, 1, 0, 0, 30, tzinfo=timezone.utc)
    return {
        "line_id": line_id,
        "monitor_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
        "sent_at": rng.choice([None, before_epoch, *sent_times]),
        "received_at": START_TIME + timedelta(seconds=int(rng.expovariate(0.08)) / 4),
        "line": _random_line(rng, _random_cells(rng)),
    }


def _search(rng: random.Random, search_id: int) -> dict:
    def sample_values(candidates: list) -> list | None:
        return rng.choice(
            [None, *(rng.choices(candidates, k=size) for size in range(4))]
        )

    started_at = START_TIME + timedelta(seconds=rng.randint(0, 9))
    end_times = [
        started_at + timedelta(seconds=seconds) for seconds in (-1, 0, 0.000001, 12.5)
    ]
    return {
        "search_id": search_id,
        "run_id": rng.choice([1, 1, 2, 3, 100 + search_id]),
        "family": rng.choice(MODEL_FAMILIES),
        "method": rng.choice(VALIDATION_METHODS),
        "reg_params": sample_values([1.0, 0.0, 0.0, None]),
        "elastic_nets": sample_values([1.0, 0.0, None]),
        "step_sizes": sample_values([1.0, 0.01]),
        "max_iters": sample_values([10, 100, None]),
        "started_at": started_at,
        "ended_at": rng.choice([None, *end_times]),
    }


def _random_prediction(rng: random.Random) -> dict:
    label = rng.choice([0.0] * 12 + [1.0, 1.0, 2.0, 2.0, 3.0, 7.5, None, NAN])
    noisy_predictions = [0.0, 1.0, 4.0, -1.0, 0.5, None, NAN]
    return {
        "search_id": rng.choice([2, rng.randint(-3, 54), rng.randint(-3, 54)]),
        "beat_id": rng.choice([5, rng.randint(-30, 60), rng.randint(-30, 60)]),
        "label": label,
        "prediction": label if rng.random() < 0.8 else rng.choice(noisy_predictions),
    }
