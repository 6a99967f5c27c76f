"""Helpers for comparing Spark results with DuckDB, and reference implementations of the metrics."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from pulsegrid.plans.common_sql import SCREENED_BEATS_CTE


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    expected = run_sql(query, data_dir)
    dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert actual_df.dtypes == dtypes
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def load_usable_arrays(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load the ids, features and labels of a warehouse's usable beats, sorted by id."""
    beats = run_sql(
        f"WITH {SCREENED_BEATS_CTE} FROM usable_beats ORDER BY beat_id", data_dir
    )
    ids, features, labels = (np.array(column.to_pylist()) for column in beats.columns)
    return ids, features, labels.astype(int)


def columns(df: DataFrame, order_by: str, *names: str) -> list[np.ndarray]:
    """Collect the named columns as NumPy arrays, sorted by `order_by`."""
    table = df.toArrow().sort_by(order_by)
    return [np.array(table[name].to_pylist()) for name in names]


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def reference_f1(labels, predictions) -> float:
    """Compute weighted F1 directly from per-class precision and recall."""
    pair_counts = Counter(zip(labels, predictions))
    predicted_counts = Counter(predictions)
    total = 0.0
    for label, support in Counter(labels).items():
        if true_positives := pair_counts[label, label]:
            precision = true_positives / predicted_counts[label]
            recall = true_positives / support
            total += support * 2 * precision * recall / (precision + recall)
    return total / len(labels)


def f1_from_confusion_matrix(confusion_matrix) -> float:
    """Expand a confusion matrix into labels and predictions and return their `reference_f1`."""
    counts = np.array(confusion_matrix)
    labels, predictions = np.repeat(
        np.indices(counts.shape).reshape(2, -1), counts.ravel(), axis=1
    )
    return reference_f1(labels, predictions)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
