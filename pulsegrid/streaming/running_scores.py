"""Running accuracy and weighted F1 for each search, computed from streamed test predictions."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsegrid.functions.f1 import f1_from_counts
from pulsegrid.functions.validity import is_not_missing
from pulsegrid.streaming.runner import LIVE, Pace
from pulsegrid.streaming.sinks import upsert_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONFUSION_KEYS = ["search_id", "label", "prediction"]
_CONFUSION_SCHEMA = "search_id bigint, label double, prediction double, n bigint"
_STATE_SCHEMA = "classes array<double>, tallies array<array<bigint>>"
_METRICS_SCHEMA = "search_id bigint, n bigint, accuracy double, f1 double"


def track_metrics(
    predictions_df: DataFrame, folder: str, policy: Pace = LIVE
) -> DataFrame:
    """Maintain a metrics table in `folder` with one row per search, and return it.

    F1 is not additive across batches, but per-class counts are. They are kept in Spark's state
    store, so a batch updates only its own searches and never reads the table back. Each task
    pre-aggregates its rows, so a search with most of the rows does not skew the shuffle.
    """
    valid_df = predictions_df.where(
        is_not_missing(col("label")) & is_not_missing(col("prediction"))
    )
    confusion_df = valid_df.select(*_CONFUSION_KEYS).mapInArrow(
        _count_confusion_cells, _CONFUSION_SCHEMA
    )
    metrics_df = confusion_df.groupBy("search_id").applyInPandasWithState(
        _update_search_state,
        _METRICS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return upsert_rows(metrics_df, ["search_id"], folder, policy)


def _count_confusion_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(_CONFUSION_KEYS, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n"}
        )
        yield from counts.select([*_CONFUSION_KEYS, "n"]).to_batches()


def _update_search_state(
    key: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a search's per-class label, prediction and true-positive counts; yield its metrics."""
    classes, counts = (
        state.get if state.exists else ([], np.zeros((0, 3), dtype=np.int64))
    )
    for confusion_pdf in arrivals:
        labels, predictions, n = (
            confusion_pdf[name].to_numpy() for name in ("label", "prediction", "n")
        )
        label_counts = np.column_stack([n, 0 * n, n * (labels == predictions)])
        partial_counts = np.concatenate([counts, label_counts, np.outer(n, [0, 1, 0])])
        classes, class_indices = np.unique_inverse(
            np.concatenate([classes, labels, predictions])
        )
        counts = np.zeros((len(classes), 3), dtype=np.int64)
        np.add.at(counts, class_indices, partial_counts)
    state.update((classes.tolist(), counts.tolist()))
    n, _, n_correct = counts.sum(axis=0)
    metrics = {"search_id": key, "n": [n], "accuracy": [n_correct / n]}
    yield pd.DataFrame(metrics | {"f1": [f1_from_counts(*counts.T)]})
