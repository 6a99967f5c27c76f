"""Validate archived `features` and `label` columns to separate usable from unusable beats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsegrid.functions.validity import (
    get_features_status,
    is_valid_label,
    is_valid_signal,
    get_label_status,
)
from pulsegrid.shape import HEARTBEAT, SignalShape


def filter_scorable(beats_df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Return beats whose features are valid for scoring, regardless of label."""
    return beats_df.filter(is_valid_signal(col("features"), shape.width))


def filter_usable(beats_df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Return beats whose features and label are valid for training or testing."""
    return filter_scorable(beats_df.filter(is_valid_label(col("label"), shape)), shape)


def with_validation_states(
    beats_df: DataFrame, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Add `features_state` and `label_state`, which are both 'ok' for a usable beat."""
    return beats_df.withColumns(
        {
            "features_state": get_features_status(col("features"), shape),
            "label_state": get_label_status(col("label"), shape),
        }
    )


def filter_unusable(beats_df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Return beats that would cause training to fail, with their validation states."""
    return with_validation_states(beats_df, shape).filter(
        "features_state != 'ok' OR label_state != 'ok'"
    )
