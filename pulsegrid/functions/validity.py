"""Validation of signals and labels for training, inference and evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, rint, size, when

from pulsegrid.functions.numbers import all_finite
from pulsegrid.shape import SignalShape


def is_not_missing(value: Column) -> Column:
    """Check that a label or prediction is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_valid_signal(features: Column, width: int) -> Column:
    """Check that the array contains exactly `width` finite samples."""
    return (size(features) == width) & all_finite(features)


def is_valid_label(label: Column, shape: SignalShape) -> Column:
    """Check that the label is a class of `shape`. The range filter is pushed down to Parquet."""
    return label.between(0, shape.n_classes - 1) & (label == rint(label))


def get_features_status(features: Column, shape: SignalShape) -> Column:
    """Return the first matching status: 'missing', 'width', 'not_finite' or 'ok'."""
    return (
        when(features.isNull(), "missing")
        .when(size(features) != shape.width, "width")
        .when(~all_finite(features), "not_finite")
        .otherwise("ok")
    )


def get_label_status(label: Column, shape: SignalShape) -> Column:
    """Return the first matching status: 'missing', 'out_of_range', 'fractional' or 'ok'."""
    return (
        when(~is_not_missing(label), "missing")
        .when(~label.between(0, shape.n_classes - 1), "out_of_range")
        .when(label != rint(label), "fractional")
        .otherwise("ok")
    )
