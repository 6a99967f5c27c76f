"""Parse comma-separated text into signals, recording a rejection reason for each invalid line.

Training lines contain a signal followed by its label and are parsed as 32-bit floats. Live lines
contain only the signal and are parsed as doubles. Signals are not padded, truncated or imputed.
None of the transformations shuffle, so they also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from pulsegrid.functions.expressions import prevent_inlining
from pulsegrid.functions.numbers import (
    count_fields,
    is_blank,
    is_finite,
    parse_numeric_fields,
    parse_numbers,
)
from pulsegrid.functions.validity import is_valid_label, is_valid_signal
from pulsegrid.shape import HEARTBEAT, SignalShape


def parse_training_lines(
    lines_df: DataFrame, shape: SignalShape = HEARTBEAT
) -> DataFrame:
    """Parse and validate each `line` as `shape.width` samples followed by a label.

    Adds `is_valid`. Valid lines get `features` and `label`. Invalid lines get a `reason` ('blank',
    'width', 'sample' or 'label') and `bad_cell`, the index of the first invalid field.
    """
    n_fields = shape.width + 1
    line = col("line")
    numbers = col("_numbers")
    is_valid = col("is_valid")
    first_non_finite = array_position(transform(numbers, is_finite), False) - 1
    invalid_index = (
        when(first_non_finite >= 0, first_non_finite).otherwise(shape.width).cast("int")
    )
    value_reason = when(invalid_index < shape.width, "sample").otherwise("label")
    return (
        lines_df.withColumn(
            "_numbers", prevent_inlining(parse_numbers(line, n_fields, "float"))
        )
        .withColumn("is_valid", _is_labelled_signal(numbers, shape))
        .withColumns(
            {
                "features": when(is_valid, _extract_features(numbers, shape)),
                "label": when(is_valid, _extract_label(numbers, shape)),
                "reason": when(
                    ~is_valid, _rejection_reason(line, numbers, n_fields, value_reason)
                ),
                "bad_cell": when(
                    ~is_valid & (size(numbers) == n_fields), invalid_index
                ),
            }
        )
        .drop("_numbers")
    )


def parse_live_lines(lines_df: DataFrame, width: int = HEARTBEAT.width) -> DataFrame:
    """Parse and validate each `line` as exactly `width` samples.

    Adds `is_valid`. Valid lines get `features`. Invalid lines get a `reason` ('blank', 'width' or
    'sample') and the field count `n_cells`, which is 0 for blank lines.
    """
    line = col("line")
    numbers = col("_numbers")
    is_valid = col("is_valid")
    return (
        lines_df.withColumn(
            "_numbers", prevent_inlining(parse_numbers(line, width, "double"))
        )
        .withColumn("is_valid", is_valid_signal(numbers, width))
        .withColumns(
            {
                "features": when(is_valid, numbers),
                "reason": when(
                    ~is_valid, _rejection_reason(line, numbers, width, lit("sample"))
                ),
                "n_cells": when(
                    ~is_valid, when(is_blank(line), 0).otherwise(count_fields(line))
                ),
            }
        )
        .drop("_numbers")
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the raw text and validation columns."""
    return parsed_df.filter("is_valid").drop(
        "line", "is_valid", "reason", "bad_cell", "n_cells"
    )


def get_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw text and rejection reason."""
    return parsed_df.filter(~col("is_valid")).drop("is_valid", "features", "label")


def split_fields(lines_df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Split each non-blank line into a fixed-length string array, `cells`.

    Short lines are padded and long lines are truncated; `n_cells` holds the original field count.
    Empty fields become null.
    """
    n_fields = shape.width + 1
    line = col("line")
    padded = concat(split(line, ",", n_fields + 1), array_repeat(lit(""), n_fields))
    fields = transform(
        F.slice(padded, 1, n_fields), lambda field: when(field != "", field)
    )
    return lines_df.filter(~is_blank(line)).withColumns(
        {"n_cells": count_fields(line), "cells": fields}
    )


def columns_to_array(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the given columns of a wide table with a single array column, `cells`."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, array(*columns).alias("cells"))


def assemble_features(df: DataFrame, shape: SignalShape = HEARTBEAT) -> DataFrame:
    """Replace `cells` with `features` and `label`, dropping rows with a null or invalid field."""
    numbers = col("_numbers")
    return (
        df.withColumn(
            "_numbers", prevent_inlining(parse_numeric_fields(col("cells"), "float"))
        )
        .filter(_is_labelled_signal(numbers, shape))
        .withColumns(
            {
                "features": _extract_features(numbers, shape),
                "label": _extract_label(numbers, shape),
            }
        )
        .drop("cells", "_numbers")
    )


def _extract_features(numbers: Column, shape: SignalShape) -> Column:
    return F.slice(numbers, 1, shape.width).cast("array<double>")


def _extract_label(numbers: Column, shape: SignalShape) -> Column:
    # Adding zero normalises a label of -0.0 to 0.0.
    return get(numbers, shape.width).cast("double") + 0.0


def _is_labelled_signal(numbers: Column, shape: SignalShape) -> Column:
    return is_valid_signal(numbers, shape.width + 1) & is_valid_label(
        _extract_label(numbers, shape), shape
    )


def _rejection_reason(
    line: Column, numbers: Column, n_fields: int, default_reason: Column
) -> Column:
    has_wrong_width = size(numbers) != n_fields
    return (
        when(is_blank(line), "blank")
        .when(has_wrong_width, "width")
        .otherwise(default_reason)
    )
