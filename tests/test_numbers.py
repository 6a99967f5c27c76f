"""Compare number parsing with a Python reference on exhaustively generated short strings."""

import math
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from pulsegrid.functions.numbers import (
    all_finite,
    is_finite,
    parse_number,
    parse_numbers,
)
from pulsegrid.sources.tables import create_local_dataframe
from tests.made_up import INF, NAN, INVALID_NUMBERS, EDGE_CASE_NUMBERS

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
INPUT_STRINGS = (
    EDGE_CASE_NUMBERS
    + INVALID_NUMBERS
    + ["".join(text) for text in product("19.e+- d", repeat=5)]
)


def parse_reference_number(text: str, dtype: type) -> float | None:
    with np.errstate(over="ignore"):
        value = float(dtype(text)) if NUMBER_PATTERN.fullmatch(text) else NAN
    return value if math.isfinite(value) else None


@pytest.mark.parametrize(
    "number_type, dtype", [("float", np.float32), ("double", np.float64)]
)
def test_parses_only_finite_ascii_numbers(spark, number_type, dtype):
    cells_df = create_local_dataframe(
        spark, [{"cell": text} for text in INPUT_STRINGS], "cell string"
    )
    from_cell = parse_number(col("cell"), number_type)
    from_line = parse_numbers(concat(lit("x,"), "cell", lit(",1")), 3, number_type)[1]
    parsed_df = cells_df.select(
        "cell", *(when(is_finite(value), value) for value in (from_cell, from_line))
    )
    for text, *values in parsed_df.collect():
        assert values == [parse_reference_number(text, dtype)] * 2, repr(text)


@pytest.mark.parametrize("number_type", ["float", "double"])
def test_all_finite_rejects_null_nan_and_infinity(spark, number_type):
    arrays = [
        [0.0, -3e38, 3e38],
        None,
        *([1.0, invalid, 2.0] for invalid in (None, NAN, INF, -INF)),
    ]
    df = create_local_dataframe(
        spark, [{"v": values} for values in arrays], f"v array<{number_type}>"
    )
    assert [ok for (ok,) in df.select(all_finite(col("v"))).collect()] == [True] + [
        False
    ] * 5
