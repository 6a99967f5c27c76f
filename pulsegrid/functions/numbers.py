"""Strict parsing of numbers from text.

A valid number uses ASCII decimal or scientific notation, with an optional sign and surrounding
ASCII whitespace, and is finite in the target type. Spark's cast is more permissive: it also accepts
`NaN`, `inf`, `1f`, hexadecimal floats and control characters. Each of those contains a character no
valid number has, so rejecting such characters first lets the cast validate the rest of the grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

# List characters individually, not as ranges, so Java compiles the class to a single table lookup.
_INVALID_CHAR_PATTERN = r"[^0123456789eE+., \t\n\x0B\f\r-]"
_INFINITY = float("inf")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def count_fields(line: Column) -> Column:
    """Count the comma-separated fields in a line."""
    return size(split(line, ","))


def parse_number(field: Column, number_type: str) -> Column:
    """Parse a field as `number_type`, returning null if malformed and infinity on overflow."""
    return when(~field.rlike(_INVALID_CHAR_PATTERN), field.try_cast(number_type))


def parse_numbers(line: Column, n_fields: int, number_type: str) -> Column:
    """Parse each comma-separated field in a line with the same rules as `parse_number`.

    Anything after the first `n_fields` fields becomes one extra element, so a line with too many
    fields can be detected from the array size without being fully parsed.
    """
    return split(_mask_invalid_chars(line), ",", n_fields + 1).try_cast(
        f"array<{number_type}>"
    )


def parse_numeric_fields(fields: Column, number_type: str) -> Column:
    """Parse a string array as numbers. The result is `all_finite` only if every field is valid."""
    has_invalid_chars = array_join(fields, "").rlike(_INVALID_CHAR_PATTERN)
    return when(~has_invalid_chars, fields.try_cast(f"array<{number_type}>"))


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return (F.abs(value) < _INFINITY).eqNullSafe(True)


def all_finite(values: Column) -> Column:
    """Check that a non-empty array contains no null, NaN or infinite values.

    Unlike `forall`, this supports codegen. It relies on `array_contains` returning null when there
    is no match and the array contains a null, and on NaN sorting above infinity.
    """
    no_negative_inf = ~array_contains(values, lit(-_INFINITY).cast("float"))
    return (no_negative_inf & (array_max(values) < _INFINITY)).eqNullSafe(True)


def _mask_invalid_chars(text: Column) -> Column:
    # Searching is cheaper than replacing, and nearly all lines have nothing to replace.
    masked = regexp_replace(text, _INVALID_CHAR_PATTERN, "?")
    return when(text.rlike(_INVALID_CHAR_PATTERN), masked).otherwise(text)
