"""Small general-purpose column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

MICROS_PER_SECOND = 1_000_000
_RANDOM_BITS = 53


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so it is not inlined into downstream filters and projections.

    Catalyst pushes a filter below a projection by copying the projected expression into it, which
    would parse or score a line once per use. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with one JVM call instead of one per element."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def deterministic_rand(row_id: Column, salt: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the arguments.

    Unlike `rand`, it is stable across repartitioning and task retries. Different salts produce
    independent values.
    """
    row_hash = xxhash64(lit(f"{salt}:{seed}"), row_id)
    return shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` in UTC, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))
