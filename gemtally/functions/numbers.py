"""Numeric helpers for prices, counts and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gemtally.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def finite_sum(value: ColumnOrName) -> Column:
    """Sum the finite values in a group, returning 0 if there are none. Used for all revenue sums."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def uniform_draw(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash ``seed`` and ``key_cols`` to a uniform value in [0, 1), so the result is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *key_cols), 11) / float(
        2**53
    )
