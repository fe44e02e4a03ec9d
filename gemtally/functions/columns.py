"""General column helpers."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def record(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns``, blocking predicate pushdown so downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by copying the projected expressions into it, once
    per reference. It doesn't do this for generators, so the columns come from a single-row ``inline``.
    """
    return rows.select("*", inline(array(record(**columns))))
