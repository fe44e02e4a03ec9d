"""Exact rank-based percentiles. Spark's ``percentile`` would hold a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from gemtally.operators.sequences import WHOLE_GROUP, Sequences, position, running_count


def with_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Drop rows with a null ``value_col``, then add the 1-based ``value_rank`` and the group's ``value_count``."""
    non_null = df.filter(col(value_col).isNotNull()).withColumn(
        "_tie", F.hash(*df.columns)
    )
    sequences = Sequences.of(non_null, keys, [value_col, "_tie"])
    return sequences.scan(
        value_rank=position(), value_count=running_count(span=WHOLE_GROUP)
    ).rows.drop("_tie")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked rows to the smallest value with at least ``percent`` percent of its group at or below it."""
    return F.min(
        when(col("value_rank") * 100 >= col("value_count") * percent, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate ranked rows to the middle value, or the mean of the two middle values."""
    return avg(
        when((col("value_rank") * 2 - col("value_count")).between(0, 2), col(value_col))
    )
