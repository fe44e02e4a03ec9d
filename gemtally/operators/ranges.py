"""Gap filling for integer sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from gemtally.settings import get_shuffle_partitions

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, adding it as ``output_col``.

    Ranges are split into chunks and repartitioned before being exploded, so that a long gap
    neither builds a huge array nor ends up in a single task.
    """
    chunks = df.withColumn("_piece", explode(sequence(first, last, lit(_CHUNK_SIZE))))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_values = sequence("_piece", least(col("_piece") + (_CHUNK_SIZE - 1), last))
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop("_piece")
