"""Skew detection: find hot keys whose load is too large for a single task."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc

from gemtally.settings import BLOCK_ROWS, get_shuffle_partitions

SAMPLE_SEED = 17
# Use several blocks per task to smooth out imbalance from hash partitioning.
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """``keys`` holds each hot key and its number of ``blocks``; ``block_load`` is the approximate rows of work per block."""

    keys: DataFrame
    block_load: float


def find_hot_keys(key_loads: DataFrame) -> HotKeys | None:
    """Select the keys to split from ``key_loads``, which has one row per key with its estimated ``load``.

    At most ``BLOCKS_PER_TASK`` keys per shuffle partition are selected, so the result can be broadcast
    regardless of data size. Any key left out has a lower load than all selected keys, so it accounts
    for only a fraction of one task's workload.
    """
    spark = key_loads.sparkSession
    block_rows = BLOCK_ROWS.get(spark)
    max_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(spark)
    top_keys = (
        key_loads.filter(col("load") > block_rows)
        .orderBy(desc("load"))
        .limit(max_blocks)
        .toArrow()
    )
    if top_keys.num_rows == 0:
        return None
    block_load = max(
        math.ceil(block_rows / BLOCKS_PER_TASK),
        sum(top_keys["load"].to_pylist()) / max_blocks,
    )
    keys = spark.createDataFrame(top_keys).withColumn(
        "blocks", ceil(col("load") / block_load)
    )
    return HotKeys(keys.filter(col("blocks") > 1), block_load)
