"""Size thresholds, read from the Spark session config so they can be overridden with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is split across multiple tasks.
BLOCK_ROWS = IntSetting("spark.gemtally.blockRows", 100_000)
# A lookup table with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS = IntSetting("spark.gemtally.broadcastRows", 500_000)
# On-disk bytes per core that each micro-batch reads when processing stored input.
BATCH_BYTES_PER_CORE = IntSetting("spark.gemtally.batchBytesPerCore", 256 * 1024 * 1024)
# Minimum number of arrival-time slices that a replay splits its input into.
MIN_SLICES = IntSetting("spark.gemtally.leastSlices", 3)
# Number of batches merged at each level of tiered compaction, for jobs that retain their full history.
COMPACT_BATCHES = IntSetting("spark.gemtally.compactBatches", 8)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of cores to plan for.

    With dynamic allocation, few executors may be running yet, so the shuffle partition count is a lower bound.
    """
    current_cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        max(current_cores, get_shuffle_partitions(spark))
        if dynamic_allocation
        else current_cores
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size for this cluster, in on-disk bytes."""
    return BATCH_BYTES_PER_CORE.get(spark) * get_core_count(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
