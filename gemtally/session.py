"""SparkSession setup. These settings only affect performance, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gemtally.settings import get_core_count, get_shuffle_partitions

TUNING_CONFIG = {
    # Unlike the default INT96, this type has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site for every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Other configuration comes from ``settings`` and ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    # Spark's default of 200 shuffle partitions would leave most of a large cluster idle.
    if spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ) is None and 2 * get_core_count(spark) > get_shuffle_partitions(spark):
        spark.conf.set("spark.sql.shuffle.partitions", 2 * get_core_count(spark))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
