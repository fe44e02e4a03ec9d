"""Plain text sources that read lines from TCP sockets or files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    substring_index,
)

from gemtally.operators.sequences import Sequences, position
from gemtally.storage import materialize


def read_socket_stream(
    spark: SparkSession, host: str, port: int, feed_id: int = 0
) -> DataFrame:
    """Stream lines from a TCP server as feed_id, ingest_ts and payload.

    The socket source is not replayable, so write these lines to storage before any further processing.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    return _to_feed_lines(
        spark.readStream.format("socket").options(**options).load(), feed_id
    )


def read_text_file_stream(
    spark: SparkSession, path: str, feed_id: int = 0
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory, adding an ingestion timestamp."""
    return _to_feed_lines(
        spark.readStream.text(path).withColumn("timestamp", current_timestamp()),
        feed_id,
    )


def _to_feed_lines(lines: DataFrame, feed_id: int) -> DataFrame:
    return lines.select(lit(feed_id).cast("long"), "timestamp", "value").toDF(
        "feed_id", "ingest_ts", "payload"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under ``path`` as file_name, line_no (0-based) and text. Large files are read in parallel."""
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place_in_task"),
            col("value").alias("text"),
        )
    )
    ordered_lines = Sequences.of(
        materialize(lines, "text-lines"),
        ["file_name"],
        ["split_start", "place_in_task"],
    )
    return ordered_lines.scan(place=position()).rows.select(
        "file_name", (col("place") - 1).alias("line_no"), "text"
    )


def read_recording_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``<recording_id>.csv`` files under ``path`` into the ``recording_lines`` schema."""
    recording_id = _extract_id_from_path(
        r"/([0-9]+)\.csv(?:[./]|$)", "<recording_id>.csv"
    )
    lines = read_numbered_lines(spark, path).select(recording_id, "line_no", "text")
    return lines.toDF("recording_id", "line_no", "csv_text")


def read_result_files(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read one aggregation run's JSON output files under ``path`` into the ``result_lines`` schema."""
    hour_and_file = substring_index("file_name", "/", -2)
    lines = read_numbered_lines(spark, path).select(
        lit(run_id).cast("long"), hour_and_file, "line_no", "text"
    )
    return lines.toDF("run_id", "file_name", "line_no", "payload")


def _extract_id_from_path(pattern: str, expected_format: str) -> Column:
    parsed_id = regexp_extract("file_name", pattern, 1).try_cast("long")
    return coalesce(
        parsed_id,
        raise_error(concat("file_name", lit(f" is not named {expected_format}"))),
    )
