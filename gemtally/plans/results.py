"""Archive the result files of aggregation runs and reconstruct window totals from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from gemtally.functions.times import WINDOW_SECONDS
from gemtally.sinks.tables import append_missing
from gemtally.sources.results import (
    LINE_KEY,
    RESULTS_SQL,
    decode_results,
    distinct_results,
    read_results,
)
from gemtally.sources.tables import RESULT_LINES
from gemtally.sources.wire import MAX_EPOCH_SECONDS
from gemtally.storage import SharedPath, Workspace, create_scratch_folder


def with_max_timestamps(results: DataFrame) -> DataFrame:
    """Derive the maximum event and ingestion times of each result's window, in epoch seconds, from its latencies."""
    end_s = col("end_s")
    return results.withColumns(
        {
            "max_event_s": end_s - col("event_latency"),
            "max_ingest_s": end_s - col("processing_latency"),
        }
    )


def archive_results(lines: DataFrame, folder: SharedPath) -> DataFrame:
    """Append new valid lines to ``results`` and new invalid lines to ``quarantine``, and return all results."""
    invalid_payload = when(~col("is_result"), col("payload"))
    with Workspace(folder.spark, "results") as workspace:
        decoded = workspace.store(
            decode_results(lines).withColumn("payload", invalid_payload)
        )
        invalid_lines = (
            decoded.filter(~col("is_result")).select(*LINE_KEY, "payload").distinct()
        )
        append_missing(invalid_lines, folder / "quarantine", LINE_KEY)
        return append_missing(
            with_max_timestamps(distinct_results(decoded)), folder / "results", LINE_KEY
        )


def result_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all collected result files into one typed table and read it back.

    Runs produce many small JSON files that are slow to query. ``max_event_s`` and ``max_ingest_s`` are
    derived from each line's end time and latencies.
    """
    return archive_results(
        RESULT_LINES.read_for_parsing(spark, data_dir),
        create_scratch_folder(spark, "result-archive"),
    )


def result_window_refold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results per run, pack and window, assigning each line to a window by its maximum ingestion time.

    Result lines have no window identifier and may be partial firings, so they must be re-aggregated before
    they are compared with other metrics.
    """
    window_start = floor(col("max_ingest_s") / WINDOW_SECONDS) * WINDOW_SECONDS
    return (
        with_max_timestamps(read_results(spark, data_dir))
        .filter(F.abs("max_ingest_s") < MAX_EPOCH_SECONDS)
        .groupBy("run_id", "gem_pack_id", window_start.alias("window_start_s"))
        .agg(
            count("*").alias("firings"),
            F.sum("revenue").alias("revenue"),
            F.min("end_s").alias("first_end_s"),
            F.max("end_s").alias("last_end_s"),
        )
    )


RESULT_ARCHIVE_JOB_SQL = f"""
SELECT *, end_s - event_latency AS max_event_s, end_s - processing_latency AS max_ingest_s FROM ({RESULTS_SQL})
"""

RESULT_WINDOW_REFOLD_SQL = f"""
SELECT run_id, gem_pack_id, floor(max_ingest_s / 4)::BIGINT * 4 AS window_start_s, count(*) AS firings,
       sum(revenue) AS revenue, min(end_s) AS first_end_s, max(end_s) AS last_end_s
FROM ({RESULT_ARCHIVE_JOB_SQL}) WHERE abs(max_ingest_s) < 1e10 GROUP BY ALL
"""
