"""Batch backfill of the revenue aggregation from stored wire lines."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, timestamp_seconds, when

from gemtally.functions.times import (
    HOUR,
    WINDOW_SECONDS,
    floor_time,
    hour_folder,
    micros,
)
from gemtally.operators.revenue import has_pack, line_revenue, line_totals
from gemtally.operators.windows import TumblingWindow
from gemtally.sinks.result_lines import result_lines, with_latencies
from gemtally.sinks.tables import replace_partitions
from gemtally.sources.activity import is_purchase
from gemtally.sources.results import read_result_files
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import VALID_RECORDS_SQL, decode_lines, filter_rejected_lines
from gemtally.storage import SharedPath, cached, create_scratch_folder


def write_backfill_results(
    lines: DataFrame,
    output_dir: SharedPath,
    size_s: float = WINDOW_SECONDS,
    offset_s: float = 0,
    strict: bool = False,
) -> None:
    """Write JSON result lines to hourly partitions under ``results``, and invalid lines under ``quarantine``.

    Each window's end is used as its emit time, which makes the output deterministic. A rerun overwrites only
    the partitions its input covers, in both outputs, and clears those that now have no rows. Always pass
    complete hours, as selected by ``filter_lines_by_hour_range``. Invalid lines pass through the aggregation
    as separate groups, and each window's ads as a single group, so the input is read only once.
    """
    window = TumblingWindow(size_s, offset_s, "ingest_ts")
    pack_id = when(is_purchase(), col("gem_pack_id"))
    grouped = decode_lines(lines, strict).groupBy(
        pack_id.alias("gem_pack_id"), window.end.alias("end"), "rejected"
    )
    with cached(grouped.agg(*line_totals())) as totals:
        covered_hours = totals.select(hour_folder("end").alias("hour_folder"))
        results = result_lines(totals.filter(has_pack()), col("end"))
        replace_partitions(
            results,
            (output_dir / "results").uri,
            "hour_folder",
            file_format="json",
            covered=covered_hours,
        )
        rejected = filter_rejected_lines(totals).withColumn(
            "hour_folder", hour_folder(window.end)
        )
        replace_partitions(
            rejected,
            (output_dir / "quarantine").uri,
            "hour_folder",
            covered=covered_hours,
        )


def filter_lines_by_hour_range(
    lines: DataFrame,
    window: TumblingWindow,
    since: datetime | None,
    before: datetime | None,
) -> DataFrame:
    """Return the input lines for the result partitions from the hour of ``since`` to the hour of ``before`` (exclusive).

    Results are partitioned by the hour of the window end, so a partition's input starts before its hour.
    Naive datetimes are treated as UTC.
    """

    def get_ingest_bound(dt: datetime) -> Column:
        hour_s = int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp() // HOUR) * HOUR
        return floor_time(
            timestamp_micros(lit(micros(hour_s) - 1)), window.size_s, window.offset_s
        )

    if since:
        lines = lines.filter(col("ingest_ts") >= get_ingest_bound(since))
    return (
        lines.filter(col("ingest_ts") < get_ingest_bound(before)) if before else lines
    )


def aggregation_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the result files for all wire lines and read them back.

    Run this after an outage or a correction to the stored lines. Latencies are measured against each
    window's end rather than wall-clock time, so reruns write the same values.
    """
    output_dir = create_scratch_folder(spark, "backfill")
    write_backfill_results(WIRE_LINES.read_for_parsing(spark, data_dir), output_dir)
    return read_result_files(spark, (output_dir / "results").uri).select(
        "gem_pack_id",
        timestamp_seconds("end_s").alias("window_end"),
        "hour_folder",
        "revenue",
        "event_latency",
        "processing_latency",
    )


def window_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and latencies per pack and 4-second ingest-time window, assuming it fires exactly at its end.

    No job can emit earlier, so these latencies are a lower bound to compare load test results against.
    No output is written.
    """
    totals = line_revenue(
        decode_lines(WIRE_LINES.read_for_parsing(spark, data_dir)),
        TumblingWindow(time="ingest_ts"),
    )
    return with_latencies(totals, col("window_end")).drop("end_s")


WINDOW_LATENCY_SQL = f"""
SELECT gem_pack_id, window_start, window_start + INTERVAL 4 SECOND AS window_end,
       coalesce(sum(price), 0) AS revenue, greatest(max(event_s), 0) AS max_event_s, max(ingest_ts) AS max_ingest_ts,
       epoch_us(window_end) / 1e6 - max_event_s AS event_latency,
       epoch_us(window_end) / 1e6 - epoch_us(max_ingest_ts) / 1e6 AS processing_latency
FROM ({VALID_RECORDS_SQL}) WHERE kind = 'purchase' GROUP BY gem_pack_id, window_start
"""

AGGREGATION_BACKFILL_JOB_SQL = f"""
SELECT gem_pack_id, window_end, strftime(window_end, '%Y-%m-%d--%H') AS hour_folder,
       revenue, event_latency, processing_latency
FROM ({WINDOW_LATENCY_SQL})
"""
