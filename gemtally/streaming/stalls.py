"""Detect feed stalls and measure the catch-up burst that follows each one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from gemtally.functions.times import (
    WINDOW_SECONDS,
    micros,
    micros_between,
    millis_between,
    period_index,
    shift_time,
)
from gemtally.operators.joins import lookup_join
from gemtally.sources.tables import WIRE_LINES, Table
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun

CATCH_UP_SECONDS = 1
_ARRIVALS = Table(
    WIRE_LINES.name, "feed_id bigint, ingest_ts timestamp", arrival="ingest_ts"
)


def find_stalls(arrivals: DataFrame, gap_s: float = WINDOW_SECONDS) -> DataFrame:
    """Find gaps longer than ``gap_s`` in each feed and count the lines in the second after each gap.

    Such a gap can't fit inside a time bucket of length ``gap_s``, so each feed is pre-aggregated to its first
    and last arrival per bucket. The per-feed sort then scales with elapsed time rather than row count.
    """
    buckets = arrivals.groupBy("feed_id", period_index("ingest_ts", gap_s)).agg(
        F.min("ingest_ts").alias("resumed_at"), F.max("ingest_ts").alias("last_line")
    )
    prev_arrival = lag("last_line").over(
        Window.partitionBy("feed_id").orderBy("resumed_at")
    )
    resume_bucket = period_index("resumed_at", CATCH_UP_SECONDS)
    stalls = (
        buckets.select("feed_id", prev_arrival.alias("silent_from"), "resumed_at")
        .filter(shift_time("silent_from", gap_s) < col("resumed_at"))
        .withColumn("second", explode(array(resume_bucket, resume_bucket + 1)))
    )
    lines = arrivals.select(
        "feed_id",
        "ingest_ts",
        period_index("ingest_ts", CATCH_UP_SECONDS).alias("second"),
    )
    in_catch_up_window = micros_between("resumed_at", "ingest_ts").between(
        0, micros(CATCH_UP_SECONDS) - 1
    )
    return (
        lookup_join(lines, stalls, ["feed_id", "second"], "inner")
        .filter(in_catch_up_window)
        .groupBy(
            "feed_id",
            "silent_from",
            "resumed_at",
            millis_between("silent_from", "resumed_at").alias("stall_ms"),
        )
        .agg(count("*").alias("catch_up_lines"))
    )


def report_stalls(
    lines: DataFrame, run: StreamRun, gap_s: float = WINDOW_SECONDS
) -> None:
    """Append each stall to ``stalls`` once its one-second catch-up window has closed.

    State holds the last second of lines plus the preceding line of each feed. That line also records when
    the feed's stall-free interval began: at its first line or the end of its last catch-up window. Only
    out-of-order lines from before that point are late, since no others can change a reported stall.
    """
    steady_after = col("steady_after")
    resumed_at = col("resumed_at")
    catch_up_end = timestamp_micros(
        unix_micros(resumed_at) + micros(CATCH_UP_SECONDS) - 1
    )

    def process_batch(batch: MicroBatch) -> DataFrame:
        on_time = batch.on_time_by_key(["feed_id"], steady_after)
        arrivals = batch.with_held(
            on_time.withColumn("steady_after", lit(None).cast("timestamp"))
        )
        cutoff = shift_time(batch.frontier, -CATCH_UP_SECONDS)
        stalls = find_stalls(arrivals, gap_s).filter(resumed_at <= cutoff)
        if batch.has_stragglers:
            # Lines in a stall-free interval are evicted, so an out-of-order line there would create a false gap.
            steady_intervals = arrivals.filter(steady_after.isNotNull()).select(
                "feed_id", col("ingest_ts").alias("until")
            )
            is_new = col("until").isNull() | (resumed_at > col("until"))
            stalls = (
                lookup_join(stalls, steady_intervals, ["feed_id"])
                .filter(is_new)
                .drop("until")
            )
        stalls = batch.reused(stalls)
        batch.append("stalls", stalls)

        is_final = col("ingest_ts") <= cutoff
        catch_ups = stalls.select("feed_id", catch_up_end.alias("steady_after"))
        last_lines = (
            arrivals.filter(is_final)
            .unionByName(catch_ups, allowMissingColumns=True)
            .groupBy("feed_id")
            .agg(
                F.max("ingest_ts").alias("ingest_ts"),
                coalesce(F.max(steady_after), F.min("ingest_ts")).alias("steady_after"),
            )
        )
        return arrivals.filter(~is_final).unionByName(last_lines)

    run_with_buffering(
        lines.select("feed_id", "ingest_ts"), "ingest_ts", run, process_batch
    )


def feed_stalls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of more than four seconds within a feed.

    Stalls suggest network or sender problems. ``catch_up_lines`` counts the lines in the first second after
    the gap. Time before a feed's first line or after its last does not count as a stall.
    """
    return replay(spark, data_dir, [_ARRIVALS], report_stalls).read("stalls")


FEED_STALLS_STREAM_SQL = """
SELECT feed_id, lag(ingest_ts) OVER feed AS silent_from, ingest_ts AS resumed_at,
       (epoch_us(ingest_ts) - epoch_us(silent_from)) // 1000 AS stall_ms,
       count(*) OVER (feed RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING) AS catch_up_lines
FROM wire_lines
WINDOW feed AS (PARTITION BY feed_id ORDER BY epoch_us(ingest_ts))
QUALIFY epoch_us(ingest_ts) - epoch_us(silent_from) > 4000000
"""
