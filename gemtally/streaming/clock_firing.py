"""Fire each feed's revenue windows when its next line of any kind arrives, or on a timeout."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, max_by, struct

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    micros,
    period_index,
    shift_time,
)
from gemtally.operators.windows import TumblingWindow
from gemtally.sources.activity import is_purchase
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import VALID_RECORDS_SQL, decode_lines, filter_rejected_lines
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.past import BatchHistory
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun

FEED_WINDOW_KEY = ["feed_id", "window_end"]
FIRING_KEY = ["feed_id", "gem_pack_id", "window_end"]


def fire_by_clock(
    lines: DataFrame, run: StreamRun, size_s: float = WINDOW_SECONDS, wait_s: float = 1
) -> None:
    """Append revenue per feed, pack and window to ``firings``, with a ``wait_s`` timeout for idle feeds.

    A window fires as soon as its closing line is read: the feed's first line within ``wait_s`` after its end.
    Otherwise it fires once other feeds or the wall clock advance the watermark to that deadline. A late line
    re-emits the affected rows with their full totals; ``current_firings`` returns the latest version of each.
    To support these corrections, every batch's partial aggregates are stored in ``parts``.
    """
    window = TumblingWindow(size_s, time="ingest_ts")
    history = BatchHistory(
        run, "parts", [period_index("window_end", MINUTE)], _merge_partial_firings
    )
    deadline = shift_time("window_end", wait_s)

    def process_batch(batch: MicroBatch) -> DataFrame:
        new_partials = batch.reused(
            _merge_partial_firings(_parts(batch.arrived, window, wait_s))
        )
        pending_partials = batch.with_held(new_partials)
        all_partials = (
            new_partials.unionByName(
                history.before(batch.batch_id, near=pending_partials)
            )
            if batch.batch_id
            else new_partials
        )
        changed = batch.reused(_get_changed_rows(all_partials, pending_partials))
        is_due = col("closing").isNotNull() | (deadline <= batch.frontier)
        firings = changed.filter(is_due).select(
            *FIRING_KEY,
            "revenue",
            col("closing.line_id").alias("closing_line_id"),
            coalesce("closing.ingest_ts", deadline).alias("due_at"),
            lit(batch.batch_id).cast("long").alias("version"),
        )
        batch.append("parts", new_partials)
        batch.append("firings", firings)
        batch.append("quarantine", filter_rejected_lines(batch.arrived))
        history.compact(batch.batch_id)
        return changed.filter(~is_due)

    run_with_buffering(
        decode_lines(lines), "ingest_ts", replace(run, silence_s=0), process_batch
    )


def current_firings(run: StreamRun) -> DataFrame:
    """Return the latest firing for each feed, pack and window, including all corrections so far."""
    latest = max_by(struct("revenue", "closing_line_id", "due_at"), "version").alias(
        "latest"
    )
    return (
        run.read("firings")
        .groupBy(*FIRING_KEY)
        .agg(latest)
        .select(*FIRING_KEY, "latest.*")
    )


def _parts(decoded: DataFrame, window: TumblingWindow, wait_s: float) -> DataFrame:
    """Return a ``revenue`` row per purchase, and a ``closing`` row with a null pack per window a line could close."""
    sales = decoded.filter(is_purchase()).select(
        "feed_id",
        "gem_pack_id",
        window.end.alias("window_end"),
        coalesce("price", lit(0.0)).alias("revenue"),
    )
    window_ends = array(
        *(
            shift_time(window.start, -offset_us / 1e6)
            for offset_us in range(0, micros(wait_s), micros(window.size_s))
        )
    )
    closing_candidates = (
        decoded.withColumn("window_end", explode(window_ends.cast("array<timestamp>")))
        .filter(col("ingest_ts") < shift_time("window_end", wait_s))
        .select(*FEED_WINDOW_KEY, struct("ingest_ts", "line_id").alias("closing"))
    )
    return sales.unionByName(closing_candidates, allowMissingColumns=True)


def _merge_partial_firings(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*FIRING_KEY).agg(
        F.sum("revenue").alias("revenue"), F.min("closing").alias("closing")
    )


def _get_changed_rows(
    all_partials: DataFrame, pending_partials: DataFrame
) -> DataFrame:
    """Aggregate ``all_partials`` and return the rows whose sales or closing line appear in ``pending_partials``."""
    flagged = pending_partials.select(
        *FIRING_KEY, col("closing").alias("new_closing"), lit(True).alias("is_unfired")
    )
    closing_columns = ["closing", "new_closing"]
    combined = all_partials.unionByName(flagged, allowMissingColumns=True)
    min_aggs = (F.min(name).alias(name) for name in (*closing_columns, "is_unfired"))
    totals = combined.groupBy(*FIRING_KEY).agg(
        F.sum("revenue").alias("revenue"), *min_aggs
    )
    # After aggregation, each (feed, window) partition has only one row per pack.
    with_closing = totals.withColumns(
        {
            name: F.min(name).over(Window.partitionBy(*FEED_WINDOW_KEY))
            for name in closing_columns
        }
    )
    has_changed = col("is_unfired") | (col("closing") == col("new_closing"))
    return with_closing.filter(col("gem_pack_id").isNotNull() & has_changed).select(
        *all_partials.columns
    )


def clock_firing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per feed, pack and 4-second window, with each window's closing line and due time.

    Any line from the feed can close a window, including an ad or an invalid line. If none arrives within a
    second after the window's end, ``closing_line_id`` is null and the window is due when that timeout expires.
    """
    return current_firings(replay(spark, data_dir, [WIRE_LINES], fire_by_clock))


CLOCK_FIRING_JOB_SQL = f"""
WITH sales AS (
    SELECT feed_id, gem_pack_id, window_start + INTERVAL 4 SECOND AS window_end, coalesce(sum(price), 0) AS revenue
    FROM ({VALID_RECORDS_SQL}) WHERE kind = 'purchase' GROUP BY ALL),
closers AS (
    SELECT feed_id, line_id, ingest_ts, {floor_time_sql("ingest_ts", 4)} AS window_end FROM wire_lines
    WHERE epoch_us(ingest_ts) - epoch_us(window_end) < 1000000
    QUALIFY row_number() OVER (PARTITION BY feed_id, window_end ORDER BY ingest_ts, line_id) = 1)
SELECT sales.*, line_id AS closing_line_id,
       make_timestamp(coalesce(epoch_us(ingest_ts), epoch_us(window_end) + 1000000)) AS due_at
FROM sales LEFT JOIN closers USING (feed_id, window_end)
"""
