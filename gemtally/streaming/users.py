"""User metrics from the purchase and ad streams: totals, sessions and active buyers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from gemtally.functions.numbers import finite_sum
from gemtally.functions.sketches import hll_sketch
from gemtally.functions.times import HOUR, MINUTE, period_index, shift_time
from gemtally.operators.windows import TumblingWindow
from gemtally.sources.activity import (
    ACTIVITY_SQL,
    REVENUE_SQL,
    union_activity,
    is_ad,
    is_purchase,
    kind_counts,
)
from gemtally.sources.tables import ADS, PURCHASES
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.past import BatchHistory
from gemtally.streaming.replay import drain, replay
from gemtally.streaming.run import StreamRun


def upsert_user_totals(purchases: DataFrame, ads: DataFrame, run: StreamRun) -> None:
    """Incrementally update ``user_totals``. Rows may arrive in any order.

    Each batch appends one row to ``users`` per user in the batch. A user's rows are merged during
    compaction and on read, so a small batch never rewrites a large table.
    """
    table = _user_history(run)
    purchase = struct(
        "event_time", "record_id", col("gem_pack_id").cast("long").alias("gem_pack_id")
    )
    updates = (
        union_activity(purchases, ads)
        .filter(col("user_id").isNotNull())
        .select(
            col("user_id").cast("long"),
            is_purchase().cast("long").alias("purchases"),
            is_ad().cast("long").alias("ads"),
            col("price").alias("revenue"),
            col("process_time").alias("first_seen"),
            col("process_time").alias("last_seen"),
            when(is_purchase(), purchase).alias("last_purchase"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.append("users", _aggregate_user_totals(batch_df), batch_id)
        table.compact(batch_id)

    run.execute(updates, write_batch)


def user_totals(run: StreamRun) -> DataFrame:
    """Return one row of totals per user from the batches ``upsert_user_totals`` has committed so far."""
    totals = _aggregate_user_totals(_user_history(run).before(run.finished_batches()))
    return totals.withColumn("last_pack_id", col("last_purchase.gem_pack_id")).drop(
        "last_purchase"
    )


def _user_history(run: StreamRun) -> BatchHistory:
    return BatchHistory(run, "users", ["user_id"], _aggregate_user_totals)


def _aggregate_user_totals(rows: DataFrame) -> DataFrame:
    """Aggregate by user. ``last_purchase`` keeps its time and id so a late purchase can't overwrite a newer one."""
    aggregations = {
        "purchases": F.sum,
        "ads": F.sum,
        "revenue": finite_sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "last_purchase": F.max,
    }
    return rows.groupBy("user_id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def sessionize(
    purchases: DataFrame, ads: DataFrame, run: StreamRun, gap_s: float = 30 * MINUTE
) -> None:
    """Append each user's play session to ``sessions`` after more than ``gap_s`` of inactivity.

    A closed session stays in state for another ``gap_s``. During that time, only rows that belong to an
    already written session go to ``late``.
    """
    expires_at = shift_time("session_end", gap_s)
    bounds = [
        F.min("process_time").alias("session_start"),
        F.max("process_time").alias("session_end"),
    ]

    def process_batch(batch: MicroBatch) -> DataFrame:
        on_time = batch.on_time_by_key(
            ["user_id"], when(col("is_written"), expires_at), gap_s
        )
        # A session gap can't fit inside a gap_s bucket, so pre-aggregate to one row per bucket to shrink hot keys.
        buckets = on_time.groupBy(
            "user_id", period_index("process_time", gap_s).alias("period")
        )
        partials = buckets.agg(
            *bounds, *kind_counts(), finite_sum("price").alias("revenue")
        ).drop("period")
        sessions = batch.reused(
            _merge_sessions(
                batch.with_held(partials.withColumn("is_written", lit(False))), gap_s
            )
        )
        has_ended = expires_at < batch.frontier
        batch.append(
            "sessions",
            sessions.filter(has_ended & ~col("is_written")).drop("is_written"),
        )
        return sessions.filter(
            shift_time(expires_at, gap_s) >= batch.frontier
        ).withColumn("is_written", has_ended)

    run_with_buffering(
        union_activity(purchases, ads).filter(col("user_id").isNotNull()),
        "process_time",
        run,
        process_batch,
    )


def _merge_sessions(partials: DataFrame, gap_s: float) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap_s`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    active_until = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partials.withColumn(
        "follows_gap", shift_time(active_until, gap_s) < col("session_start")
    )
    aggregations = {
        "session_start": F.min,
        "session_end": F.max,
        "ads": F.sum,
        "purchases": F.sum,
        "revenue": F.sum,
    }
    return (
        flagged.withColumn("session_no", count_if("follows_gap").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
            F.max("is_written").alias("is_written"),
        )
        .drop("session_no")
    )


def count_active_buyers(
    purchases: DataFrame, run: StreamRun, size_s: float = HOUR
) -> None:
    """Append purchase and estimated buyer counts to ``buyers``, keeping one small HLL sketch per window in state.

    A purchase for a closed window fires it again; ``active_buyers`` merges the sketches.
    """
    window = TumblingWindow(size_s)

    def process_batch(batch: MicroBatch) -> DataFrame:
        windows = batch.arrived.groupBy(
            window.start.alias("window_start"), window.end.alias("window_end")
        )
        partials = windows.agg(
            count("*").alias("purchases"), hll_sketch("user_id").alias("sketch")
        )
        return batch.fire(
            "buyers",
            _merge_buyer_sketches(batch.with_held(partials)),
            col("window_end"),
        ).drop("buyers_estimate")

    buyers = purchases.filter(col("user_id").isNotNull()).select(
        "user_id", "process_time"
    )
    run_with_buffering(buyers, "process_time", run, process_batch)


def active_buyers(run: StreamRun) -> DataFrame:
    """Return one row per window closed by ``count_active_buyers``."""
    return _merge_buyer_sketches(run.read("buyers")).select(
        "window_start", "purchases", "buyers_estimate"
    )


def _merge_buyer_sketches(partials: DataFrame) -> DataFrame:
    aggregations = F.sum("purchases").alias("purchases"), hll_union_agg("sketch").alias(
        "sketch"
    )
    merged = partials.groupBy("window_start", "window_end").agg(*aggregations)
    return merged.withColumn("buyers_estimate", hll_sketch_estimate("sketch"))


def user_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchases, ad views, spend, first and last arrival time, and latest pack bought.

    A profile table for support and targeting. The latest pack is determined by purchase time, so a
    late-arriving purchase can't overwrite a newer one.
    """
    return user_totals(drain(spark, data_dir, [PURCHASES, ADS], upsert_user_totals))


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play sessions, which end after more than 30 minutes without an ad or a purchase.

    Gives revenue and ad load per visit. Sessions have no maximum duration, and those still open at the
    end of the input are included.
    """
    return replay(spark, data_dir, [PURCHASES, ADS], sessionize).read("sessions")


def approx_active_buyers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact purchase count and approximate distinct buyer count for each hour.

    The estimate has about 1% error and needs at most 16 KB per open window, regardless of user cardinality.
    """
    counts = active_buyers(drain(spark, data_dir, [PURCHASES], count_active_buyers))
    return counts.withColumnRenamed("window_start", "hour_start")


USER_TOTALS_UPSERT_STREAM_SQL = f"""
SELECT user_id, count(*) FILTER (kind = 'purchase') AS purchases, count(*) FILTER (kind = 'ad') AS ads,
       {REVENUE_SQL} AS revenue, min(process_time) AS first_seen, max(process_time) AS last_seen,
       last(gem_pack_id ORDER BY event_time, record_id) FILTER (kind = 'purchase') AS last_pack_id
FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_STREAM_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(process_time) - epoch_us(lag(process_time) OVER history) AS gap
    FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY process_time)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY process_time) AS session_no
    FROM gaps)
SELECT user_id, min(process_time) AS session_start, max(process_time) AS session_end,
       count(*) FILTER (kind = 'ad') AS ads, count(*) FILTER (kind = 'purchase') AS purchases, {REVENUE_SQL} AS revenue
FROM numbered GROUP BY user_id, session_no
"""
