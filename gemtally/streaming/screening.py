"""Deduplicate the purchase stream and detect bursts that suggest card testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gemtally.functions.numbers import finite_or_null
from gemtally.functions.times import HOUR, MINUTE, micros, shift_time
from gemtally.operators.nearby import aggregate_nearby
from gemtally.operators.sequences import MIN, SUM, Previous, Sequences
from gemtally.sources.tables import PURCHASES
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun

# A resent purchase differs from the original only in its id and arrival time.
DEDUP_KEY = ["user_id", "gem_pack_id", "price", "purchase_time"]


def deduplicate_purchases(purchases: DataFrame, memory_s: float = HOUR) -> DataFrame:
    """Drop purchases arriving at most ``memory_s`` after the previous one with the same key, kept or not."""
    sequences = Sequences.of(
        purchases, DEDUP_KEY, ["process_time", "purchase_id"]
    ).scan(last_seen=Previous("process_time"))
    is_new = col("last_seen").isNull() | (
        shift_time("last_seen", memory_s) < col("process_time")
    )
    return (
        sequences.rows.filter(is_new)
        .drop("last_seen")
        .withColumn("price", finite_or_null("price"))
    )


def detect_bursts(
    purchases: DataFrame, count: int = 5, within_s: float = MINUTE
) -> DataFrame:
    """Return purchases that bring a user to at least ``count`` in under ``within_s``, counting timestamp ties."""
    with_counts = aggregate_nearby(
        purchases,
        purchases,
        ["user_id"],
        row_time="process_time",
        event_time="process_time",
        within_us=(1 - micros(within_s), 0),
        aggregates={
            "recent_purchases": (SUM, lit(1)),
            "oldest_recent": (MIN, "process_time"),
        },
    )
    return with_counts.filter(col("recent_purchases") >= count)


def drop_resends(purchases: DataFrame, run: StreamRun, memory_s: float = HOUR) -> None:
    """Append deduplicated purchases to ``kept``.

    ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate, and later duplicates
    don't refresh its state TTL.
    """
    _run_with_lookback(
        purchases,
        DEDUP_KEY,
        memory_s,
        run,
        "kept",
        lambda df: deduplicate_purchases(df, memory_s),
    )


def alert_on_bursts(
    purchases: DataFrame, run: StreamRun, count: int = 5, within_s: float = MINUTE
) -> None:
    """Append the purchases flagged by ``detect_bursts`` to ``alerts``."""
    user_purchases = purchases.filter(col("user_id").isNotNull()).select(
        "purchase_id", "user_id", "process_time"
    )
    _run_with_lookback(
        user_purchases,
        ["user_id"],
        within_s,
        run,
        "alerts",
        lambda df: detect_bursts(df, count, within_s),
    )


def _run_with_lookback(
    purchases: DataFrame,
    keys: Sequence[str],
    memory_s: float,
    run: StreamRun,
    output: str,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply a batch filter to a stream, assuming it looks back at most ``memory_s`` per key from each arrival.

    ``filter_fn`` may add columns but must preserve its input columns. Each matching row is appended once.
    Rows are buffered for twice the lookback, so a row delayed by up to ``memory_s`` is late only if a later
    row with the same key has already been evaluated.
    """
    arrival_time = col("process_time")
    is_pending = col("_is_pending")

    def process_batch(batch: MicroBatch) -> DataFrame:
        on_time = batch.on_time_by_key(keys, when(~is_pending, arrival_time), memory_s)
        buffered = batch.with_held(on_time.withColumn("_is_pending", lit(True)))
        is_final = arrival_time < batch.frontier
        batch.append(
            output,
            filter_fn(buffered).filter(is_pending & is_final).drop("_is_pending"),
        )
        return buffered.filter(
            arrival_time >= shift_time(batch.frontier, -2 * memory_s)
        ).withColumn("_is_pending", ~is_final)

    run_with_buffering(purchases, "process_time", run, process_batch)


def purchase_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases after dropping duplicates that arrive within an hour of the previous occurrence.

    Clients retry when they get no response, which would double-count revenue. The first occurrence is always
    kept, as is any that arrives more than an hour after the previous one. Non-finite prices are replaced with
    null.
    """
    return replay(spark, data_dir, [PURCHASES], drop_resends).read("kept")


def purchase_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that bring an account to five or more purchases within a minute.

    Such bursts suggest card testing or a stuck client, so duplicates are counted. ``oldest_recent`` is the
    earliest arrival time in that minute.
    """
    return replay(spark, data_dir, [PURCHASES], alert_on_bursts).read("alerts")


PURCHASE_DEDUP_STREAM_SQL = """
SELECT purchase_id, user_id, gem_pack_id, if(isfinite(p.price), p.price, NULL) AS price, purchase_time, process_time
FROM purchases p
WINDOW alike AS (PARTITION BY user_id, gem_pack_id, p.price, purchase_time ORDER BY process_time, purchase_id)
QUALIFY coalesce(epoch_us(process_time) - epoch_us(lag(process_time) OVER alike) > 3600000000, true)
"""

PURCHASE_BURST_ALERTS_STREAM_SQL = """
SELECT purchase_id, user_id, process_time, count(*) OVER recent AS recent_purchases,
       min(process_time) OVER recent AS oldest_recent
FROM purchases WHERE user_id IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(process_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
QUALIFY recent_purchases >= 5
"""
