"""Streaming ad conversion tracking: whether each ad was followed by a purchase of its pack before expiring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from gemtally.functions.times import MINUTE, millis_between, shift_time
from gemtally.operators.nearby import with_next_event
from gemtally.sources.activity import (
    USER_AND_PACK,
    union_activity,
    has_user_and_pack,
    is_ad,
    is_purchase,
)
from gemtally.sources.tables import ADS, PURCHASES
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun

AD_TTL_SECONDS = 10 * MINUTE
# The ``kind`` of a state row that records the latest ad decision time for a user and pack.
_DECISION = "decision"


def decide_ads(
    purchases: DataFrame,
    ads: DataFrame,
    run: StreamRun,
    life_s: float = AD_TTL_SECONDS,
    memory_s: float = 0,
) -> None:
    """Append one row per ad to ``outcomes``, on its first matching purchase or when its TTL (``life_s``) expires.

    Decided ads are evicted from state. Purchases and decision times are retained for an extra ``memory_s`` seconds.
    Records up to that late are accepted, except for purchases that predate a decision for the same user and pack.
    """
    purchased_at = col("purchase.process_time")
    expires_at = shift_time("process_time", life_s)
    is_converted = purchased_at <= expires_at
    decided_at = least(purchased_at, expires_at)
    outcome_cols = [
        col("record_id").alias("ad_id"),
        *USER_AND_PACK,
        when(is_converted, "converted").otherwise("expired").alias("outcome"),
        when(is_converted, col("purchase.record_id")).alias("purchase_id"),
        when(is_converted, millis_between("process_time", purchased_at)).alias(
            "wait_ms"
        ),
    ]

    def match_ads_to_purchases(activity: DataFrame) -> DataFrame:
        return with_next_event(
            activity.filter(is_ad()),
            activity.filter(is_purchase()),
            USER_AND_PACK,
            row_time="process_time",
            event_order=["process_time", "record_id"],
            name="purchase",
        )

    def process_batch(batch: MicroBatch) -> DataFrame:
        key_watermark = when(col("kind") == _DECISION, col("process_time"))
        on_time = batch.on_time_by_key(
            USER_AND_PACK, key_watermark, memory_s, affects_others=is_purchase()
        )
        activity = batch.with_held(on_time.drop("price", "event_time"))
        is_decided = decided_at < batch.frontier
        matched = batch.reused(match_ads_to_purchases(activity))
        batch.append("outcomes", matched.filter(is_decided).select(*outcome_cols))

        decision_cols = lit(_DECISION).alias("kind"), F.max(decided_at).alias(
            "process_time"
        )
        decisions = (
            matched.filter(is_decided).groupBy(*USER_AND_PACK).agg(*decision_cols)
        )
        history = activity.filter(~is_ad()).unionByName(
            decisions, allowMissingColumns=True
        )
        retained_history = history.filter(
            col("process_time") >= shift_time(batch.frontier, -memory_s)
        )
        return (
            matched.filter(~is_decided).drop("purchase").unionByName(retained_history)
        )

    run_with_buffering(
        union_activity(purchases, ads).filter(has_user_and_pack()),
        "process_time",
        run,
        process_batch,
    )


def ad_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad to the first purchase for the same user and pack within ten minutes, or mark it expired.

    Provides low-latency feedback to the ad server. The window uses arrival time and includes both bounds.
    One purchase may convert multiple ads.
    """
    return replay(spark, data_dir, [PURCHASES, ADS], decide_ads).read("outcomes")


AD_OUTCOME_STREAM_SQL = """
SELECT ad_id, a.user_id, a.gem_pack_id, if(purchase_id IS NULL, 'expired', 'converted') AS outcome, purchase_id,
       (epoch_us(p.process_time) - epoch_us(a.process_time)) // 1000 AS wait_ms
FROM ads a LEFT JOIN purchases p ON p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id
     AND epoch_us(p.process_time) BETWEEN epoch_us(a.process_time) AND epoch_us(a.process_time) + 600000000
WHERE a.user_id IS NOT NULL AND a.gem_pack_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY p.process_time, purchase_id) = 1
"""
