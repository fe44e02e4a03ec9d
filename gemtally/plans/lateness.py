"""Skew between event time and processing time, and its effect on event-time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    when,
)

from gemtally.functions.columns import record
from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_sum
from gemtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros,
    micros_between,
    millis_between,
    utc_day,
)
from gemtally.operators.revenue import has_pack
from gemtally.operators.sequences import BEFORE_CURRENT_ROW, MAX, Running, Sequences
from gemtally.operators.windows import TumblingWindow
from gemtally.sources.activity import ACTIVITY_SQL, read_activity
from gemtally.sources.tables import PURCHASES

CANDIDATE_DELAYS_S = (0, 1, 4, 15, MINUTE, 10 * MINUTE, HOUR, DAY)
# Gives percentile_approx a relative rank error of 1/5,000.
_QUANTILE_ACCURACY = 5_000


def with_watermark(
    df: DataFrame, keys: Sequence[str], id_column: str, event_time_column: str
) -> DataFrame:
    """Add each row's event-time window end and watermark (the maximum event time of earlier arrivals)."""
    arrivals = Sequences.of(df, keys, ["process_time", id_column]).scan(
        watermark_ts=Running(MAX, event_time_column, BEFORE_CURRENT_ROW)
    )
    return arrivals.rows.withColumn(
        "window_end", TumblingWindow(time=event_time_column).end
    )


def time_domain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event-time and processing-time revenue for windows where the two assign purchases differently.

    Explains discrepancies between live metrics and event-time reports. ``moved_out`` counts purchases made
    in the window that arrived in another; ``moved_in`` counts the reverse.
    """
    event_window = TumblingWindow(time="purchase_time").start
    arrival_window = TumblingWindow(time="process_time").start
    assignments = array(
        record(window_start=event_window, by_arrival=False),
        record(window_start=arrival_window, by_arrival=True),
    )
    by_arrival = col("by_arrival")
    has_moved = col("has_moved")
    return (
        PURCHASES.read(spark, data_dir)
        .filter(has_pack())
        .select(
            "gem_pack_id",
            "price",
            (event_window != arrival_window).alias("has_moved"),
            inline(assignments),
        )
        .groupBy("gem_pack_id", "window_start")
        .agg(
            count_if(has_moved & by_arrival).alias("moved_in"),
            count_if(has_moved & ~by_arrival).alias("moved_out"),
            finite_sum(when(~by_arrival, col("price"))).alias("event_revenue"),
            finite_sum(when(by_arrival, col("price"))).alias("arrival_revenue"),
        )
        .filter(col("moved_in") + col("moved_out") > 0)
    )


def late_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late purchases that event-time windows would drop with a zero-delay watermark.

    A purchase is late if an earlier arrival had an event time at or after the end of its window.
    ``overdue_ms`` is how far the watermark had advanced past the window end.
    """
    watermarked = with_watermark(
        PURCHASES.read(spark, data_dir), [], "purchase_id", "purchase_time"
    )
    overdue = millis_between("window_end", "watermark_ts").alias("overdue_ms")
    return watermarked.filter(col("window_end") <= col("watermark_ts")).select(
        "purchase_id",
        "gem_pack_id",
        "purchase_time",
        "window_end",
        "watermark_ts",
        overdue,
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of purchases and of ads dropped as late for each delay in ``CANDIDATE_DELAYS_S``.

    Use this to choose a watermark delay. Each kind is treated as a single stream in arrival order.
    """

    def late_record_stats(delay_s: int) -> Column:
        is_dropped = micros_between("window_end", "watermark_ts") >= micros(delay_s)
        return record(
            delay_s=lit(delay_s).cast("long"),
            records=count("*"),
            lost_records=count_if(is_dropped),
        )

    return (
        with_watermark(
            read_activity(spark, data_dir), ["kind"], "record_id", "event_time"
        )
        .groupBy("kind")
        .agg(array(*map(late_record_stats, CANDIDATE_DELAYS_S)).alias("losses"))
        .select("kind", inline("losses"))
        .withColumn("lost_share", col("lost_records") / col("records"))
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of arrival lag per kind and arrival day.

    Monitors device-to-server latency. Records with clock skew are not filtered out, so lags may be
    negative or implausibly large.
    """
    lag = millis_between("event_time", "process_time")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_activity(spark, data_dir)
        .groupBy("kind", utc_day("process_time").alias("arrival_day"))
        .agg(
            count("*").alias("records"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(lag).alias("max_ms"),
        )
    )


TIME_DOMAIN_DRIFT_SQL = f"""
WITH placed AS (
    SELECT gem_pack_id, if(isfinite(price), price, 0) AS paid,
           {floor_time_sql("purchase_time", 4)} AS made, {floor_time_sql("process_time", 4)} AS arrived
    FROM purchases WHERE gem_pack_id IS NOT NULL)
SELECT gem_pack_id, window_start, coalesce(a.moved, 0) AS moved_in, coalesce(e.moved, 0) AS moved_out,
       coalesce(e.revenue, 0) AS event_revenue, coalesce(a.revenue, 0) AS arrival_revenue
FROM (SELECT gem_pack_id, made AS window_start, count(*) FILTER (made <> arrived) AS moved, sum(paid) AS revenue
      FROM placed GROUP BY ALL) e
FULL JOIN (SELECT gem_pack_id, arrived AS window_start, count(*) FILTER (made <> arrived) AS moved, sum(paid) AS revenue
           FROM placed GROUP BY ALL) a USING (gem_pack_id, window_start)
WHERE moved_in + moved_out > 0
"""

_WATERMARKED_SQL = f"""
SELECT *, {floor_time_sql("event_time", 4)} + INTERVAL 4 SECOND AS window_end,
       max(event_time) OVER (PARTITION BY kind ORDER BY process_time, record_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts,
       epoch_us(watermark_ts) - epoch_us(window_end) AS overdue_us
FROM ({ACTIVITY_SQL})
"""

LATE_PURCHASE_AUDIT_SQL = f"""
SELECT record_id AS purchase_id, gem_pack_id, event_time AS purchase_time, window_end, watermark_ts,
       overdue_us // 1000 AS overdue_ms
FROM ({_WATERMARKED_SQL}) WHERE kind = 'purchase' AND overdue_us >= 0
"""

LATENESS_TRADEOFF_SQL = f"""
SELECT kind, delay_s, count(*) AS records, count(*) FILTER (overdue_us >= delay_s * 1000000) AS lost_records,
       lost_records / records AS lost_share
FROM (SELECT *, unnest([0, 1, 4, 15, 60, 600, 3600, 86400])::BIGINT AS delay_s FROM ({_WATERMARKED_SQL}))
GROUP BY kind, delay_s
"""
