"""Tumbling-window queries over stored purchases and ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_or_null
from gemtally.functions.times import DAY, HOUR, MINUTE, WINDOW_SECONDS, millis_between
from gemtally.operators.quantiles import median, with_ranks
from gemtally.operators.revenue import (
    NEWEST_TIMES_SQL,
    SALES_SQL,
    has_pack,
    window_revenue,
)
from gemtally.operators.sequences import MAX, Previous, Running, Sequences, position
from gemtally.operators.windows import TumblingWindow, apply_per_window, tumble
from gemtally.sources.activity import ACTIVITY_SQL, read_activity
from gemtally.sources.tables import PURCHASES

REPORT_WINDOWS = (
    # Matches the streaming job's windows: an offset equal to the window size has no effect.
    TumblingWindow(WINDOW_SECONDS, WINDOW_SECONDS, "process_time"),
    # Hourly windows starting at :45, and business days starting at 05:30.
    TumblingWindow(HOUR, -15 * MINUTE, "purchase_time"),
    TumblingWindow(DAY, DAY + 5 * HOUR + 30 * MINUTE, "purchase_time"),
)


def buying_profile(purchases: DataFrame, group: list[str]) -> DataFrame:
    """Compute each window's purchase count, median price, longest inter-arrival gap and longest single-buyer streak."""
    order_by = ["process_time", "purchase_id"]
    is_same_user = col("user_id").eqNullSafe(col("user_before"))
    projected = purchases.select(
        *dict.fromkeys([*group, *order_by, "user_id", "price"])
    )
    arrivals = Sequences.of(projected, group, order_by).stored()
    numbered = arrivals.scan(
        place=position(),
        time_before=Previous("process_time"),
        user_before=Previous("user_id"),
    )
    with_streak_start = numbered.stored().scan(
        streak_start=Running(MAX, when(~is_same_user, col("place")))
    )
    streak_length = when(
        col("user_id").isNotNull(), col("place") - col("streak_start") + 1
    ).otherwise(0)
    gap_ms = millis_between("time_before", "process_time")
    gaps_and_streaks = with_streak_start.rows.select(
        *group, gap_ms.alias("pause"), streak_length.alias("streak")
    )
    ranked_prices = with_ranks(
        arrivals.rows.select(
            *group, "purchase_id", finite_or_null("price").alias("price")
        ),
        group,
        "price",
    )
    return (
        gaps_and_streaks.unionByName(ranked_prices, allowMissingColumns=True)
        .groupBy(*group)
        .agg(
            count("streak").alias("purchases"),
            median("price").alias("median_price"),
            F.max("pause").alias("longest_pause_ms"),
            F.max("streak").alias("longest_streak"),
        )
    )


def tumble_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every purchase and ad to its 4-second processing-time window.

    Use this as a base for custom windowed queries. No rows are filtered out, and a row exactly on a
    boundary belongs to the window that starts there.
    """
    return tumble(
        read_activity(spark, data_dir).drop("price", "event_time"), TumblingWindow()
    )


def offset_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per pack for each window definition in ``REPORT_WINDOWS``.

    Covers business days and hours that are offset from clock boundaries; use ``window_revenue`` for other
    windows. Maximum timestamps are clamped to be no earlier than the Unix epoch.
    """
    totals = window_revenue(PURCHASES.read(spark, data_dir), *REPORT_WINDOWS)
    size_s = lit([window.size_s for window in REPORT_WINDOWS])[col("setting")].cast(
        "long"
    )
    return totals.select(size_s.alias("size_s"), "*").drop("setting")


def whole_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``buying_profile`` for each pack and hour.

    An example of a calculation that needs all rows of a window in order; use ``apply_per_window`` for others.
    A purchase with a null user ID breaks a streak.
    """
    purchases = PURCHASES.read(spark, data_dir).filter(has_pack())
    return apply_per_window(
        purchases, ["gem_pack_id"], TumblingWindow(HOUR), buying_profile
    )


TUMBLE_WINDOW_ROWS_SQL = f"""
SELECT kind, record_id, user_id, gem_pack_id, process_time, {floor_time_sql("process_time", 4)} AS window_start,
       window_start + INTERVAL 4 SECOND AS window_end, window_start + INTERVAL 3999 MILLISECOND AS window_time
FROM ({ACTIVITY_SQL})
"""

OFFSET_WINDOW_REVENUE_SQL = "UNION ALL".join(
    f"""
SELECT {size}::BIGINT AS size_s, gem_pack_id, {floor_time_sql(time_column, size, offset)} AS window_start,
       window_start + INTERVAL {size} SECOND AS window_end, {SALES_SQL}, {NEWEST_TIMES_SQL}
FROM purchases WHERE gem_pack_id IS NOT NULL GROUP BY ALL
"""
    for size, offset, time_column in (
        (4, 4, "process_time"),
        (3600, -900, "purchase_time"),
        (86400, 106200, "purchase_time"),
    )
)

WHOLE_WINDOW_PROFILE_SQL = f"""
WITH ordered AS (
    SELECT *, (epoch_us(process_time) - epoch_us(lag(process_time) OVER hourly)) // 1000 AS pause,
           row_number() OVER hourly - row_number() OVER own AS streak_id
    FROM (SELECT *, {floor_time_sql("process_time", 3600)} AS window_start FROM purchases WHERE gem_pack_id IS NOT NULL)
    WINDOW hourly AS (PARTITION BY gem_pack_id, window_start ORDER BY process_time, purchase_id),
           own AS (PARTITION BY gem_pack_id, window_start, user_id ORDER BY process_time, purchase_id))
SELECT gem_pack_id, window_start, count(*) AS purchases, median(price) FILTER (isfinite(price)) AS median_price,
       max(pause) AS longest_pause_ms, max(streak) AS longest_streak
FROM (SELECT *, count(user_id) OVER (PARTITION BY gem_pack_id, window_start, user_id, streak_id) AS streak FROM ordered)
GROUP BY ALL
"""
