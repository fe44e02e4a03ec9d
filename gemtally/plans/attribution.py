"""Ad attribution and conversion reports, computed without materializing purchase-ad pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
)

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_or_null
from gemtally.functions.times import (
    DAY,
    MINUTE,
    WINDOW_SECONDS,
    micros,
    micros_between,
    millis_between,
    utc_day,
)
from gemtally.operators.joins import skew_join
from gemtally.operators.nearby import aggregate_nearby, with_next_event
from gemtally.operators.sequences import MAX, SUM
from gemtally.sources.activity import USER_AND_PACK, has_user_and_pack
from gemtally.sources.tables import ADS, PURCHASES
from gemtally.storage import materialize

CONVERSION_HORIZONS_S = {
    "within_4s": WINDOW_SECONDS,
    "within_10m": 10 * MINUTE,
    "within_24h": DAY,
}


def with_preceding_ads(
    purchases: DataFrame, ads: DataFrame, lookback_s: float = DAY
) -> DataFrame:
    """Add the ad count and the ``latest`` ad for each purchase's user and pack within the lookback window."""
    return aggregate_nearby(
        purchases,
        ads.select("ad_id", *USER_AND_PACK, "ad_time"),
        USER_AND_PACK,
        row_time="purchase_time",
        event_time="ad_time",
        within_us=(-micros(lookback_s), 0),
        aggregates={
            "candidates": (SUM, lit(1)),
            "latest": (MAX, struct("ad_time", "ad_id")),
        },
    ).fillna(0, "candidates")


def attribute_revenue_linearly(
    purchases: DataFrame, ads: DataFrame, lookback_s: float = DAY
) -> DataFrame:
    """Split each positive price equally among the ads in the purchase's lookback window, and sum the credit per ad."""
    paid_purchases = purchases.filter(
        has_user_and_pack() & (finite_or_null("price") > 0)
    ).drop("process_time")
    revenue_shares = (
        with_preceding_ads(paid_purchases, ads, lookback_s)
        .filter(col("candidates") > 0)
        .select(
            "purchase_id",
            *USER_AND_PACK,
            "purchase_time",
            (col("price") / col("candidates")).alias("share"),
        )
    )
    ad_credits = aggregate_nearby(
        ads.filter(has_user_and_pack()).select("ad_id", *USER_AND_PACK, "ad_time"),
        materialize(revenue_shares, "price-shares"),
        USER_AND_PACK,
        row_time="ad_time",
        event_time="purchase_time",
        within_us=(0, micros(lookback_s)),
        aggregates={"purchases": (SUM, lit(1)), "credit": (SUM, "share")},
    )
    return ad_credits.filter(col("purchases") > 0).drop("ad_time")


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the latest ad for the same user and pack in the preceding 24 hours.

    This is the simplest attribution model. It uses event time and breaks ties by highest ad id.
    ``candidates`` counts all matching ads in those 24 hours. Unmatched purchases are kept with null ad columns.
    """
    purchases = PURCHASES.read(spark, data_dir).select(
        "purchase_id", *USER_AND_PACK, "purchase_time"
    )
    lead_ms = millis_between("latest.ad_time", "purchase_time").alias("lead_ms")
    return with_preceding_ads(purchases, ADS.read(spark, data_dir)).select(
        "purchase_id",
        *USER_AND_PACK,
        "candidates",
        "latest.ad_id",
        "latest.ad_time",
        lead_ms,
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per ad by splitting each purchase equally among its ads in the preceding 24 hours.

    Summing prices over a plain join would count a purchase once per ad; these credits count
    attributed revenue exactly once. Refunds and free packs are excluded.
    """
    return attribute_revenue_linearly(
        PURCHASES.read(spark, data_dir), ADS.read(spark, data_dir)
    )


def ad_conversion_by_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads, distinct viewers and ads converted within each horizon, per pack and day.

    Shows which packs' ads convert and how quickly. It uses event time, and one purchase may convert
    several ads. ``conversion_rate`` is based on the 24-hour horizon.
    """
    ads_with_next_purchase = with_next_event(
        ADS.read(spark, data_dir).filter(has_user_and_pack()).drop("process_time"),
        PURCHASES.read(spark, data_dir).drop("price", "process_time"),
        USER_AND_PACK,
        row_time="ad_time",
        event_order=["purchase_time"],
        name="next",
    )
    delay_us = micros_between("ad_time", "next.purchase_time")
    return (
        ads_with_next_purchase.groupBy(
            "gem_pack_id", utc_day("ad_time").alias("ad_day")
        )
        .agg(
            count("*").alias("ads"),
            count_distinct("user_id").alias("viewers"),
            *(
                count_if(delay_us <= micros(horizon_s)).alias(name)
                for name, horizon_s in CONVERSION_HORIZONS_S.items()
            ),
        )
        .withColumn("conversion_rate", col("within_24h") / col("ads"))
    )


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ad frequency, count the user-pack pairs that reached it and those that first purchased at it.

    The final unpartitioned window has one row per distinct frequency, which is at most sqrt(2n) rows for n ads.
    """
    purchases = PURCHASES.read(spark, data_dir)
    first_purchases = purchases.groupBy(*USER_AND_PACK).agg(
        F.min("purchase_time").alias("bought_at")
    )
    ads = ADS.read(spark, data_dir).filter(has_user_and_pack()).drop("process_time")
    has_bought = col("bought_at").isNotNull()
    return (
        skew_join(ads, first_purchases, USER_AND_PACK, right_is_unique=True)
        .filter(~has_bought | (col("ad_time") <= col("bought_at")))
        .groupBy(*USER_AND_PACK)
        .agg(count("*").alias("exposures"), F.max(has_bought).alias("has_bought"))
        .groupBy("exposures")
        .agg(count("*").alias("pairs"), count_if("has_bought").alias("bought"))
        .withColumn("reached", F.sum("pairs").over(Window.orderBy(desc("exposures"))))
        .withColumn("response_rate", col("bought") / col("reached"))
    )


_LEADING_ADS_SQL = """
SELECT p.*, ad_id, ad_time, count(ad_id) OVER (PARTITION BY purchase_id) AS candidates
FROM purchases p LEFT JOIN ads a ON a.user_id = p.user_id AND a.gem_pack_id = p.gem_pack_id
     AND epoch_us(ad_time) BETWEEN epoch_us(purchase_time) - 86400000000 AND epoch_us(purchase_time)
"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
SELECT purchase_id, user_id, gem_pack_id, candidates, ad_id, ad_time,
       (epoch_us(purchase_time) - epoch_us(ad_time)) // 1000 AS lead_ms
FROM ({_LEADING_ADS_SQL})
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ad_time DESC, ad_id DESC) = 1
"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
SELECT ad_id, user_id, gem_pack_id, count(*) AS purchases, sum(price / candidates) AS credit
FROM ({_LEADING_ADS_SQL}) WHERE candidates > 0 AND isfinite(price) AND price > 0 GROUP BY ALL
"""

AD_CONVERSION_BY_PACK_SQL = f"""
SELECT gem_pack_id, ad_day, count(*) AS ads, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (wait <= 4000000) AS within_4s, count(*) FILTER (wait <= 600000000) AS within_10m,
       count(*) FILTER (wait <= 86400000000) AS within_24h, within_24h / count(*) AS conversion_rate
FROM (SELECT a.*, {floor_time_sql("ad_time", 86400)}::DATE AS ad_day,
             epoch_us(purchase_time) - epoch_us(ad_time) AS wait
      FROM ads a ASOF LEFT JOIN purchases p
      ON p.user_id = a.user_id AND p.gem_pack_id = a.gem_pack_id AND ad_time <= purchase_time)
WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL GROUP BY gem_pack_id, ad_day
"""

AD_FREQUENCY_RESPONSE_SQL = """
SELECT exposures, count(*) AS pairs, count(bought_at) AS bought,
       sum(count(*)) OVER (ORDER BY exposures DESC)::BIGINT AS reached, bought / reached AS response_rate
FROM (SELECT user_id, gem_pack_id, bought_at, count(*) AS exposures
      FROM ads LEFT JOIN (SELECT user_id, gem_pack_id, min(purchase_time) AS bought_at FROM purchases GROUP BY ALL)
      USING (user_id, gem_pack_id)
      WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL AND (ad_time > bought_at) IS NOT TRUE GROUP BY ALL)
GROUP BY exposures
"""
