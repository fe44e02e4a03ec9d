"""Sketch-based audience estimates, heavy-hitter detection and user-level sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_estimate,
    when,
)

from gemtally.functions.numbers import uniform_draw
from gemtally.functions.sketches import hll_sketch, theta_sketch
from gemtally.functions.times import utc_day
from gemtally.sinks.tables import replace_partitions, write_new_table
from gemtally.sources.activity import (
    has_user_and_pack,
    is_ad,
    is_purchase,
    kind_counts,
    read_activity,
)
from gemtally.sources.tables import ADS, PURCHASES
from gemtally.storage import create_scratch_folder

# Midpoint between the row share at which a user must be reported (0.5%) and may be reported (0.25%).
HEAVY_HITTER_THRESHOLD = 0.00375
# This many counters keep the frequent-items sketch's error below 0.03% of all rows.
_TRACKED_USERS = 10_000


def store_daily_reach(ads: DataFrame, path: str) -> DataFrame:
    """Write ad counts and HLL viewer sketches per pack and day, overwriting those days' partitions; return the table."""
    daily_reach = (
        ads.filter(has_user_and_pack())
        .groupBy("gem_pack_id", utc_day("process_time").alias("ad_day"))
        .agg(count("*").alias("ads"), hll_sketch("user_id").alias("viewers"))
    )
    return replace_partitions(daily_reach, path, "ad_day")


def rolling_reach(daily_reach: DataFrame, days: int) -> DataFrame:
    """Estimate each pack's distinct viewers per day and over the trailing ``days`` days, using only the daily sketches."""
    is_current_day = col("days_later") == 0
    return (
        daily_reach.withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("gem_pack_id", date_add("ad_day", "days_later").alias("ad_day"))
        .agg(
            F.max(when(is_current_day, col("ads"))).alias("ads"),
            F.max(when(is_current_day, hll_sketch_estimate("viewers"))).alias(
                "reach_1d"
            ),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("reach"),
        )
        .filter(col("ads").isNotNull())
    )


def write_user_sample(
    spark: SparkSession,
    data_dir: str,
    sample_dir: str,
    fraction: float = 0.1,
    seed: int = 1,
) -> None:
    """Write all purchases and ads for a ``fraction`` of users, sampled deterministically by user id and ``seed``."""
    is_sampled = col("user_id").isNotNull() & (uniform_draw(seed, "user_id") < fraction)
    for table in (PURCHASES, ADS):
        write_new_table(
            table.read(spark, data_dir).filter(is_sampled), table.path(sample_dir)
        )


def approx_rolling_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users reached by each pack's ads per day and over a rolling seven days.

    Distinct counts are not additive across days, but the stored sketches can be merged, so longer periods
    never rescan the ads. The estimation error is about 1%.
    """
    daily_reach = store_daily_reach(
        ADS.read(spark, data_dir), (create_scratch_folder(spark, "reach") / "daily").uri
    )
    return rolling_reach(daily_reach, days=7).withColumnRenamed("reach", "reach_7d")


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who account for about 0.5% or more of all purchases or of all ads.

    These heavy hitters are shared accounts and bots, and their keys cause join skew. A fixed-size sketch
    finds them without keeping a count for every user.
    """
    top_k = call_function(
        "approx_top_k",
        col("user_id"),
        lit(math.ceil(2 / HEAVY_HITTER_THRESHOLD)),
        lit(_TRACKED_USERS),
    )
    return (
        read_activity(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .groupBy("kind")
        .agg(top_k.alias("top"), count("*").alias("records"))
        .select("kind", inline("top").alias("user_id", "rows_estimate"), "records")
        .filter(col("rows_estimate") >= HEAVY_HITTER_THRESHOLD * col("records"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pack's ad viewers, buyers and their overlap, using theta sketches instead of a join.

    This is a cheap first check of ad targeting. The estimation error is about 1% of the pack's total
    audience.
    """
    viewers, buyers = (
        theta_sketch(when(condition, col("user_id")))
        for condition in (is_ad(), is_purchase())
    )
    estimates = [
        theta_sketch_estimate(sketch)
        for sketch in (viewers, buyers, theta_intersection(viewers, buyers))
    ]
    return (
        read_activity(spark, data_dir)
        .filter(has_user_and_pack())
        .groupBy("gem_pack_id")
        .agg(
            estimates[0].alias("viewers_estimate"),
            estimates[1].alias("buyers_estimate"),
            least(*estimates).alias("both_estimate"),
        )
    )


def user_consistent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows for a 10% sample of users and return per-user row counts from the output.

    Row-level sampling would separate purchases from their ads. Sampling by user preserves every join
    match, so the sample is suitable for small load tests.
    """
    sample_dir = create_scratch_folder(spark, "user-sample").uri
    write_user_sample(spark, data_dir, sample_dir)
    return read_activity(spark, sample_dir).groupBy("user_id").agg(*kind_counts())
