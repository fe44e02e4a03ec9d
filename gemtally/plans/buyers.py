"""Buyer analytics: cohort retention, pack affinity and coordinated account detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_sum
from gemtally.functions.times import utc_day
from gemtally.operators.components import connected_components
from gemtally.operators.cooccurrence import shared_buyers
from gemtally.operators.joins import lookup_join
from gemtally.operators.sequences import MIN, Running, Sequences
from gemtally.sources.activity import REVENUE_SQL, USER_AND_PACK, has_user_and_pack
from gemtally.sources.tables import PURCHASES
from gemtally.storage import materialize


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention and cumulative revenue per user for each first-purchase-date cohort.

    Shows whether new buyers return. Dates are based on processing time. Days on which a cohort made no
    purchases are omitted.
    """
    # Aggregate by day first so the window processes at most one row per user per day, even for hot keys.
    user_days = (
        PURCHASES.read(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", utc_day("process_time").alias("day"))
        .agg(finite_sum("price").alias("revenue"))
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    )
    cohort_activity = user_days.groupBy(
        "cohort_day", datediff("day", "cohort_day").alias("age_days")
    ).agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_day").orderBy("age_days")
    cohort_size = first("buyers").over(cohort_window)
    return cohort_activity.select(
        "cohort_day",
        "age_days",
        cohort_size.alias("cohort_size"),
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias("value_per_user"),
    )


def pack_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer counts and lift for each pair of packs with at least one buyer in common.

    Useful for choosing bundles and ad targets. A ``lift`` of 1 is expected for packs bought independently.
    """
    purchases = PURCHASES.read(spark, data_dir).filter(has_user_and_pack())
    user_packs = materialize(purchases.select(*USER_AND_PACK).distinct(), "owned-packs")
    user_count = user_packs.select("user_id").distinct().count()
    cooccurrences = materialize(shared_buyers(user_packs), "shared-buyers")
    buyer_counts = cooccurrences.filter(col("pack_a") == col("pack_b")).drop("pack_b")
    pairs = cooccurrences.filter(col("pack_a") < col("pack_b"))
    for side in "ab":
        pairs = lookup_join(
            pairs, buyer_counts.toDF(f"pack_{side}", f"buyers_{side}"), [f"pack_{side}"]
        )
    lift = (
        col("buyers_both")
        * float(user_count)
        / (col("buyers_a").cast("double") * col("buyers_b"))
    )
    return pairs.select(
        "pack_a", "pack_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")
    )


def lockstep_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that bought the same pack at the same timestamp.

    Linking each buyer to the minimum user ID for that pack and timestamp yields the same components as all pairs.
    """
    group_keys = ["gem_pack_id", "purchase_time"]
    purchases = (
        PURCHASES.read(spark, data_dir)
        .filter(has_user_and_pack())
        .select(*group_keys, "user_id", "purchase_id")
    )
    edges = Sequences.of(purchases, group_keys, ["user_id", "purchase_id"]).scan(
        least_user=Running(MIN, "user_id")
    )
    members = connected_components(
        edges.rows.select("user_id", "least_user").toDF("a", "b")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias("user_id"), "group_id", "group_size"
    )


BUYER_COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, {floor_time_sql("process_time", 86400)}::DATE AS bought_on,
           min(bought_on) OVER (PARTITION BY user_id) AS cohort_day
    FROM purchases WHERE user_id IS NOT NULL)
SELECT cohort_day, (bought_on - cohort_day)::INT AS age_days, cohort_size, count(DISTINCT user_id) AS buyers,
       buyers / cohort_size AS retention, {REVENUE_SQL} AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_day ORDER BY bought_on) / cohort_size AS value_per_user
FROM dated JOIN (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_day)
GROUP BY cohort_day, bought_on, cohort_size
"""

PACK_AFFINITY_SQL = """
WITH owned AS (
    SELECT user_id, gem_pack_id, count(*) OVER (PARTITION BY gem_pack_id) AS buyers
    FROM (SELECT DISTINCT user_id, gem_pack_id FROM purchases WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL))
SELECT a.gem_pack_id AS pack_a, b.gem_pack_id AS pack_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both, count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.buyers * b.buyers) AS lift
FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.gem_pack_id < b.gem_pack_id
GROUP BY 1, 2, 3, 4
"""

LOCKSTEP_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM purchases a JOIN purchases b USING (gem_pack_id, purchase_time) WHERE a.user_id <> b.user_id),
reachable AS (
    SELECT user_id, other FROM links
    UNION SELECT reachable.user_id, links.other FROM reachable JOIN links ON links.user_id = reachable.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
"""
