"""Batch purchase-ad joins, and join cardinality reports computed from counts without running the join."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    when,
)

from gemtally.functions.columns import record
from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_sum
from gemtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    micros,
    micros_between,
)
from gemtally.operators.purchase_ads import join_ads, join_changes
from gemtally.operators.revenue import has_pack
from gemtally.operators.sequences import FROM_CURRENT_ROW, MAX, MIN, Running, Sequences
from gemtally.operators.windows import TumblingWindow, tumble
from gemtally.sources.activity import (
    ACTIVITY_SQL,
    USER_AND_PACK,
    has_user_and_pack,
    is_ad,
    is_purchase,
    kind_counts,
    read_activity,
)
from gemtally.sources.tables import ADS, PURCHASES

TOP_N_HOT_KEYS = 100
CANDIDATE_WINDOWS_S = (1, 4, 15, MINUTE, 10 * MINUTE, HOUR, DAY)

SAME_WINDOW_JOIN = """
SELECT p.purchase_id, a.ad_id, p.user_id, p.gem_pack_id, p.window_start,
       p.purchase_time, p.process_time, a.ad_time, a.process_time AS ad_process_time
FROM windowed_purchases p
LEFT JOIN windowed_ads a ON a.user_id = p.user_id AND a.gem_pack_id = p.gem_pack_id AND a.window_start = p.window_start
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    text: str,
    window: TumblingWindow = TumblingWindow(),
) -> DataFrame:
    """Run a Spark SQL query against the ``purchases`` and ``ads`` tables.

    ``windowed_purchases`` and ``windowed_ads`` add ``window_start``, ``window_end`` and ``window_time``.
    Including the window in the join key, as in ``SAME_WINDOW_JOIN``, distributes a hot user's rows across
    windows, and adaptive query execution splits any partitions that remain skewed.
    """
    for table in (PURCHASES, ADS):
        df = table.read(spark, data_dir)
        df.createOrReplaceTempView(table.name)
        tumble(df, window).createOrReplaceTempView(f"windowed_{table.name}")
    return spark.sql(text)


def _left_join_row_count() -> Column:
    """Return the left join's output row count for a key, given its ``purchases`` and ``ads`` counts."""
    return col("purchases") * greatest("ads", lit(1))


def _value_if_has_ads(col_name: str) -> Column:
    return when(col("ads") > 0, col(col_name)).otherwise(0)


def purchase_ad_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to ads on user and pack, with no time constraint.

    This is the batch version of the join job. A purchase with no matching ad or a null join key produces
    one row with null ad columns.
    """
    return join_ads(PURCHASES.read(spark, data_dir), ADS.read(spark, data_dir))


def sql_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to ads on user, pack and 4-second processing-time window using Spark SQL.

    Serves as a template for ad hoc queries through ``run_sql``. A purchase with no matching ad in its
    window produces one row with null ad columns.
    """
    return run_sql(spark, data_dir, SAME_WINDOW_JOIN)


def join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog the unwindowed join emits when stored rows are replayed in arrival order.

    Applying the changes in ``changed_at`` order reproduces the join result at any point in time.
    ``+I`` inserts a row, and ``-D`` retracts an unmatched purchase when its first ad arrives.
    """
    changes = join_changes(PURCHASES.read(spark, data_dir), ADS.read(spark, data_dir))
    return changes.select(
        "change_kind", "purchase_id", "ad_id", *USER_AND_PACK, "changed_at"
    )


def join_coverage_by_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched purchases and output row counts per pack for the unwindowed and windowed joins.

    Shows the coverage lost by switching to the cheaper windowed join. Computed from per-key counts
    without running either join.
    """
    per_window = (
        read_activity(spark, data_dir)
        .filter(has_user_and_pack() | (is_purchase() & has_pack()))
        .groupBy(*USER_AND_PACK, TumblingWindow().start)
        .agg(*kind_counts(), finite_sum("price").alias("revenue"))
    )
    per_key = per_window.groupBy(*USER_AND_PACK).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("ads").alias("ads"),
        F.sum(_value_if_has_ads("purchases")).alias("matched"),
        F.sum(_left_join_row_count()).alias("rows"),
        F.sum(_value_if_has_ads("revenue")).alias("revenue"),
    )
    return (
        per_key.filter(col("purchases") > 0)
        .groupBy("gem_pack_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(_value_if_has_ads("purchases")).alias("matched_ever"),
            F.sum("matched").alias("matched_in_window"),
            F.sum(_left_join_row_count()).alias("rows_unwindowed"),
            F.sum("rows").alias("rows_windowed"),
            F.sum("revenue").alias("window_matched_revenue"),
        )
    )


def join_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (user, pack) keys by row count in the unwindowed join, with their share of its output.

    Run this before the join to detect data skew. Row counts are computed by multiplying per-key
    counts, without materializing the joined rows.
    """
    key_counts = (
        read_activity(spark, data_dir)
        .filter(has_user_and_pack())
        .groupBy(*USER_AND_PACK)
        .agg(*kind_counts())
        .filter(col("purchases") > 0)
        .withColumn("join_rows", _left_join_row_count())
    )
    sort_order = [desc("join_rows"), *USER_AND_PACK]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    row_share = (col("join_rows") / key_counts.agg(F.sum("join_rows")).scalar()).alias(
        "row_share"
    )
    hot_keys = key_counts.orderBy(*sort_order).limit(TOP_N_HOT_KEYS)
    return hot_keys.select(
        *USER_AND_PACK, rank, "purchases", "ads", "join_rows", row_share
    )


def join_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly state size (records and keys) and output size of the join with no state TTL.

    Hourly deltas are computed per key and then summed. Both cumulative sums run over hourly aggregates,
    so their window sizes scale with the time range rather than the traffic volume.
    """
    hourly_counts = (
        read_activity(spark, data_dir)
        .filter(has_user_and_pack())
        .groupBy(*USER_AND_PACK, floor_time("process_time", HOUR).alias("hour_start"))
        .agg(*kind_counts())
    )
    key_window = Window.partitionBy(*USER_AND_PACK).orderBy("hour_start")
    totals = hourly_counts.withColumns(
        {f"all_{kind}": F.sum(kind).over(key_window) for kind in ("purchases", "ads")}
    )

    def build_size_metrics(purchases: Column, ads: Column) -> dict[str, Column]:
        return {
            "records_held": purchases + ads,
            "keys_held": (purchases + ads > 0).cast("long"),
            "matched_rows": purchases * ads,
            "unmatched_purchases": when(ads == 0, purchases).otherwise(0),
        }

    after = build_size_metrics(col("all_purchases"), col("all_ads"))
    before = build_size_metrics(
        col("all_purchases") - col("purchases"), col("all_ads") - col("ads")
    )
    deltas = totals.groupBy("hour_start").agg(
        *(F.sum(after[name] - before[name]).alias(name) for name in after)
    )
    return deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("hour_start")) for name in after}
    )


def join_window_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched purchases and matches lost at window boundaries for each candidate join window size.

    ``cut_off`` counts purchases that have an ad less than one window length away but none in their own
    window. Only the nearest ad before and after each purchase matters, so one scan covers all sizes.
    """
    activity = read_activity(spark, data_dir).filter(
        has_user_and_pack() | is_purchase()
    )
    ad_process_time = when(is_ad(), col("process_time"))
    ad_cols = ("ad_before", "ad_after")
    with_nearest_ads = Sequences.of(
        activity, USER_AND_PACK, ["process_time", "kind", "record_id"]
    ).scan(
        ad_before=Running(MAX, ad_process_time),
        ad_after=Running(MIN, ad_process_time, FROM_CURRENT_ROW),
    )
    min_gap_us = least(
        *(F.abs(micros_between("process_time", name)) for name in ad_cols)
    )

    def build_match_stats(size_s: int) -> Column:
        before, after = (
            floor_time(name, size_s).eqNullSafe(floor_time("process_time", size_s))
            for name in ad_cols
        )
        return record(
            size_s=lit(size_s).cast("long"),
            purchases=count("*"),
            matched=count_if(before | after),
            cut_off=count_if(~before & ~after & (min_gap_us < micros(size_s))),
        )

    return (
        with_nearest_ads.rows.filter(is_purchase())
        .agg(array(*map(build_match_stats, CANDIDATE_WINDOWS_S)).alias("outcomes"))
        .select(inline("outcomes"))
        .filter(col("purchases") > 0)
        .withColumn("matched_share", col("matched") / col("purchases"))
    )


PURCHASE_AD_JOIN_SQL = """
SELECT purchase_id, ad_id, user_id, gem_pack_id,
       purchase_time, p.process_time, ad_time, a.process_time AS ad_process_time
FROM purchases p LEFT JOIN ads a USING (user_id, gem_pack_id)
"""

SQL_WINDOW_JOIN_SQL = f"""
SELECT purchase_id, ad_id, user_id, gem_pack_id, window_start,
       purchase_time, p.process_time, ad_time, a.process_time AS ad_process_time
FROM (SELECT *, {floor_time_sql("process_time", 4)} AS window_start FROM purchases) p
LEFT JOIN (SELECT *, {floor_time_sql("process_time", 4)} AS window_start FROM ads) a
USING (user_id, gem_pack_id, window_start)
"""

JOIN_CHANGELOG_SQL = f"""
WITH pairs AS ({PURCHASE_AD_JOIN_SQL}),
firsts AS (
    SELECT purchase_id, user_id, gem_pack_id, process_time, min(ad_process_time) AS first_ad FROM pairs GROUP BY ALL)
SELECT '+I' AS change_kind, purchase_id, ad_id, user_id, gem_pack_id,
       greatest(process_time, ad_process_time) AS changed_at
FROM pairs WHERE ad_id IS NOT NULL
UNION ALL
SELECT '+I', purchase_id, NULL, user_id, gem_pack_id, process_time
FROM firsts WHERE (first_ad <= process_time) IS NOT TRUE
UNION ALL
SELECT '-D', purchase_id, NULL, user_id, gem_pack_id, first_ad FROM firsts WHERE first_ad > process_time
"""

JOIN_COVERAGE_BY_PACK_SQL = f"""
SELECT gem_pack_id, count(*) AS purchases, count(*) FILTER (ever.ads > 0) AS matched_ever,
       count(*) FILTER (near.ads > 0) AS matched_in_window, sum(ever.n)::BIGINT AS rows_unwindowed,
       sum(near.n)::BIGINT AS rows_windowed,
       coalesce(sum(price) FILTER (near.ads > 0 AND isfinite(price)), 0) AS window_matched_revenue
FROM purchases
JOIN (SELECT purchase_id, count(ad_id) AS ads, count(*) AS n
      FROM ({PURCHASE_AD_JOIN_SQL}) GROUP BY ALL) ever USING (purchase_id)
JOIN (SELECT purchase_id, count(ad_id) AS ads, count(*) AS n
      FROM ({SQL_WINDOW_JOIN_SQL}) GROUP BY ALL) near USING (purchase_id)
WHERE gem_pack_id IS NOT NULL GROUP BY ALL
"""

JOIN_HOT_KEYS_SQL = f"""
SELECT user_id, gem_pack_id, row_number() OVER (ORDER BY count(*) DESC, user_id, gem_pack_id)::INT AS place,
       count(DISTINCT purchase_id) AS purchases, count(DISTINCT ad_id) AS ads, count(*) AS join_rows,
       count(*) / sum(count(*)) OVER () AS row_share
FROM ({PURCHASE_AD_JOIN_SQL}) WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL
GROUP BY user_id, gem_pack_id QUALIFY place <= 100
"""

JOIN_GROWTH_TIMELINE_SQL = f"""
WITH keyed AS (SELECT * FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL),
events AS (
    SELECT process_time AS happened, 'record' AS what FROM keyed
    UNION ALL SELECT min(process_time), 'key' FROM keyed GROUP BY user_id, gem_pack_id
    UNION ALL SELECT changed_at, if(ad_id IS NULL, change_kind, 'pair') FROM ({JOIN_CHANGELOG_SQL})
    WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL)
SELECT hour_start, sum(count_if(what = 'record')) OVER so_far::BIGINT AS records_held,
       sum(count_if(what = 'key')) OVER so_far::BIGINT AS keys_held,
       sum(count_if(what = 'pair')) OVER so_far::BIGINT AS matched_rows,
       sum(count_if(what = '+I') - count_if(what = '-D')) OVER so_far::BIGINT AS unmatched_purchases
FROM (SELECT *, {floor_time_sql("happened", 3600)} AS hour_start FROM events)
GROUP BY hour_start WINDOW so_far AS (ORDER BY hour_start)
"""

JOIN_WINDOW_TRADEOFF_SQL = f"""
SELECT size_s, count(*) AS purchases, count(*) FILTER (in_window) AS matched,
       count(*) FILTER (nearby AND NOT in_window) AS cut_off, matched / count(*) AS matched_share
FROM (SELECT purchase_id, size_s,
             bool_or({floor_time_sql("process_time", "size_s")}
                     = {floor_time_sql("ad_process_time", "size_s")}) AS in_window,
             bool_or(abs(epoch_us(process_time) - epoch_us(ad_process_time)) < size_s * 1000000) AS nearby
      FROM (SELECT *, unnest([1, 4, 15, 60, 600, 3600, 86400])::BIGINT AS size_s FROM ({PURCHASE_AD_JOIN_SQL}))
      GROUP BY ALL)
GROUP BY size_s
"""
