"""Revenue tables and reports for dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from gemtally.functions.columns import record
from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_or_null
from gemtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    utc_day,
)
from gemtally.operators.joins import lookup_join
from gemtally.operators.revenue import (
    SALES_SQL,
    has_pack,
    max_timestamp,
    sales_aggregates,
    merge_sales_aggregates,
)
from gemtally.sinks.merged_table import MergedTable
from gemtally.sinks.tables import replace_partitions
from gemtally.sources.activity import REVENUE_SQL
from gemtally.sources.tables import GEM_PACKS, PURCHASES
from gemtally.storage import SharedPath, materialize, create_scratch_folder

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
# Surge detection: minimum purchases per minute, multiple of the trailing mean to exceed, and lookback length.
SURGE_PURCHASES = 3
SURGE_FACTOR = 10
SURGE_HISTORY_MINUTES = 60

# A load is identified by its day, its first and last arrival in epoch microseconds, and a checksum of its rows.
_LOAD_SCHEMA = "load_day date, first_us bigint, last_us bigint, checksum bigint"
_LOAD_COLUMNS = ["load_day", "first_us", "last_us", "checksum"]
_NUM_LOAD_PARTITIONS = 3_650


def build_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct buyer counts by minute, hour and day, per pack and across all packs.

    Purchases are pre-aggregated by user, pack and minute. After repartitioning by user and day, all six
    grouping sets can be aggregated per user without another shuffle, before the buyers are counted.
    """
    minute = floor_time("process_time", MINUTE).alias("minute")
    minute_sales = (
        purchases.groupBy("user_id", col("gem_pack_id").alias("pack"), minute)
        .agg(*sales_aggregates(), max_timestamp("purchase_time"))
        .withColumn("day", utc_day("minute"))
        .repartition("user_id", "day")
    )
    grouping_sets = (
        record(
            grain=grain,
            period_start=floor_time("minute", size_s),
            all_packs=all_packs,
            gem_pack_id=pack,
        )
        for grain, size_s in GRAINS.items()
        for all_packs, pack in ((False, col("pack")), (True, None))
    )
    group_keys = ["day", "grain", "period_start", "all_packs", "gem_pack_id"]
    max_time_column = "max_purchase_time"
    return (
        minute_sales.select("*", inline(array(*grouping_sets)))
        .groupBy(*group_keys, "user_id")
        .agg(*merge_sales_aggregates(), F.max(max_time_column).alias(max_time_column))
        .groupBy(*group_keys)
        .agg(
            *merge_sales_aggregates(),
            count("user_id").alias("buyers"),
            F.max(max_time_column).alias(max_time_column),
        )
    )


def store_rollup(purchases: DataFrame, path: str) -> DataFrame:
    """Write and return the ``build_rollup`` table, partitioned by grain and day. Pass full days: a rerun overwrites them."""
    return replace_partitions(build_rollup(purchases), path, "grain", "day")


def _hourly_table(folder: SharedPath) -> MergedTable:
    """Return the table of incremental sales per load, pack and event-time hour. A day's loads share a partition."""
    schema = f"gem_pack_id bigint, hour_start timestamp, purchases bigint, revenue double, {_LOAD_SCHEMA}"
    return MergedTable(
        folder, schema, part=pmod(unix_date("load_day"), lit(_NUM_LOAD_PARTITIONS))
    )


def merge_loads(
    purchases: DataFrame, folder: SharedPath, loads_per_merge: int = 31
) -> list[date]:
    """Upsert new and changed daily loads into the table in ``folder``, oldest first, and return their arrival days.

    The table tracks each load's arrival time range and checksum, so merges are idempotent and an interrupted
    run resumes where it stopped. A new or changed load replaces stored loads with overlapping ranges, so a
    partially loaded day can be passed again either in full or with only its remaining arrivals.
    """
    table = _hourly_table(folder)
    arrival_us = unix_micros("process_time")
    arrivals = purchases.filter(has_pack()).withColumn(
        "load_day", utc_day("process_time")
    )
    checksum = bit_xor(xxhash64("purchase_id", "gem_pack_id", "price", "purchase_time"))
    incoming_loads = (
        arrivals.groupBy("load_day")
        .agg(F.min(arrival_us), F.max(arrival_us), checksum)
        .toDF(*_LOAD_COLUMNS)
    )
    stored_loads = set(table.read().select(*_LOAD_COLUMNS).distinct().collect())
    pending_loads = sorted(set(incoming_loads.collect()) - stored_loads)

    for offset in range(0, len(pending_loads), loads_per_merge):
        batch = pending_loads[offset : offset + loads_per_merge]
        superseded = [
            old
            for old in stored_loads
            if any(
                old.first_us <= new.last_us and new.first_us <= old.last_us
                for new in batch
            )
        ]
        arrival_bounds = (
            timestamp_micros(lit(epoch_us))
            for epoch_us in (batch[0].first_us, batch[-1].last_us)
        )
        batch_sales = (
            arrivals.filter(col("process_time").between(*arrival_bounds))
            .groupBy(
                "gem_pack_id",
                floor_time("purchase_time", HOUR).alias("hour_start"),
                "load_day",
            )
            .agg(*sales_aggregates())
            .join(
                broadcast(folder.spark.createDataFrame(batch, _LOAD_SCHEMA)), "load_day"
            )
        )
        table.replace(
            folder.spark.createDataFrame(batch + superseded, _LOAD_SCHEMA), batch_sales
        )
    return [load.load_day for load in pending_loads]


def hourly_revenue(folder: SharedPath) -> DataFrame:
    """Aggregate the ``merge_loads`` table by pack and hour, with contributing load days and first-reported revenue."""
    group_keys = ["gem_pack_id", "hour_start"]
    sales_by_load_day = (
        _hourly_table(folder)
        .read()
        .groupBy(*group_keys, "load_day")
        .agg(*merge_sales_aggregates())
    )
    return sales_by_load_day.groupBy(*group_keys).agg(
        *merge_sales_aggregates(),
        count("*").alias("loads"),
        F.min("load_day").alias("first_load"),
        F.max("load_day").alias("last_load"),
        min_by("revenue", "load_day").alias("first_revenue"),
    )


def price_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich purchases with the list price and a comparison status, filling missing prices from the catalogue.

    Identifies discounts and overcharges. The status is unknown_pack, filled (the price was null or not
    finite), at_list, below_list or above_list.
    """
    paid_price = finite_or_null("price")
    list_price = col("list_price")
    status = (
        when(list_price.isNull(), "unknown_pack")
        .when(paid_price.isNull(), "filled")
        .when(paid_price == list_price, "at_list")
        .when(paid_price < list_price, "below_list")
        .otherwise("above_list")
    )
    return lookup_join(
        PURCHASES.read(spark, data_dir),
        GEM_PACKS.read(spark, data_dir),
        ["gem_pack_id"],
    ).select(
        "purchase_id",
        "gem_pack_id",
        "list_price",
        coalesce(paid_price, list_price).alias("effective_price"),
        status.alias("status"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales and buyer counts by minute, hour and day, and read them back.

    Dashboards query this table instead of raw purchases. ``all_packs`` distinguishes overall totals from rows
    with a null pack ID. Buyer counts are exact distinct counts and are not additive across rows.
    """
    return store_rollup(
        PURCHASES.read(spark, data_dir),
        (create_scratch_folder(spark, "revenue") / "rollup").uri,
    ).drop("day")


def revenue_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily loads and return hourly revenue, showing corrections from late-arriving data.

    Hours are based on purchase time and loads on arrival day. Compare ``first_revenue`` with
    ``revenue`` to see how much the first published value was revised.
    """
    folder = create_scratch_folder(spark, "hourly-revenue")
    merge_loads(PURCHASES.read(spark, data_dir), folder)
    return hourly_revenue(folder)


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, rolling 24-hour revenue and cumulative revenue per catalogue pack for every hour with any sales.

    The array of hours and each pack's window partition grow only with time, by at most 8,760 entries a year.
    """
    purchases = PURCHASES.read(spark, data_dir).withColumn(
        "hour_start", floor_time("process_time", HOUR)
    )
    hourly_sales = materialize(
        purchases.groupBy("gem_pack_id", "hour_start").agg(*sales_aggregates()),
        "hourly-sales",
    )
    active_hours = hourly_sales.agg(collect_set("hour_start")).scalar()
    packs_with_hours = GEM_PACKS.read(spark, data_dir).withColumn("hours", active_hours)
    time_spine = packs_with_hours.select(
        "gem_pack_id", explode("hours").alias("hour_start")
    )
    pack_window = Window.partitionBy("gem_pack_id").orderBy(
        period_index("hour_start", HOUR)
    )
    return (
        time_spine.join(hourly_sales, time_spine.columns, "left")
        .fillna(0, ["purchases", "revenue"])
        .withColumn(
            "revenue_24h", F.sum("revenue").over(pack_window.rangeBetween(-23, 0))
        )
        .withColumn("revenue_so_far", F.sum("revenue").over(pack_window))
    )


def purchase_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a pack's purchase count exceeds ten times its mean over the preceding hour.

    Detects flash sales and pricing errors. A surge requires at least three purchases, and minutes with no
    purchases count as zero in the mean.
    """
    minute_sales = (
        PURCHASES.read(spark, data_dir)
        .filter(has_pack())
        .groupBy(
            "gem_pack_id", floor_time("process_time", MINUTE).alias("minute_start")
        )
        .agg(*sales_aggregates(), count_distinct("user_id").alias("buyers"))
    )
    # Each window partition has at most one row per minute, regardless of the pack's sales volume.
    pack_window = Window.partitionBy("gem_pack_id").orderBy(
        period_index("minute_start", MINUTE)
    )
    prior_purchases = coalesce(
        F.sum("purchases").over(pack_window.rangeBetween(-SURGE_HISTORY_MINUTES, -1)),
        lit(0),
    )
    exceeds_threshold = (
        col("purchases") * SURGE_HISTORY_MINUTES > col("prior_purchases") * SURGE_FACTOR
    )
    columns = [
        "gem_pack_id",
        "minute_start",
        "purchases",
        prior_purchases.alias("prior_purchases"),
        "buyers",
        "revenue",
    ]
    return minute_sales.select(*columns).filter(
        (col("purchases") >= SURGE_PURCHASES) & exceeds_threshold
    )


PRICE_ENRICH_SQL = """
SELECT purchase_id, gem_pack_id, list_price, if(isfinite(price), price, list_price) AS effective_price, CASE
       WHEN list_price IS NULL THEN 'unknown_pack' WHEN isfinite(price) IS NOT TRUE THEN 'filled'
       WHEN price = list_price THEN 'at_list' WHEN price < list_price THEN 'below_list' ELSE 'above_list' END AS status
FROM purchases LEFT JOIN gem_packs USING (gem_pack_id)
"""

REVENUE_ROLLUP_SQL = "UNION ALL".join(f"""
SELECT '{grain}' AS grain, period_start, grouping(gem_pack_id) = 1 AS all_packs, gem_pack_id, {SALES_SQL},
       count(DISTINCT user_id) AS buyers, greatest(max(purchase_time), to_timestamp(0)) AS max_purchase_time
FROM (SELECT *, {floor_time_sql("process_time", size)} AS period_start FROM purchases)
GROUP BY GROUPING SETS ((period_start, gem_pack_id), (period_start))
""" for grain, size in (("minute", 60), ("hour", 3600), ("day", 86400)))

REVENUE_LATE_UPSERT_SQL = f"""
SELECT gem_pack_id, hour_start, sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue, count(*) AS loads,
       min(load_day) AS first_load, max(load_day) AS last_load, arg_min(revenue, load_day) AS first_revenue
FROM (SELECT gem_pack_id, {floor_time_sql("purchase_time", 3600)} AS hour_start,
             {floor_time_sql("process_time", 86400)}::DATE AS load_day, {SALES_SQL}
      FROM purchases WHERE gem_pack_id IS NOT NULL GROUP BY ALL)
GROUP BY gem_pack_id, hour_start
"""

REVENUE_RUNNING_TOTALS_SQL = f"""
WITH hourly AS (SELECT *, {floor_time_sql("process_time", 3600)} AS hour_start FROM purchases)
SELECT gem_pack_id, hour_start, count(purchase_id) AS purchases, {REVENUE_SQL} AS revenue,
       sum(revenue) OVER (history RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS revenue_24h,
       sum(revenue) OVER history AS revenue_so_far
FROM (SELECT gem_pack_id, unnest((SELECT list(DISTINCT hour_start) FROM hourly)) AS hour_start FROM gem_packs)
LEFT JOIN hourly USING (gem_pack_id, hour_start)
GROUP BY gem_pack_id, hour_start
WINDOW history AS (PARTITION BY gem_pack_id ORDER BY hour_start)
"""

PURCHASE_SURGES_SQL = f"""
SELECT gem_pack_id, minute_start, count(*) AS purchases,
       coalesce(sum(count(*)) OVER prior, 0)::BIGINT AS prior_purchases,
       count(DISTINCT user_id) AS buyers, {REVENUE_SQL} AS revenue
FROM (SELECT *, {floor_time_sql("process_time", 60)} AS minute_start FROM purchases WHERE gem_pack_id IS NOT NULL)
GROUP BY gem_pack_id, minute_start
WINDOW prior AS (PARTITION BY gem_pack_id ORDER BY minute_start
                 RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY count(*) >= 3 AND 6 * count(*) > prior_purchases
"""
