"""Streaming revenue aggregations over typed purchases: event-time, partial, sliding-window and top-N."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import finite_or_null
from gemtally.functions.times import (
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    floor_time,
    shift_time,
)
from gemtally.operators.revenue import (
    NEWEST_TIMES_SQL,
    SALES_SQL,
    has_pack,
    merge_sales_aggregates,
    window_revenue,
)
from gemtally.operators.windows import TumblingWindow
from gemtally.sinks.merged_table import MergedTable, week_partition
from gemtally.sources.tables import PURCHASES
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.replay import drain
from gemtally.streaming.run import StreamRun
from gemtally.streaming.watermarks import format_duration

PACK_AND_WINDOW = ["gem_pack_id", "window_start"]
LEADERBOARD_SIZE = 5


def total_by_event_time(
    purchases: DataFrame,
    run: StreamRun,
    size_s: float = WINDOW_SECONDS,
    wait_s: float = MINUTE,
) -> None:
    """Append event-time window totals to ``totals`` and late purchases to ``late``.

    A window closes when arrival time is ``wait_s`` past its end. Unlike an event-time watermark,
    this makes lateness a property of the row, and a device with a fast clock can't close windows early.
    A purchase with an on-time timestamp that is delivered after its window closed fires the window again.
    """
    deadline = shift_time("window_start", size_s + wait_s)
    is_late = col("process_time") >= deadline

    def process_batch(batch: MicroBatch) -> DataFrame:
        partials = batch.with_held(
            batch.arrived.filter(~is_late).select(
                *PACK_AND_WINDOW, *_purchase_as_partial_total()
            )
        )
        batch.append("late", batch.arrived.filter(is_late))
        return batch.fire(
            "totals",
            partials.groupBy(*PACK_AND_WINDOW).agg(*merge_sales_aggregates()),
            deadline,
        )

    windowed = purchases.filter(has_pack()).withColumn(
        "window_start", floor_time("purchase_time", size_s)
    )
    run_with_buffering(windowed, "process_time", run, process_batch)


def with_late_sales(run: StreamRun) -> DataFrame:
    """Return the totals from ``total_by_event_time`` with each window's ``late_purchases`` and ``late_revenue``."""
    late_cols = ["late_purchases", "late_revenue"]
    late = (
        run.read("late")
        .select(*PACK_AND_WINDOW, *_purchase_as_partial_total())
        .toDF(*PACK_AND_WINDOW, *late_cols)
    )
    combined = run.read("totals").unionByName(late, allowMissingColumns=True).fillna(0)
    return combined.groupBy(*PACK_AND_WINDOW).agg(
        *merge_sales_aggregates(), *(F.sum(name).alias(name) for name in late_cols)
    )


def fire_partials(
    purchases: DataFrame, run: StreamRun, size_s: float = WINDOW_SECONDS
) -> None:
    """Append each micro-batch's window totals to ``partials`` without keeping state (fire and purge)."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.append(
            "partials",
            window_revenue(batch_df, TumblingWindow(size_s)).drop(
                "setting", "window_end"
            ),
            batch_id,
        )

    run.execute(
        purchases.filter(has_pack()).drop("purchase_id", "user_id"), write_batch
    )


def fired_totals(run: StreamRun) -> DataFrame:
    """Merge the partial aggregates from ``fire_partials`` by pack and window."""
    max_timestamps = (
        F.max(name).alias(name) for name in ("max_purchase_time", "max_process_time")
    )
    return (
        run.read("partials")
        .groupBy(*PACK_AND_WINDOW)
        .agg(*merge_sales_aggregates(), *max_timestamps)
    )


def total_sliding(
    purchases: DataFrame,
    run: StreamRun,
    size_s: float = HOUR,
    slide_s: float = 15 * MINUTE,
) -> None:
    """Append sales per pack and sliding arrival-time window to ``totals`` when the window closes.

    A purchase for a closed window fires it again; ``sliding_totals`` merges the resulting rows.
    """
    window = F.window(
        "process_time", format_duration(size_s), format_duration(slide_s)
    ).alias("window")
    bounds = {f"window_{side}": col(f"window.{side}") for side in ("start", "end")}

    def process_batch(batch: MicroBatch) -> DataFrame:
        sales = batch.arrived.select(
            "gem_pack_id",
            window,
            *_purchase_as_partial_total(),
            col("process_time").alias("max_process_time"),
        )
        partials = batch.with_held(sales.withColumns(bounds).drop("window"))
        return batch.fire("totals", _merge_sliding_totals(partials), col("window_end"))

    pack_purchases = purchases.filter(has_pack()).select(
        "gem_pack_id", "price", "process_time"
    )
    run_with_buffering(pack_purchases, "process_time", run, process_batch)


def sliding_totals(run: StreamRun) -> DataFrame:
    """Return one row per pack and window closed by ``total_sliding``."""
    return _merge_sliding_totals(run.read("totals"))


def _merge_sliding_totals(partials: DataFrame) -> DataFrame:
    max_process_time = F.max("max_process_time").alias("max_process_time")
    return partials.groupBy(*PACK_AND_WINDOW, "window_end").agg(
        *merge_sales_aggregates(), max_process_time
    )


def hourly_ranking_table(run: StreamRun) -> MergedTable:
    """Return the table of hourly sales and rank per pack. Packs outside the top N are kept, as they may move up."""
    schema = "hour_start timestamp, place int, gem_pack_id bigint, purchases bigint, revenue double"
    return MergedTable(
        run.folder / "ranking", schema, part=week_partition("hour_start")
    )


def rank_packs(purchases: DataFrame, run: StreamRun) -> None:
    """Incrementally update ``hourly_ranking_table``. Purchases may arrive in any order."""
    table = hourly_ranking_table(run)
    # Ranking runs on aggregates, so each hourly partition has only one row per pack.
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.round("revenue", 2).desc(), "gem_pack_id"
    )

    def aggregate_and_rank(df: DataFrame) -> DataFrame:
        totals = df.groupBy("hour_start", "gem_pack_id").agg(*merge_sales_aggregates())
        return totals.withColumn("place", row_number().over(rank_window))

    hour_start = floor_time("process_time", HOUR).alias("hour_start")
    updates = purchases.filter(has_pack()).select(
        hour_start, "gem_pack_id", *_purchase_as_partial_total()
    )
    run.execute(
        updates,
        lambda batch_df, batch_id: table.merge(batch_df, batch_id, aggregate_and_rank),
    )


def leaderboard(run: StreamRun, places: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``places`` packs per hour from the data ``rank_packs`` has processed so far."""
    return hourly_ranking_table(run).read().filter(col("place") <= places)


def _purchase_as_partial_total() -> list[Column]:
    """Return columns that represent a single purchase as a partial aggregate."""
    return [
        lit(1).cast("long").alias("purchases"),
        coalesce(finite_or_null("price"), lit(0.0)).alias("revenue"),
    ]


def event_time_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late sales per pack and 4-second event-time window, with a one-minute grace period.

    Revenue is attributed by purchase time rather than arrival time. Every purchase with a pack is counted
    once, as either on time or late, regardless of micro-batch boundaries.
    """
    return with_late_sales(drain(spark, data_dir, [PURCHASES], total_by_event_time))


def partial_fire_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per pack and 4-second arrival-time window, merged from stored partial aggregates.

    The job is stateless and makes results available after every micro-batch. The totals don't depend on
    trigger timing.
    """
    return fired_totals(drain(spark, data_dir, [PURCHASES], fire_partials))


def sliding_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per pack over one-hour windows that slide every 15 minutes.

    Gives a smoother trend than hourly tumbling windows. Each purchase falls into four windows by arrival time.
    """
    return sliding_totals(drain(spark, data_dir, [PURCHASES], total_sliding))


def top_packs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five packs by revenue for each hour.

    Feeds a leaderboard. Revenue is compared in whole cents, and ties go to the lower pack id.
    """
    return leaderboard(drain(spark, data_dir, [PURCHASES], rank_packs))


EVENT_TIME_REVENUE_STREAM_SQL = f"""
SELECT gem_pack_id, window_start,
       count(*) FILTER (NOT late) AS purchases,
       coalesce(sum(price) FILTER (NOT late AND isfinite(price)), 0) AS revenue,
       count(*) FILTER (late) AS late_purchases,
       coalesce(sum(price) FILTER (late AND isfinite(price)), 0) AS late_revenue
FROM (SELECT *, {floor_time_sql("purchase_time", 4)} AS window_start,
             epoch_us(process_time) >= epoch_us(window_start) + 64000000 AS late
      FROM purchases WHERE gem_pack_id IS NOT NULL)
GROUP BY ALL
"""

PARTIAL_FIRE_REVENUE_STREAM_SQL = f"""
SELECT gem_pack_id, {floor_time_sql("process_time", 4)} AS window_start, {SALES_SQL}, {NEWEST_TIMES_SQL}
FROM purchases WHERE gem_pack_id IS NOT NULL GROUP BY ALL
"""

SLIDING_REVENUE_STREAM_SQL = f"""
SELECT gem_pack_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, {SALES_SQL},
       max(process_time) AS max_process_time
FROM (SELECT *, {floor_time_sql("process_time", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM purchases WHERE gem_pack_id IS NOT NULL)
GROUP BY ALL
"""

TOP_PACKS_STREAM_SQL = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY round(revenue, 2) DESC, gem_pack_id)::INT AS place,
       gem_pack_id, purchases, revenue
FROM (SELECT {floor_time_sql("process_time", 3600)} AS hour_start, gem_pack_id, {SALES_SQL}
      FROM purchases WHERE gem_pack_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""
