"""Revenue aggregation per gem pack and window, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    timestamp_seconds,
)

from gemtally.functions.columns import record
from gemtally.functions.numbers import finite_sum
from gemtally.operators.windows import TumblingWindow
from gemtally.sources.activity import REVENUE_SQL, is_purchase


def has_pack() -> Column:
    return col("gem_pack_id").isNotNull()


def sales_aggregates() -> list[Column]:
    """Return aggregates for typed purchases: the row count and the sum of finite prices."""
    return [count("*").alias("purchases"), finite_sum("price").alias("revenue")]


def merge_sales_aggregates() -> list[Column]:
    """Return aggregates that merge partial ``sales_aggregates`` results into totals."""
    return [F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")]


def max_timestamp(time_col: str) -> Column:
    """Return the maximum ``time_col`` as ``max_<time_col>``, clamped to at least the epoch, where unset clocks start."""
    return greatest(F.max(time_col), timestamp_seconds(lit(0))).alias(f"max_{time_col}")


def line_totals() -> list[Column]:
    """Return aggregates for decoded purchase lines: revenue, and the latest event and ingest times for measuring latency."""
    return [
        finite_sum("price").alias("revenue"),
        greatest(F.max("event_s"), lit(0.0)).alias("max_event_s"),
        F.max("ingest_ts").alias("max_ingest_ts"),
    ]


def line_revenue(decoded_lines: DataFrame, window: TumblingWindow) -> DataFrame:
    """Filter decoded lines to purchases and compute ``line_totals`` per pack and window."""
    return (
        decoded_lines.filter(is_purchase())
        .groupBy(
            "gem_pack_id",
            window.start.alias("window_start"),
            window.end.alias("window_end"),
        )
        .agg(*line_totals())
    )


def window_revenue(purchases: DataFrame, *windows: TumblingWindow) -> DataFrame:
    """Compute sales and latest timestamps per pack and window, for several window definitions in one pass.

    The ``setting`` column holds the index of the row's window definition in ``windows``.
    """
    window_bounds = (
        record(setting=i, window_start=window.start, window_end=window.end)
        for i, window in enumerate(windows)
    )
    return (
        purchases.filter(has_pack())
        .select("*", inline(array(*window_bounds)))
        .groupBy("setting", "gem_pack_id", "window_start", "window_end")
        .agg(
            *sales_aggregates(),
            max_timestamp("purchase_time"),
            max_timestamp("process_time"),
        )
    )


SALES_SQL = f"count(*) AS purchases, {REVENUE_SQL} AS revenue"

NEWEST_TIMES_SQL = """greatest(max(purchase_time), to_timestamp(0)) AS max_purchase_time,
       greatest(max(process_time), to_timestamp(0)) AS max_process_time"""
