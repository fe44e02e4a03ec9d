"""Arrival-time watermarks for Spark's built-in windowed aggregations.

Spark drops rows behind the watermark, so use these only when input order is guaranteed, as in a replay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, window

from gemtally.functions.times import DAY, MILLISECOND, micros, shift_time
from gemtally.streaming.run import IS_HEARTBEAT, StreamRun

CLOCK = "_clock"
# Spark's watermark starts at the epoch and would drop earlier rows, so shift the clock 2,000 years ahead.
_CLOCK_OFFSET_S = 730_485 * DAY


def with_clock(df: DataFrame, arrival_col: str, run: StreamRun) -> DataFrame:
    """Add the watermarked ``CLOCK`` column, derived from ``arrival_col`` and the run's heartbeats.

    Filter before calling this: Catalyst would push a later filter below the watermark, where it
    could drop the heartbeats. The filter here is not pushed down because it references ``CLOCK``.
    """
    clock_df = run.with_marks(df, arrival_col).withColumn(
        CLOCK, shift_time(arrival_col, _CLOCK_OFFSET_S)
    )
    # Add a millisecond of delay, since the next batch may contain more rows with the latest timestamp.
    watermarked = clock_df.withWatermark(
        CLOCK, format_duration(run.delay_s + MILLISECOND)
    )
    return watermarked.filter(col(CLOCK) == when(~col(IS_HEARTBEAT), col(CLOCK))).drop(
        IS_HEARTBEAT
    )


def clock_window(
    size_s: float, slide_s: float | None = None, offset_s: float = 0
) -> Column:
    """Return a tumbling or sliding ``window`` over ``CLOCK`` to group or join by. The offset may be any length."""
    slide_s = slide_s or size_s
    start_us = (micros(offset_s) + micros(_CLOCK_OFFSET_S)) % micros(slide_s)
    return window(
        CLOCK,
        format_duration(size_s),
        format_duration(slide_s),
        f"{start_us} microseconds",
    ).alias("window")


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``CLOCK``-based ``window`` with ``window_start`` and ``window_end`` in arrival time."""
    bounds = {
        f"window_{side}": shift_time(f"window.{side}", -_CLOCK_OFFSET_S)
        for side in ("start", "end")
    }
    return df.withColumns(bounds).drop("window")


def format_duration(seconds: float) -> str:
    return f"{micros(seconds)} microseconds"
