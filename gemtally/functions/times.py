"""Time arithmetic on epoch microseconds: UTC regardless of the session time zone, and correct before 1970."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
)

from gemtally.functions.columns import ColumnOrName, as_column
from gemtally.functions.numbers import floor_div

# Durations in seconds.
MILLISECOND = 0.001
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
# Default window size for the aggregation and the join.
WINDOW_SECONDS = 4


def micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def floor_time(time: ColumnOrName, size_s: float, offset_s: float = 0) -> Column:
    """Round ``time`` down to the start of its ``size_s`` window, with boundaries shifted by ``offset_s``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - micros(offset_s), lit(micros(size_s)))
    )


def shift_time(time: ColumnOrName, seconds: float) -> Column:
    return timestamp_micros(unix_micros(time) + micros(seconds))


def period_index(time: ColumnOrName, size_s: float) -> Column:
    """Return the number of whole ``size_s`` periods between the epoch and ``time``."""
    return floor_div(unix_micros(time), micros(size_s))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), 1_000)


def epoch_seconds(time: ColumnOrName) -> Column:
    return unix_micros(time) / 1e6


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert fractional epoch seconds to a timestamp, truncated towards zero to whole milliseconds."""
    return timestamp_millis((as_column(seconds) * 1000).cast("long"))


def utc_day(time: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def start_of_day(day: date) -> Column:
    """Return midnight UTC at the start of ``day``. Unlike ``utc_day``, this allows predicate pushdown."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY))


def utc_hour_of_day(time: ColumnOrName) -> Column:
    return pmod(period_index(time, HOUR), lit(24))


def hour_folder(time: ColumnOrName) -> Column:
    """Format the UTC hour of ``time`` as an output folder name, ``yyyy-MM-dd--HH``."""
    hour = lpad(utc_hour_of_day(time).cast("string"), 2, "0")
    return concat(utc_day(time).cast("string"), lit("--"), hour)
