"""Time-range joins computed with running aggregates, without materializing the matching row pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from gemtally.functions.columns import ColumnOrName, all_not_null, as_column
from gemtally.functions.numbers import floor_div
from gemtally.operators.sequences import (
    FROM_CURRENT_ROW,
    MIN,
    Aggregator,
    Running,
    Sequences,
)


def aggregate_nearby(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    within_us: tuple[int, int],
    aggregates: dict[str, tuple[Aggregator, ColumnOrName]],
) -> DataFrame:
    """Add ``aggregates`` to each row, computed over the events with the same key within a time range.

    ``within_us`` gives the inclusive lower and upper bounds on event time relative to the row's time,
    in microseconds. An aggregate is null if no events match. Null keys never match.

    Time is divided into buckets as wide as the range, so every range is a suffix of one bucket plus a
    prefix of the next. Each event is assigned to its own bucket and the following one; a forward scan
    then aggregates the prefix and a backward scan the suffix. This needs one shuffle. Since nothing is
    subtracted, it supports min and max and avoids floating-point cancellation in sums.
    """
    lower_us, upper_us = within_us
    width_us = upper_us - lower_us + 1
    if width_us < 1:
        raise ValueError(f"the range {within_us} is empty")

    def bucket_columns(time_us: Column, bucket_offset: Column | int) -> list[Column]:
        return [
            (floor_div(time_us, width_us) + bucket_offset).alias("_cell"),
            pmod(time_us, lit(width_us)).alias("_at"),
        ]

    probe_rows = df.select(
        "*",
        *bucket_columns(unix_micros(row_time) + upper_us, 0),
        *_tie_breakers(df, is_first=False),
    )
    event_rows = (
        events.filter(all_not_null(*keys))
        .withColumn("_cells_later", explode(array(lit(0), lit(1))))
        .select(
            *keys,
            *bucket_columns(unix_micros(event_time), col("_cells_later")),
            *_tie_breakers(events, is_first=True),
            "_cells_later",
            *(
                as_column(value).alias(f"_{name}")
                for name, (_, value) in aggregates.items()
            ),
        )
    )
    scans, result_columns = {}, []
    for name, (aggregator, _) in aggregates.items():
        value = col(f"_{name}")
        scans[f"_head_{name}"] = Running(
            aggregator, when(col("_cells_later") == 0, value)
        )
        scans[f"_tail_{name}"] = Running(
            aggregator, when(col("_cells_later") == 1, value), FROM_CURRENT_ROW
        )
        result_columns.append(
            aggregator.combine(col(f"_head_{name}"), col(f"_tail_{name}")).alias(name)
        )
    combined = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    scanned = (
        Sequences.of(combined, [*keys, "_cell"], ["_at", "_is_second", "_tie"])
        .scan(**scans)
        .rows
    )
    return scanned.filter("_is_second").select(*df.columns, *result_columns)


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Forward as-of join: add the first event with the same key at or after each row's time as the struct ``name``.

    ``event_order`` lists the event time column followed by its tie-breakers; these are the struct's fields.
    """
    probe_rows = df.select(
        "*", col(row_time).alias("_at"), *_tie_breakers(df, is_first=True)
    )
    event_rows = events.filter(all_not_null(*keys)).select(
        *keys,
        col(event_order[0]).alias("_at"),
        *_tie_breakers(events, is_first=False),
        struct(*event_order).alias("_event"),
    )
    combined = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    scanned = Sequences.of(combined, keys, ["_at", "_is_second", "_tie"]).scan(
        **{name: Running(MIN, "_event", FROM_CURRENT_ROW)}
    )
    return scanned.rows.filter(~col("_is_second")).select(*df.columns, name)


def _tie_breakers(df: DataFrame, is_first: bool) -> list[Column]:
    """Return sort columns for equal timestamps: the join side, then a row hash so a hot timestamp can be split."""
    return [lit(not is_first).alias("_is_second"), F.hash(*df.columns).alias("_tie")]
