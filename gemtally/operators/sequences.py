"""Skew-tolerant window functions over groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions a hot key's
rows into blocks, evaluates the window within each block, and carries over the result of the preceding
blocks through a table with one row per block. Without hot keys, the plan is a regular window.

    Sequences.of(lines, ["feed_id"], ["ingest_ts", "line_id"]).scan(seq_no=position()).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gemtally.functions.columns import ColumnOrName, as_column, with_columns_no_pushdown
from gemtally.operators.skew import BLOCKS_PER_TASK, SAMPLE_SEED, find_hot_keys
from gemtally.settings import BLOCK_ROWS
from gemtally.storage import cached, materialize

_SAMPLES_PER_BLOCK = 32
_BLOCK = "_block"


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


@dataclass(frozen=True)
class WindowFrame:
    """A row frame from the start of the group (the end if ``backwards``) to ``reach`` rows past the current row."""

    backwards: bool
    reach: int

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.backwards else asc
        window_spec = Window.partitionBy(*partition_by).orderBy(
            *map(direction, order_by)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, self.reach)


UP_TO_CURRENT_ROW = WindowFrame(backwards=False, reach=0)
BEFORE_CURRENT_ROW = WindowFrame(backwards=False, reach=-1)
FROM_CURRENT_ROW = WindowFrame(backwards=True, reach=0)
WHOLE_GROUP = WindowFrame(backwards=False, reach=Window.unboundedFollowing)


@dataclass(frozen=True)
class Running:
    """A running aggregate that applies ``fold`` to ``value`` over the frame ``span``, ignoring nulls."""

    fold: Aggregator
    value: ColumnOrName
    span: WindowFrame = UP_TO_CURRENT_ROW

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return self.summary(order_by).over(self.span.window(partition_by, order_by))

    def summary(self, order_by: Sequence[str]) -> Column:
        return self.fold.aggregate(as_column(self.value))

    def over_blocks(self, summary_col: str) -> "Running":
        return Running(
            self.fold,
            summary_col,
            self.span if self.span == WHOLE_GROUP else replace(self.span, reach=-1),
        )

    def continued(
        self, carry: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        combine = coalesce if self.span == WHOLE_GROUP else self.fold.combine
        return combine(carry, self.within(partition_by, order_by))


@dataclass(frozen=True)
class Previous:
    """A one-row lag of ``value``; null for the first row of a group."""

    value: ColumnOrName

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return lag(self.value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        return max_by(self.value, struct(*order_by))

    def over_blocks(self, summary_col: str) -> "Previous":
        return Previous(summary_col)

    def continued(
        self, carry: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        is_block_start = (
            row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
        )
        return when(is_block_start, carry).otherwise(
            self.within(partition_by, order_by)
        )


def running_count(
    condition: Column | None = None, span: WindowFrame = UP_TO_CURRENT_ROW
) -> Running:
    """Count the rows in the frame ``span`` that satisfy ``condition``, or all of them if it is omitted."""
    return Running(
        SUM, lit(1) if condition is None else when(condition, 1).otherwise(0), span
    )


def position() -> Running:
    """Return the 1-based row number within a group. Unlike ``row_number``, it is not limited to 32 bits."""
    return running_count()


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and ordered by ``order``, prepared for one or more window scans."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Sample ``df`` to detect hot groups and split them into blocks. Empty ``keys`` give one global group.

        The ``order_by`` columns must be non-null and should uniquely identify a row within its group,
        since rows with equal sort keys stay in the same block.
        """
        return cls(_with_blocks(df, keys, order_by), tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK)

    def stored(self) -> "Sequences":
        """Materialize the rows if any group was split. Such scans read their input twice, so call this before chaining them."""
        return (
            replace(self, blocked=materialize(self.blocked, "blocks"))
            if _BLOCK in self.blocked.columns
            else self
        )

    def scan(self, **values: Running | Previous) -> "Sequences":
        """Add one window column per keyword argument. Later scans can use them without another shuffle."""
        keys, order_by = self.keys, self.order
        if _BLOCK not in self.blocked.columns:
            columns = {
                name: expr.within(keys, order_by) for name, expr in values.items()
            }
            return replace(self, blocked=self.blocked.withColumns(columns))

        block_keys = (*keys, _BLOCK)
        is_split = col(_BLOCK).isNotNull()
        carry_names = {name: f"_carried_{name}" for name in values}
        carry_exprs = (
            expr.over_blocks(name).within(keys, [_BLOCK]).alias(carry_names[name])
            for name, expr in values.items()
        )
        carry_df = (
            self.blocked.filter(is_split)
            .groupBy(*block_keys)
            .agg(*(expr.summary(order_by).alias(name) for name, expr in values.items()))
            .select(struct(*block_keys).alias("_into"), *carry_exprs)
        )
        # Safe to broadcast: one row per block of a hot group, and find_hot_keys bounds those by the number of tasks.
        joined = self.blocked.join(
            broadcast(carry_df),
            when(is_split, struct(*block_keys)) == col("_into"),
            "left",
        )
        columns = {
            name: expr.continued(col(carry_names[name]), block_keys, order_by)
            for name, expr in values.items()
        }
        return replace(
            self,
            blocked=joined.withColumns(columns).drop("_into", *carry_names.values()),
        )


def _with_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's block number (null outside hot groups). Return ``df`` unchanged if no group is hot."""
    # A hash is the cheapest join key, and a group that collides with a hot one is just split at the same boundaries.
    # Without keys, an always-false column keeps the join an equi-join; a literal would not.
    group_hash = xxhash64(*keys or [isnull(order_by[0])])
    sort_key = struct(*order_by)
    boundaries = _cuts(df, group_hash, sort_key)
    if boundaries is None:
        return df
    boundaries_df, max_boundaries = boundaries

    joined = df.withColumns({"_group": group_hash, "_place": sort_key}).join(
        broadcast(boundaries_df), "_group", "left"
    )
    joined = joined.withColumn("_passed", when(col("_cuts").isNotNull(), 0))
    # Binary search for the number of boundaries at or before the row, using one projection per bit.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = col("_passed") + 2**bit
        should_advance = try_element_at("_cuts", probe_index) <= col("_place")
        joined = joined.withColumn(
            "_passed", when(should_advance, probe_index).otherwise(col("_passed"))
        )
    return with_columns_no_pushdown(joined, **{_BLOCK: col("_passed")}).select(
        *df.columns, _BLOCK
    )


def _cuts(
    df: DataFrame, group_hash: Column, sort_key: Column
) -> tuple[DataFrame, int] | None:
    """Return the sorted block boundaries of each hot group and the maximum boundary count of any group.

    Boundaries are collected once to keep them stable. There is about one per block, so the task count bounds their number.
    """
    spark = df.sparkSession
    # Sample densely enough for the smallest blocks, so one pass can both detect hot groups and choose their boundaries.
    fraction = min(1.0, _SAMPLES_PER_BLOCK * BLOCKS_PER_TASK / BLOCK_ROWS.get(spark))
    with cached(
        df.sample(fraction, SAMPLE_SEED).select(
            group_hash.alias("_group"), sort_key.alias("_place")
        )
    ) as sample:
        hot_keys = find_hot_keys(
            sample.groupBy("_group").agg((count("*") / fraction).alias("load"))
        )
        if hot_keys is None:
            return None
        samples_per_block = min(_SAMPLES_PER_BLOCK, int(hot_keys.block_load))
        boundaries = (
            sample.sample(
                min(1.0, samples_per_block / hot_keys.block_load / fraction),
                SAMPLE_SEED + 1,
            )
            .join(broadcast(hot_keys.keys), "_group", "left_semi")
            .withColumn(
                "_no", row_number().over(Window.partitionBy("_group").orderBy("_place"))
            )
            .filter(col("_no") % samples_per_block == 0)
            .groupBy("_group")
            .agg(sort_array(collect_list("_place")).alias("_cuts"))
            .toArrow()
        )
    if boundaries.num_rows == 0:
        return None
    return spark.createDataFrame(boundaries), max(
        len(group_boundaries) for group_boundaries in boundaries["_cuts"]
    )
