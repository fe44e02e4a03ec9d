"""Skew-aware equi-joins that salt hot keys and check row counts before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    some,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gemtally.functions.columns import all_not_null
from gemtally.operators.skew import SAMPLE_SEED, find_hot_keys
from gemtally.settings import BLOCK_ROWS, BROADCAST_ROWS, get_shuffle_partitions

# Columns added by ``salt_join_inputs``.
SALT, IS_SOLE_COPY = "salt", "is_sole_copy"
# Sample densely enough to detect keys with few rows on each side but a large join output.
_SAMPLES_PER_BLOCK = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df``, using a broadcast join if it is small and ``skew_join`` otherwise.

    ``lookup`` is evaluated for both the count and the join, so materialize it first if it is expensive.
    """
    broadcast_threshold = BROADCAST_ROWS.get(df.sparkSession)
    if lookup.count() <= broadcast_threshold:
        return df.join(broadcast(lookup), list(keys), how)
    return skew_join(df, lookup, keys, how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is small, so that repeated joins need only one count."""
    return (
        broadcast(lookup)
        if lookup.count() <= BROADCAST_ROWS.get(lookup.sparkSession)
        else lookup
    )


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` with ``filter_df`` if the latter is small enough to broadcast, else return ``df`` unchanged.

    Use this before a join or aggregation that would shuffle a large table when only a few keys are needed.
    """
    if filter_df.count() > BROADCAST_ROWS.get(df.sparkSession):
        return df
    return df.join(
        broadcast(filter_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    right_is_unique: bool = False,
) -> DataFrame:
    """Perform a ``left`` or ``inner`` join on ``keys``, distributing hot keys across tasks with ``salt_join_inputs``."""
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    left, right = salt_join_inputs(left, right, keys, right_is_unique)
    joined = left.join(right.withColumn("_met", lit(True)), [*keys, SALT], how)
    return joined.filter(col("_met") | col(IS_SOLE_COPY)).drop(
        SALT, IS_SOLE_COPY, "_met"
    )


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_is_unique: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` join key to both inputs to distribute each hot key over a grid of tasks.

    A hot key's left rows are hash-partitioned across the grid's rows and replicated across its columns, and
    vice versa for its right rows, so each pair matches in exactly one cell. A left row is replicated only if
    its key exists on the right, so it is unmatched only if it has no match and ``IS_SOLE_COPY`` is true.

    Rows are assigned by a hash of all their columns, which is deterministic across task retries. Include an id
    column if many rows are otherwise identical. Set ``right_is_unique`` if the right side has at most one row
    per key, to skip sampling it.
    """
    right = right.filter(all_not_null(*keys))
    salt_grids = _plan_salt_grids(
        left, right.limit(0) if right_is_unique else right, keys
    )
    if salt_grids is None:
        return left.withColumns(
            {SALT: lit(0), IS_SOLE_COPY: lit(True)}
        ), right.withColumn(SALT, lit(0))

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return (
            df.join(broadcast(salt_grids), struct(*keys) == col("_key"), "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(
                hashed_axis, pmod(xxhash64(*df.columns), col(f"{hashed_axis}s"))
            )
            .withColumn(
                replicated_axis,
                explode(sequence(lit(0).cast("long"), col(f"{replicated_axis}s") - 1)),
            )
            .withColumn(SALT, col("_row") * col("_columns") + col("_column"))
        )

    salted_left = add_salt(left, "_row", "_column").select(
        *left.columns, SALT, (col("_columns") == 1).alias(IS_SOLE_COPY)
    )
    salted_right = add_salt(right, "_column", "_row").select(*right.columns, SALT)
    # Repartition explicitly: Spark sizes tasks by input and would coalesce small partitions with a large join output.
    return (
        salted_left.repartition(get_shuffle_partitions(left.sparkSession), *keys, SALT),
        salted_right,
    )


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Choose the grid shape that minimizes replication for each hot key. ``find_hot_keys`` caps the number of keys."""
    sample_fraction = min(1.0, _SAMPLES_PER_BLOCK / BLOCK_ROWS.get(left.sparkSession))

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*keys, lit(is_left).alias("_is_left")).sample(
            sample_fraction, SAMPLE_SEED
        )

    def estimate_row_count(condition: Column) -> Column:
        return greatest(count_if(condition) / sample_fraction, lit(1.0))

    left_count = estimate_row_count(col("_is_left"))
    right_count = estimate_row_count(~col("_is_left"))
    hot_keys = find_hot_keys(
        sample_keys(left, True)
        .unionByName(sample_keys(right, False))
        .groupBy(*keys)
        .agg(
            (left_count * right_count).alias("load"),
            (left_count / right_count).alias("_ratio"),
            some(~col("_is_left")).alias("_has_right"),
        )
    )
    if hot_keys is None:
        return None
    num_blocks = col("blocks")
    grid_rows = when(
        col("_has_right"), least(num_blocks, ceil(sqrt(num_blocks * col("_ratio"))))
    ).otherwise(num_blocks)
    return hot_keys.keys.select(
        struct(*keys).alias("_key"),
        grid_rows.alias("_rows"),
        ceil(num_blocks / grid_rows).alias("_columns"),
    )
