"""Skew-tolerant DataFrame transformations for the corpus operators. None shuffles a whole group into one task."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from gemtally.storage import Workspace

_SALTS = f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` so that downstream filters don't recompute it.
    """
    temp_column = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select("*", explode(array(struct_expr)).alias(temp_column))
    return (
        struct_df.drop(*struct_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def apply_text_filter(
    docs: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows of ``docs`` whose ``text`` passes ``filter_fn``, discarding any columns it adds."""
    return filter_fn(
        docs.select(struct("*").alias("_row"), col(text_column).alias("text"))
    ).select("_row.*")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates, for the groups that satisfy ``having``.

    Groups are aggregated before the shuffle. Rows are then salted by ``salt_by``, and aggregates are replicated
    only to the salts their group uses, so hot keys are spread across tasks at no extra cost to small groups.
    """
    salted_df = with_salt(df, salt_by)
    groups = salted_df.groupBy(key).agg(
        used_salts(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_salted_groups(
        salted_df, groups if having is None else groups.filter(having), key, how
    )


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Salt each row with a single bit of a long, so that a group's salts fit in one bitmask."""
    return df.withColumn("_salt", F.expr(f"shiftleft(1L, pmod(hash(`{salt_by}`), 64))"))


def used_salts() -> Column:
    """Aggregate row salts, or previously aggregated salt bitmasks, into one bitmask."""
    return bit_or("_salt").alias("_salt")


def join_salted_groups(
    salted_df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to ``groups``, replicating each group once per salt in its ``used_salts`` bitmask."""
    salts = F.filter(F.expr(_SALTS), lambda salt: salt.bitwiseAND(col("_salt")) != 0)
    return salted_df.join(
        groups.withColumn("_salt", explode(salts)), [key, "_salt"], how
    ).drop("_salt")


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    name: str,
    workspace: Workspace,
) -> DataFrame:
    """Add the running total of ``weight`` over preceding rows with the same ``keys``, which must not be null.

    Rows are range-partitioned into blocks and materialized in ``workspace`` to keep block ids stable. A window
    function runs within each block, and one row per block supplies the total of the preceding blocks.
    """
    blocks = workspace.store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )

    def sum_preceding(
        value: Column, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    block_keys = [*keys, "_block"]
    block_totals = blocks.groupBy(*block_keys).agg(F.sum(weight).alias("_total"))
    block_offsets = block_totals.select(
        *block_keys, sum_preceding(col("_total"), keys, ["_block"]).alias("_carried")
    )
    prefix_sum = col("_carried") + sum_preceding(weight, block_keys, order_by)
    return blocks.join(block_offsets, block_keys).select(
        *df.columns, prefix_sum.alias(name)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest ``key`` hashes, independent of partitioning."""
    hash_fraction = pmod(xxhash64(key), lit(2**53)) / 2**53
    # Without this pre-filter, every task would send its own top-k rows to the final sort.
    candidates = df.filter(hash_fraction < (1.2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, key).limit(max_rows)
