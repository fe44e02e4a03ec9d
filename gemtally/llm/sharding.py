"""Size-balanced sharding with a k-d tree, where each shard covers one bounding box of the metadata space.

All nodes of a level are split in one pass. Each node picks its widest dimension, normalized by the range of
the whole table, and splits at the byte-weighted median; a node with an odd shard count splits proportionally
off-center. Medians are exact and come from a range-partitioned prefix sum, so no node has to fit in a single
task. Only ids, sizes and dimensions are shuffled until the shards are written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from gemtally.functions.columns import record
from gemtally.llm.frames import with_prefix_sum
from gemtally.settings import BROADCAST_ROWS
from gemtally.storage import Workspace, materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    size_column: str = "size",
) -> DataFrame:
    """Return each row's id, size and ``dimensions``, with its zero-based ``shard`` and ``slot`` in that shard.

    Pass either ``target_bytes`` or the number of ``shards``. Shard sizes deviate from the mean by at most about
    one row, and slots are ordered by id. Numeric and temporal dimensions are split by value, others by hash.
    Rows that are equal in all dimensions stay together unless a split falls among them; ties are then broken
    by id and then by position, so hot values and large groups of duplicates can't skew shards or tasks.

    Null and NaN dimensions sort first, and a null size counts as 0. Duplicate rows each get a slot. With fewer
    rows than shards some shards stay empty, and empty input gives an empty result. Other columns are ignored.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive target_bytes or a number of shards"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    with Workspace(df.sparkSession, "shards") as workspace:
        points = workspace.store(
            df.select(
                struct(*dict.fromkeys([id_column, size_column, *dimensions])).alias(
                    "row"
                ),
                col(id_column).alias("id"),
                _row_id(),
                lit(0).alias("shard"),
                greatest(col(size_column).cast("long"), lit(0)).alias("bytes"),
                *(
                    _coordinate(df, dimension).alias(axis)
                    for dimension, axis in zip(dimensions, axes)
                ),
            )
        )
        total_bytes, *extents = points.select(
            F.sum("bytes"), *map(_extent, axes)
        ).first()
        shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
        scales = {axis: extent or 1.0 for axis, extent in zip(axes, extents)}

        # Each node is identified by its first shard and tracks its leaf count.
        nodes = points.withColumn("leaves", lit(shards))
        for level in range((shards - 1).bit_length()):
            with Workspace(df.sparkSession, "shard-level") as level_workspace:
                nodes = points = workspace.replace(
                    points, _split(nodes, scales, 2**level, level_workspace)
                )

        assigned = with_prefix_sum(
            nodes.select("row", "id", "shard"),
            ["shard"],
            ["id"],
            lit(1),
            "slot",
            workspace,
        )
        fields = {
            name: col("row")[name] for name in points.schema["row"].dataType.names
        }
        result = record(**{**fields, "shard": col("shard"), "slot": col("slot")})
        return materialize(
            assigned.select(result.alias("row")).select("row.*"), "shards"
        )


def shard_bounds(
    assigned: DataFrame, dimensions: Sequence[str], size_column: str = "size"
) -> DataFrame:
    """Return each shard's row count, byte size and min/max per dimension, so readers can prune shards."""
    ranges = (
        record(least=F.min(name), most=F.max(name)).alias(f"{name}_range")
        for name in dimensions
    )
    return assigned.groupBy("shard").agg(
        count("*").alias("rows"), F.sum(size_column).alias("bytes"), *ranges
    )


def write_shards(df: DataFrame, assigned: DataFrame, folder: str) -> None:
    """Write ``df`` to its ``assigned`` shards, as one Parquet file per ``shard=N`` partition, sorted by slot.

    The join key is all columns the two tables share, so a row reaches the right shard even if its id is null
    or duplicated. Rows with equal keys are paired by row number, computed in blocks so that a hot key spreads
    over many tasks. An unassigned row fails the job. Existing ``shard`` and ``slot`` columns are replaced.
    """
    slot_cols = ["shard", "slot"]
    join_key = struct(
        *(name for name in assigned.drop(*slot_cols).columns if name in df.columns)
    ).alias("point")
    with Workspace(df.sparkSession, "shard-rows") as workspace:

        def rank(side: DataFrame, order_by: list[str]) -> DataFrame:
            return with_prefix_sum(
                side.select("point", *order_by),
                ["point"],
                order_by,
                lit(1),
                "turn",
                workspace,
            )

        keyed = workspace.store(
            df.select(join_key, _row_id(), struct("*").alias("row"))
        )
        slots = rank(keyed, ["serial"]).join(
            rank(assigned.select(join_key, *slot_cols), slot_cols), ["point", "turn"]
        )
        shard = coalesce(
            "shard",
            raise_error(concat(lit("no shard was assigned to "), to_json("point"))),
        )
        row = col("row").withField("shard", shard).withField("slot", col("slot"))
        joined = keyed.join(
            slots.select("serial", *slot_cols), "serial", "left"
        ).select(row.alias("row"))
        ordered = (
            joined.select("row.*").repartition("shard").sortWithinPartitions(*slot_cols)
        )
        ordered.write.partitionBy("shard").parquet(folder)


def _row_id() -> Column:
    """Return a unique id that distinguishes duplicate rows. It is only stable once the rows are materialized."""
    return monotonically_increasing_id().alias("serial")


def _coordinate(df: DataFrame, dimension: str) -> Column:
    value = col(dimension)
    data_type = df.select(dimension).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType | BooleanType):
        value = when(value.isNotNull(), xxhash64(value))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _extent(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _split(
    points: DataFrame, scales: dict[str, float], max_nodes: int, workspace: Workspace
) -> DataFrame:
    """Assign each point to one of its node's two children. Points in leaf nodes are unchanged."""
    widths = array(
        *(coalesce(_extent(axis) / scale, lit(0.0)) for axis, scale in scales.items())
    )
    split_axis = array_position(widths, array_max(widths)).cast("int")
    nodes = points.groupBy("shard").agg(
        F.sum("bytes").alias("node_bytes"), split_axis.alias("widest")
    )
    if max_nodes <= BROADCAST_ROWS.get(points.sparkSession):
        nodes = broadcast(nodes)
    joined = points.join(nodes, "shard").withColumn(
        "value", element_at(array(*scales), col("widest"))
    )
    ranked = with_prefix_sum(
        joined,
        ["shard"],
        ["value", *scales, "id", "serial"],
        col("bytes"),
        "before",
        workspace,
    )

    left_leaves = floor(col("leaves") / 2).cast("int")
    is_right = col("before") + col("bytes") / 2 >= col("node_bytes") * (
        left_leaves / col("leaves")
    )
    child_cols = {
        "shard": col("shard") + when(is_right, left_leaves).otherwise(0),
        "leaves": when(is_right, col("leaves") - left_leaves).otherwise(left_leaves),
    }
    return ranked.withColumns(child_cols).select(*points.columns)
