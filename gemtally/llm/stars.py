"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neither step increases the edge count,
and every component converges to a star around its smallest node in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, least, when

from gemtally.functions.columns import record
from gemtally.llm.frames import with_group_aggregates
from gemtally.storage import Workspace


def star_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``id`` to its ``component``, the smallest id reachable over the edges (``a``, ``b``)."""
    oriented = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b"), least("a", "b")
    )
    edges = workspace.store(oriented.toDF("high", "low"))
    while not _is_star_forest(edges):
        edges = workspace.replace(edges, _small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    return edges.select(
        inline(array(record(node=high, other=low), record(node=low, other=high)))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", {"least": F.min("other")}
    )
    return (
        adjacency.filter(col("other") > col("node"))
        .select("other", least("node", "least"))
        .toDF("high", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_group_aggregates(edges, "high", "low", {"least": F.min("low")})
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return adjacency.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
