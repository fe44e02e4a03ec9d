"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from gemtally.functions.columns import record
from gemtally.operators.joins import lookup_join
from gemtally.storage import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with its ``component``, identified by one member's id.

    ``edges`` has the bigint columns ``a`` and ``b``. Each iteration contracts every node into the minimum-hash
    node in its neighbourhood, until no edges remain. This shrinks the graph by a constant factor per iteration,
    regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        edges, leader_mappings = workspace.store(_deduplicate_edges(edges)), []
        while not leader_mappings or not edges.isEmpty():
            leaders, contracted_edges = (
                workspace.store(_elect_leaders(edges, seed=len(leader_mappings))),
                edges,
            )
            for endpoint in ("a", "b"):
                contracted_edges = lookup_join(
                    contracted_edges,
                    leaders.toDF(endpoint, f"new_{endpoint}"),
                    [endpoint],
                )
            edges = workspace.replace(
                edges,
                _deduplicate_edges(
                    contracted_edges.select("new_a", "new_b").toDF("a", "b")
                ),
            )
            leader_mappings.append(leaders)

        labels = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            labelled_nodes = lookup_join(
                leaders, labels.toDF("leader", "component"), ["leader"]
            )
            labels = workspace.replace(
                labels,
                labelled_nodes.select(
                    "node", coalesce("component", "leader").alias("leader")
                ),
            )
        return materialize(labels.toDF("node", "component"), "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return canonical_edges.toDF("a", "b").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = (
        record(node=col(node_col), leader=col(leader_col))
        for node_col in "ab"
        for leader_col in "ab"
    )
    min_hash_leader = F.min(struct(xxhash64(lit(seed), "leader"), "leader"))["leader"]
    return (
        edges.select(inline(array(*candidates)))
        .groupBy("node")
        .agg(min_hash_leader.alias("leader"))
    )
