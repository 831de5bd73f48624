"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import checkpointed, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum node in its component.

    Roots themselves are omitted. Each iteration roughly halves the longest path. Neighbours are only
    aggregated or joined, so a high-degree node cannot overload a task.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with scratch_space(edges.sparkSession) as materialize:
        current_edges = materialize(oriented_edges.filter("node != root").distinct())
        while not _is_forest_of_stars(current_edges):
            current_edges = materialize(_small_star(_large_star(current_edges)))
        return checkpointed(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, "node", "left")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, follows)")
    degrees = endpoints.groupBy("node").agg(
        F.count_if("follows").alias("roots"), F.count("*").alias("neighbours")
    )
    return degrees.filter("roots > 0 AND neighbours > 1").isEmpty()
