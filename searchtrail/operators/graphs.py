"""Iterative graph algorithms implemented with joins and aggregations.

A node's neighbours are never collected into a single task: a high-degree node's incoming edges are
aggregated map-side, and adaptive query execution splits the skewed join on its outgoing edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.operators.joins import join_aggregate
from searchtrail.workspace import materialize, snapshot

STEPS_PER_CHECKPOINT = 5


def propagate(edges: DataFrame, node_values: DataFrame, num_steps: int) -> DataFrame:
    """Iteratively replace each node's value with the weighted sum over its incoming edges.

    Args:
        edges: Columns `source`, `target` and `weight`.
        node_values: Columns `node` and `value`. A node missing here or in the result has value 0.
        num_steps: The number of iterations. Those between two checkpoints reuse one edge shuffle.
    """
    edges = materialize(edges)
    for step in range(1, num_steps + 1):
        node_values = (
            join_aggregate(
                edges, node_values.withColumnRenamed("node", "source"), ["source"]
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            node_values = materialize(node_values)
    return node_values


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component; roots have no row.

    `edges` has two columns and is undirected. This is the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which converges in a logarithmic
    number of iterations even on a long chain.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(oriented_edges.distinct())
    while not _is_star_forest(links):
        links = snapshot(
            _link_smaller_neighbours(materialize(_link_larger_neighbours(links)))
        )
    return links


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _link_larger_neighbours(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its smallest neighbour (the large-star step)."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("node", "root")
    joined = join_aggregate(links, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _link_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (the small-star step)."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(links, _smallest_neighbours(links), ["node"])
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a root has degree 1."""
    nodes = links.select(F.posexplode(F.array("root", "node")).alias("has_root", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).isEmpty()
