"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never grows. Each step's minima are materialized before the join, which lets
adaptive query execution split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from airlens.cluster.scratch import Scratch, materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrise_edges(edges)
    minima = adjacency.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("root")
    )
    larger = adjacency.filter("neighbour > node").join(
        scratch.materialize(minima), "node"
    )
    return scratch.materialize(larger.selectExpr("neighbour AS node", "root"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return scratch.materialize(
        edges.join(scratch.materialize(minima), "node")
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()


def component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to ``root``, its component's smallest node. Roots have no row."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.materialize(
            links.select(*endpoints).filter("node != root").distinct()
        )
        while not _is_star_forest(edges):
            edges = _small_star(_large_star(edges, scratch), scratch)
        return materialize(edges)
