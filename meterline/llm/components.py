"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move every node's edges to its smallest neighbour. With ``larger_only``
    only neighbours above the node move; otherwise only those below it."""
    if larger_only:
        around = _both_ways(edges)
        low = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = around.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low = around.groupBy("u").agg(F.min("v").alias("m"))
        moved = (around.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))))
    return moved.where("u <> v").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` holds one row per undirected link between two integer nodes.
    Returns (node, component) for each node that has a link to another; nodes
    without one are their own component and are not listed. Edges are moved
    towards their smallest neighbour until every component is a star, which
    takes a number of passes that grows with the logarithm of its size; a node
    with very many links is split by the joins, never gathered.
    """
    edges = stored(links.select(F.col(left).alias("u"), F.col(right).alias("v"))
                   .where("u <> v").distinct(), "components")
    seen = None
    while True:
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
