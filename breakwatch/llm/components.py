"""Connected components of a link table, entirely inside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links(a, b)`` joins to another; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    links never grows and long chains halve, so the number of passes follows
    the logarithm of the longest chain.  Each pass is cut off with a checkpoint
    in the cluster's shared folder.  Repeated links are allowed; self-links add
    nothing, so a node with no other link is absent.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hand_over(both, F.col("v") > F.col("u"))
        edges = _hand_over(edges, F.lit(True), keep_own=True).checkpoint()
        after = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return edges.union(edges.select("v", "v")).distinct().toDF("node", "component")
        before = after


def _hand_over(edges: DataFrame, moved, keep_own: bool = False) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = edges.join(smallest, "u").where(moved).select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_own:
        out = out.union(smallest.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()
