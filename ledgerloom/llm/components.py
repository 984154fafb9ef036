"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node of the links (``a``, ``b``).

    Each round points the larger neighbours of a node, then the smaller ones, at the
    smallest neighbour, until nothing moves: about as many rounds as the
    logarithm of the longest path.  Each round's links are checkpointed.
    Links of a node to itself are ignored.
    """
    smallest = lambda edges: edges.groupBy("a").agg(F.min("b").alias("low"))
    links = links.select("a", "b").where("a <> b")
    before = None
    while True:
        # Large star: every larger neighbour of a node is linked to the smallest around it.
        edges = _both_ways(links)
        large = (edges.join(smallest(edges), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        # Small star: a node and its smaller neighbours are linked to the smallest of them.
        low = smallest(large)
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        links = small.checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
