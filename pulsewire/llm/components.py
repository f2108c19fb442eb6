"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every neighbour of a node, and the node itself, on the smallest of them."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    near = links.join(smallest, "u")
    return near.select(F.col("v").alias("u"), F.col("low").alias("v")).union(smallest.select("u", F.col("low").alias("v"))).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node reachable, for every node of a link (``u``, ``v``).

    Links are rewired in turn from larger and from smaller neighbours towards the smallest
    node until only stars remain; the number of turns grows with the logarithm of the longest
    path.  Nodes stay in tables throughout, and a node's links are never gathered in one row.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        edges = _to_smallest(large).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
        before = state
