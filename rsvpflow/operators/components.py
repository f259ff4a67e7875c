"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of the node and its neighbours.

    The large star moves the neighbours that are greater than the node, the small
    star the others and the node itself. The least neighbour is a plain minimum,
    so a node with very many links is reduced before the shuffle.
    """
    least = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = neighbours.where("b > a" if larger else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node that has a link.

    Alternates large and small stars until the links no longer change. The number
    of rounds grows with the logarithm of the number of nodes, on long chains as
    well. Links to a node itself or to null are ignored.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "components")
    state = None
    while True:
        large = _star(_both_ways(links), larger=True)
        links = materialize(_star(large, larger=False), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
