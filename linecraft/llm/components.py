"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; every link points to a smaller node."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node that has a link.

    Alternates between two steps that pull nodes towards the smallest one around them,
    until every component is a star; the number of rounds grows with the logarithm of
    the longest chain.  A node with very many links costs one row per link, never a
    list of them.  Each round is checkpointed, so a lost executor does not repeat the earlier ones.
    Links with a null end and links from a node to itself are ignored.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = ends.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component")).distinct()
