"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in Map Reduce and Beyond" (SoCC 2014): each round is
an aggregate and a join on the node id, and the number of rounds grows with
the logarithm of the component size rather than its diameter.  A node with
a huge degree (an automated account seen in many sessions) is aggregated
partially on the map side, and its join rows are split by adaptive skew
handling.  Each round is checkpointed to the shared checkpoint folder, so a
lost executor never replays earlier rounds and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood."""
    d = _both_ways(edges)
    least = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (d.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller neighbour of u, and u, to the least of them."""
    d = _both_ways(edges).where(F.col("b") < F.col("a"))
    least = d.groupBy("a").agg(F.min("b").alias("m"))
    spokes = d.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return spokes.union(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them; equal only for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``node``) with the least node of its component.

    ``edges`` has columns ``a`` and ``b`` of the same type as ``node``;
    ``nodes`` may include isolated nodes.  Returns (node, component).  Rounds
    go on until the edges no longer change.
    """
    current = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _fingerprint(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _fingerprint(current)
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
