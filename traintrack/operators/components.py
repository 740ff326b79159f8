"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; component is the least node reachable.

    Each round first ties every larger neighbour of a node to the node's least
    neighbour, then every smaller one. Paths shorten by a constant factor a
    round, so a chain of n nodes needs about log n rounds. The edges are final
    once a round leaves their count and hash unchanged. A node with very many
    edges is combined map-side for its minimum; the join that follows is one
    that adaptive execution can split. Rounds are cut off with ``checkpoint``.
    Edges with a null end, loops and repeated edges are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(a.alias("node"), b.alias("component")).union(
                links.select(b, b).distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        larger = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(b.alias("a"), "least"))).alias("link")
        )
        links = (
            smaller.select(F.col("link.a").alias("a"), F.col("link.least").alias("b")).filter(a != b).distinct().checkpoint()
        )
