"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import staged


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """``node``, ``other`` and the lowest node among ``node`` and its neighbours."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return edges.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``node`` and ``other``).

    Returns ``node`` and ``root``, the lowest node of its component. Larger
    neighbours and then smaller ones are linked to the lowest node near them,
    until every component is a star; that takes few rounds even for long
    chains. Each round works on distinct edges, and a node with very many
    neighbours is reduced to its minimum before rows are joined.
    """
    edges = edges.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                F.least("node", "other").alias("other")).distinct()
    edges, before = staged(edges, "graph"), None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == before:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select("other", "other").distinct())
        before = seen
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _lowest_neighbour(both).where("other > node").select(
            F.col("other").alias("node"), F.col("lowest").alias("other")).where("node <> other").distinct()
        small = _lowest_neighbour(large)
        edges = staged(small.select("node", F.col("lowest").alias("other")).union(
            small.select("other", "lowest")).where("node <> other").distinct(), "graph")
