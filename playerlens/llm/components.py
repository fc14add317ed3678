"""Connected components of graphs and roots of trees, given as tables of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``edges`` (a, b).

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each hangs a node's
    neighbours on its smallest neighbour. The edges never grow in number, and a
    few rounds turn every component into a star around its smallest node."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "edges")


def tree_roots(parents: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has a parent (node, parent).

    Each node has one parent and no node is its own ancestor. Every round
    doubles the distance that nodes look up, and nodes that have found their
    root take no further part, so a long chain costs rounds for itself alone."""
    waiting, found = stored(parents.select("node", "parent"), "parents"), None
    while not waiting.isEmpty():
        known = waiting if found is None else waiting.unionByName(found)
        above = known.select(F.col("node").alias("parent"), F.col("parent").alias("further"))
        looked = stored(waiting.join(above, "parent", "left").select("node", "parent", "further"), "looked")
        arrived = looked.where("further IS NULL").select("node", "parent")
        found = arrived if found is None else found.unionByName(arrived)
        waiting = looked.where("further IS NOT NULL").select("node", F.col("further").alias("parent"))
    found = waiting if found is None else found
    return found.select("node", F.col("parent").alias("root"))
