"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellarbook.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; loops and repeated edges are
    allowed. The result has one row ``(node, component)`` per node of an edge
    between two different nodes.

    Each round hangs the larger neighbours of every node, and then the smaller
    ones, on its smallest neighbour. The rounds needed grow with the logarithm
    of the longest path. Minima are combined before the shuffle; the join back
    brings all edges of a node to one task, narrow rows of two numbers. Rounds are
    written to shared storage.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "edges")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (
        edges.join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where("a <> b")
        .unionByName(least.select("a", F.col("least").alias("b")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free sum of hashes: equal for equal sets of edges."""
    hashed = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), hashed).first())
