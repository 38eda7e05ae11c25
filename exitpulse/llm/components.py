"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated at
    will. Returns ``node`` and ``component`` for every node with a link to
    another one. Each round hangs a node's neighbours below the smallest of
    them; the number of rounds grows with the logarithm of the longest path.
    """
    def contract(edges: DataFrame, larger_only: bool) -> DataFrame:
        """Link the neighbours of each node (``larger_only``: those above it; else the ones below) to its smallest."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        met = both.join(low, "a")
        hung = met.filter("b > a" if larger_only else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger_only:
            hung = hung.unionByName(low.select("a", F.col("low").alias("b")))
        return hung.filter("a != b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Edges lead from the larger to the smaller node.
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before, now = None, mark(edges)
    while now != before:
        edges = staged(contract(contract(edges, True), False))
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
