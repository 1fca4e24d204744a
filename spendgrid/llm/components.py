"""Connected components of large graphs by alternating star operations.

Every round links nodes to the smallest neighbour they know of, first among
larger nodes, then among smaller ones, until each component is a star around
its smallest node.  All steps are joins and aggregates over the edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.staging import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smallest.select("a", F.col("root").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link to another: columns ``node`` and ``component``.

    ``edges`` has two columns of one type, in either direction; loops and edges with a null are ignored.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stage(_small_star(_large_star(edges)), "edges")
