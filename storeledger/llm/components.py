"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import written


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest among them and itself.

    ``both_ways``: only larger neighbours move, else smaller ones and the node.
    The smallest is found by aggregation and joined back, so a node with very
    many neighbours is split like any skewed join key.
    """
    if both_ways:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b); a component's name is its smallest id.

    Edges move towards the smallest node of their surroundings, in turns for
    larger and smaller neighbours, until every node hangs on its component's
    smallest.  The turns grow with the logarithm of a component's length.
    """
    state = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = written(_towards_smallest(_towards_smallest(edges, True), False), "edges")
        now = edges.agg(state.alias("state")).first()["state"]
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
