"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototags.llm.shared import durable


def _to_smallest(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node among it and its neighbours."""
    both = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    if smaller:
        linked = linked.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    else:
        linked = linked.where("b > a").select("b", "least")
    return linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b``; a component's name is its smallest node.

    Alternating large-star and small-star steps: each step only replaces links, so a hub never has to
    gather its neighbours, and the number of rounds grows with the logarithm of a component's length.
    Loops and repeated edges are harmless; nodes without edges don't appear.
    """
    edges = durable(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = durable(_to_smallest(_to_smallest(edges, smaller=False), smaller=True))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
