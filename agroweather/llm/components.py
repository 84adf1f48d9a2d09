"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``node, component`` for the nodes that ``links`` names; links with a
    null end and links of a node to itself are ignored, so a node that only has
    those is absent. An empty table gives an empty result.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step is
    an aggregation and a join, the number of links never grows, and the rounds grow
    with the logarithm of the graph's size. Links are written between rounds, so no
    round depends on the executors of an earlier one.
    """
    ends = (F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    known = written(links.where(F.col(a) != F.col(b)).select(*ends).distinct(), "component-links")
    before = None
    while True:
        state = known.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_003),
                          F.sum(F.xxhash64("to", "node") % 1_000_033)).first()
        if state == before or not state[0]:
            roots = known.select(F.col("to").alias("node"), "to").distinct()
            return known.union(roots).select("node", F.col("to").alias("component"))
        before = state
        known = written(_to_smallest(_larger_to_smallest(known)), "component-links")


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Point each neighbour above a node at the smallest neighbour of that node."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point each node, and its neighbours below it, at the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("low"))
    below = links.join(least, "node").where("to > low").select(
        F.col("to").alias("node"), F.col("low").alias("to"))
    return below.union(least).distinct()
