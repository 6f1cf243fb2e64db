"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; ``edges`` holds both directions as (a, b)."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct(F.col("a"), F.col("b")),
                                         F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Returns (node, root) with one row per linked node that isn't a root itself.
    Rounds alternate two kinds of re-linking: every node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows. The edges turn into stars whose
    centres are the roots, in a number of rounds that grows with the logarithm of the
    graph; no group of nodes is gathered in one place. Each round ends in a stored table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    last = None
    while True:
        both = _both_ways(edges)
        far = (both.where("b > a").join(_smallest(both), "a")
               .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        near = _smallest(far)
        low = far.join(near, "a").select("b", "low").where("b <> low").select(F.col("b").alias("a"),
                                                                             F.col("low").alias("b"))
        edges = stored(low.union(near.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
