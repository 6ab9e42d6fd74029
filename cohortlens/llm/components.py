"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``links`` has two columns of one orderable type; direction, repeats, loops
    and rows with a null do not matter.  Returns ``node``, ``component``.

    Each round points all neighbours of a node at the smallest of them, first
    for the larger neighbours, then for the smaller ones.  That keeps the
    links connected and ends, after a number of rounds that grows with the
    logarithm of the longest path, in stars around the smallest nodes.  The
    minimum is taken by a partial aggregation, so one node may hold any share
    of the links.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                   "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and checksum; equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
