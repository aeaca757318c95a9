"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and loops
    don't matter, and rows with a null are ignored. Returns ``node`` and
    ``component_id``, one row per node that has a link to another node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    passes grows with the logarithm of the longest chain. A hub's neighbours
    meet only in a minimum (combined before the shuffle) and in a join that
    adaptive execution can split. Joins are merged: stored links are packed so
    well that Spark would take a large table for one small enough to broadcast.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    before = None
    while True:
        state = _fingerprint(edges)
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())
        before = state
        edges = materialize(_to_smallest(_larger_to_smallest(edges)), "links")


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least.hint("merge"), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
