"""Connected components of a link table, by repeated star contraction.

Links stay distributed: every round is two grouped minima and two joins, and is written once to
shared storage.  Each node ends up linked straight to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossweave.sources.sinks import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a`` and ``b``).

    ``component`` is the smallest node that links reach.  Repeated links and links of a node to
    itself change nothing; a node whose only link is to itself is left out.
    """
    edges = write_once(_downward(links.select("a", "b")), "links")
    seen = _fingerprint(edges)
    while True:
        edges = write_once(_small_star(_large_star(edges)), "links")
        now = _fingerprint(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written first: then the join can spread a node with very many neighbours.
    least = write_once(both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")), "least_neighbours")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                       F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"),
                                                          F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
