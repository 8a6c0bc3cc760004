"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``links`` (columns ``a``, ``b``).

    A component's id is its smallest vertex.  Each round points vertices at ever smaller ones they
    are connected with, first from the larger neighbours' side, then from the smaller, until every
    vertex points at its component.  The number of rounds grows with the logarithm of the size.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                    .distinct(), "links")
    before = _state(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "stars")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("u").alias("vertex"), F.col("u").alias("component"))
    return edges.select(F.col("v").alias("vertex"), F.col("u").alias("component")).union(roots.distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("v", "u").union(edges.select("u", "v")).toDF("v", "u")
    # as a table, so that a vertex with very many neighbours can be split between tasks
    least = written(both.groupBy("v").agg(F.least("v", F.min("u")).alias("m")), "least-neighbours")
    return both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    moved = edges.join(least, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.union(least).distinct()
