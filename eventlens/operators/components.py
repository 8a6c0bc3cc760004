"""Groups of things that are linked directly or through any chain of others.

Links are redrawn until every member of a group is linked to its smallest one: in turn, each thing hands its
larger and its smaller neighbours over to the smallest it knows ("Connected Components in MapReduce and
Beyond", Kiveris et al., SoCC 2014).  A chain of any length takes about as many rounds as its length has digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import stored


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every value in ``a`` or ``b`` that is linked to a smaller one, the smallest of its group:
    ``member, first``."""
    links = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("member"), F.least(a, b).alias("first")).distinct(), "links")
    before = None
    while before != (now := _print(links)):
        before = now
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
    return links


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour that is ``larger`` than a thing, or else smaller, to the smallest that the thing knows."""
    if larger:
        near = links.unionByName(links.select(F.col("first").alias("member"), F.col("member").alias("first")))
    else:
        near = links
    smallest = near.groupBy("member").agg(F.min("first").alias("_least")).withColumn("_least", F.least("_least", "member"))
    joined = near.join(smallest, "member")
    moved = joined.where("first > member" if larger else "first < member").select(F.col("first").alias("member"), F.col("_least").alias("first"))
    if not larger:
        moved = moved.unionByName(smallest.select("member", F.col("_least").alias("first")))
    return moved.where("member <> first").distinct()


def _print(links: DataFrame) -> tuple:
    """A fingerprint of all links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("member", "first")), F.sum(F.xxhash64("first", "member").cast("decimal(38,0)"))).first())
