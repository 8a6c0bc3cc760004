"""Exact order statistics of a column of any size.

An approximate sketch says about where the wanted ranks are.  The rows on either side of these places are only
counted, and the few between them are put in order.  Equal values are one row by then, so a value that half of all
rows have costs no more than another.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How much of all rows is put in order on each side of a wanted rank.
MARGIN = 0.0005


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int], margin: float = MARGIN) -> list:
    """The values of ``column`` at ``ranks`` (1 is the smallest) in ascending order; it must not hold nulls."""
    total = df.count()
    if not ranks or not total:
        return []
    around = [min(1.0, max(0.0, rank / total + side)) for rank in ranks for side in (-margin, margin)]
    cuts = sorted(set(df.agg(F.percentile_approx(column, around, 10_000)).first()[0]))
    values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    above = F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("value")))
    placed = values.withColumn("range", above)
    counts = dict(placed.groupBy("range").agg(F.sum("n")).collect())
    ends = list(accumulate(counts.get(k, 0) for k in range(len(cuts) + 1)))
    wanted = {bisect_left(ends, rank) for rank in ranks}
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    before = F.element_at(F.lit([0, *ends]), F.col("range") + 1)
    last = placed.where(F.col("range").isin(*wanted)).withColumn("last", upto + before)
    first = F.col("last") - F.col("n")
    hit = F.exists(F.lit(list(ranks)), lambda rank: (rank > first) & (rank <= F.col("last")))
    found = sorted((r["last"], r["value"]) for r in last.where(hit).select("last", "value").collect())
    return [found[bisect_left(found, (rank,))][1] for rank in ranks]
