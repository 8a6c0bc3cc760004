"""Consecutive numbers for rows, without sorting them all in one task.

Rows are sorted in ranges; each range is numbered by itself and then moved up by the sizes of the ranges
before it.  Only those sizes, one for each range, are ever added up in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import stored


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with the BIGINT column ``name``: 0, 1, 2, ... in the given order, which should be total."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.withColumn("_part", part).join(F.broadcast(parts), "_part")
            .withColumn(name, within + F.col("_before")).drop("_at", "_part", "_before"))
