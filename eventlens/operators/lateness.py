"""Lateness against an event-time watermark replayed over arrival order.

For each row the *high-water mark* is the greatest event time among rows that
arrived strictly earlier; a row is late when its event time is below that mark
minus the allowed delay.  This is a prefix maximum over the whole table in
arrival order, computed without funnelling the table through one task:

1. Cut the arrival axis into ranges of fixed length, a minute for timestamps.
2. Collapse rows to one per distinct arrival instant holding its greatest event
   time.  The map-side partial aggregate folds exact copies and arrival ties, so
   a burst of identical rows costs one row per task.
3. Take each range's maximum and, over that small table (half a million rows a
   year), the maximum of all strictly earlier ranges.
4. Inside each range a running maximum over the strictly earlier instants,
   combined with the earlier ranges' maximum, gives the mark per instant.
5. Join the marks back to the rows on the arrival instant and keep late ones.
   Adaptive execution splits a hot arrival instant on the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Length of an arrival range: a minute in microseconds, or so much in a numeric column's own unit.
RANGE = 60_000_000


def arrival_high_water(df: DataFrame, arrival_col: str, event_col: str, length: int = RANGE) -> DataFrame:
    """One row per distinct ``arrival_col`` value with ``high_event``, the greatest ``event_col`` among
    rows with a strictly smaller arrival value (null if none).  ``length`` only balances the ranges."""
    arrival = F.col(arrival_col)
    key = F.unix_micros(arrival) if dict(df.dtypes)[arrival_col].startswith("timestamp") else arrival
    instants = (df.groupBy(arrival_col).agg(F.max(event_col).alias("_arrival_max"))
                .withColumn("_range", key - F.pmod(key, F.lit(length))))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (instants.groupBy("_range").agg(F.max("_arrival_max").alias("_range_max"))
              .select("_range", F.max("_range_max").over(earlier_ranges).alias("_before")))
    earlier = Window.partitionBy("_range").orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    return instants.join(before, "_range").select(
        arrival_col, F.greatest("_before", F.max("_arrival_max").over(earlier)).alias("high_event"))


def late_rows(df: DataFrame, arrival_col: str, event_col: str, delay: int = 0, length: int = RANGE) -> DataFrame:
    """Rows of ``df`` whose event time is below the high-water mark minus ``delay``,
    with the mark in ``high_event``.  Repeated rows each appear."""
    marks = arrival_high_water(df, arrival_col, event_col, length)
    return df.join(marks, arrival_col).filter(F.col(event_col) < F.col("high_event") - F.lit(delay))
