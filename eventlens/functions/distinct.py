"""Estimates of distinct counts with a bounded amount of memory per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A sketch of 2**14 registers: a standard error under 1 %, and exact counts for small groups.
SKETCH_BITS = 14


def distinct_estimate(c: Column | str) -> Column:
    """The estimated number of distinct values of ``c`` in a group, as a DOUBLE."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).cast("double")
