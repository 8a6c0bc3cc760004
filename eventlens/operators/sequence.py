"""Adjacent events per key, without sending a hot key's whole history to one task.

Events of a key are ordered by a sort key; we want every pair of neighbours.
A plain ``lag`` over ``partitionBy(key)`` puts all of a key's events in one
task, which breaks when one user holds a third of the log.  Instead:

1. Split each key's timeline into time buckets and take ``lag`` within each
   (key, bucket): a hot key spreads over as many tasks as it has buckets.
2. Per (key, bucket) keep only the first and last event (one aggregate row).
   Over those summaries, ``lag`` of the previous bucket's last event paired with
   this bucket's first event gives the pairs that straddle a bucket boundary.
   The summary has one row per key and bucket, so it is small even for hot keys.

The union of both is exactly the set of adjacent pairs in the full order, as
long as the bucket is non-decreasing in the sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacent_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   payload: Sequence[str] = ()) -> DataFrame:
    """Pairs of consecutive events per key: columns ``keys``, ``prev`` and ``cur``.

    ``prev`` and ``cur`` are structs of ``order`` then ``payload`` fields.  Events
    are ordered by ``order`` ascending with nulls first, which must be a total
    order within a key (de-duplicate first).  ``bucket`` must not decrease along
    that order, e.g. ``floor(ts / 3600)`` when ``order`` starts with ``ts``.
    """
    fields = list(order) + [c for c in payload if c not in order]
    ev = df.select(*keys, bucket.alias("_bucket"), F.struct(*fields).alias("_ev"), *order)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*[F.asc_nulls_first(c) for c in order])
    inner = (ev.select(*keys, F.lag("_ev").over(within).alias("prev"), F.col("_ev").alias("cur"))
               .filter(F.col("prev").isNotNull()))

    ends = ev.groupBy(*keys, "_bucket").agg(F.min("_ev").alias("_first"), F.max("_ev").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = (ends.select(*keys, F.lag("_last").over(across).alias("prev"), F.col("_first").alias("cur"))
                    .filter(F.col("prev").isNotNull()))
    return inner.unionByName(boundary)
