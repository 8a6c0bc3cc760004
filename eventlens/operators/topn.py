"""Per-group top-N ranking.

Batch ranking is ``row_number`` over a window partitioned by the group and
filtered to ``rnk <= n``.  Spark plans this as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so each task ships at most N rows
per group: a group with millions of candidates never lands whole in one task.
Ties are broken by explicit key columns so ranks are repeatable run to run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered 1..k in ``rank_col``.

    ``order_cols`` must make the order total (end with a unique key) for ranks to
    be repeatable.  ``rank_col`` is BIGINT.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
              .filter(F.col(rank_col) <= n))
