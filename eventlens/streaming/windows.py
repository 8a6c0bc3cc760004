"""Sliding windows over a stream, worked out when they close.

A running total for each of the size / slide windows that hold a row makes the state many times the input.
Here every micro-batch's rows are kept once, in a folder of their own.  When event time has passed the ends of
windows, the rows in them are read back, so that the batch operators can do the rest.

The watermark is Spark's: the greatest event time of the micro-batches before, less the allowed delay.  The
stream needs an operator with a watermark, so that Spark runs a last micro-batch for what the rows have closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.tables import write_batch


def duration_ms(spark: SparkSession, duration: str) -> int:
    """Milliseconds in a duration such as ``"5 minutes"``."""
    return spark.sql(f"SELECT unix_millis(timestamp_millis(0) + INTERVAL {duration})").first()[0]


def closed_windows(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, size_ms: int, delay_ms: int,
                   newest: str = "time_ms") -> tuple[DataFrame, int, int] | None:
    """Keep a micro-batch and find the windows that close with it: the kept rows that they hold, and the
    ends (epoch ms) after which and up to which windows close now.  None if none does.

    ``batch`` has the BIGINT ``time_ms``, by which rows lie in windows, and its greatest event time in ``newest``.
    What is read depends only on micro-batches up to this one, so a replay gives the same.
    """
    write_batch(batch, f"{folder}/rows", batch_id)
    here = spark.read.schema(batch.schema).parquet(f"{folder}/rows/batch_id={batch_id}").agg(F.max(newest)).first()[0]
    # The greatest time up to each micro-batch whose rows may still be needed
    times = spark.read.parquet(f"{folder}/times/batch_id={batch_id - 1}").collect() if batch_id else []
    times = sorted((r.batch, r.newest_ms) for r in times)
    last, now = ([0, 0] + [t for _, t in times])[-2:]
    needed = [(k, t) for k, t in times if t > now - delay_ms - size_ms] + [(batch_id, max(now, here or 0))]
    known = F.array(*[F.struct(F.lit(k).cast("long").alias("batch"), F.lit(t).cast("long").alias("newest_ms")) for k, t in needed])
    write_batch(spark.range(1).coalesce(1).select(F.inline(known)), f"{folder}/times", batch_id)
    after, until = last - delay_ms, now - delay_ms
    if until <= max(after, 0):
        return None
    paths = [f"{folder}/rows/batch_id={k}" for k in [*(k for k, _ in times), batch_id]]
    rows = spark.read.schema(batch.schema).parquet(*paths)
    return rows.where((F.col("time_ms") >= after - size_ms) & (F.col("time_ms") < until)), max(after, 0), until
