"""The click-fraud blacklist maintained on an arriving click log.

A streaming count per (UTC day, user, ad) runs in update mode: every
micro-batch yields the groups whose count changed.  Groups at or over the limit
that no earlier batch listed are appended under the batch id, so each entry is
emitted once, in the batch where its count reaches the limit.  The listed
entries form a small table (only offending groups), read back each batch.

No click is dropped for lateness, so count state is kept for every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import utc_day_from_seconds
from eventlens.sinks.tables import BATCH_COLUMN, read_batches, write_batch
from eventlens.streaming.runner import start_batches

BLACKLIST_SCHEMA = "day date, user_id bigint, ad_id bigint"


def ad_click_blacklist_stream(clicks: DataFrame, output: str, checkpoint: str, limit: int = 100,
                              trigger: dict | None = None) -> StreamingQuery:
    counts = clicks.groupBy(utc_day_from_seconds("ts").alias("day"), "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = (read_batches(spark, output, BLACKLIST_SCHEMA, keep_batch=True)
                  .filter(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN))
        reached = batch.filter(F.col("clicks") >= limit).select("day", "user_id", "ad_id")
        write_batch(reached.join(listed, ["day", "user_id", "ad_id"], "left_anti"), output, batch_id)

    return start_batches(counts, emit, checkpoint, mode="update", trigger=trigger)
