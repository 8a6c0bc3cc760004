"""Starting and driving streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Trigger used when none is given: process what is available, then stop.
CATCH_UP = {"availableNow": True}


def _apply_trigger(writer, trigger: dict | None):
    t = trigger or CATCH_UP
    return writer.trigger(**t)


def start_to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
                   trigger: dict | None = None, fmt: str = "parquet",
                   partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Stream into a file table with Spark's exactly-once file sink."""
    writer = (stream.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _apply_trigger(writer, trigger).start(path)


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch with its id to ``handle`` (which must be idempotent per id)."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    return _apply_trigger(writer, trigger).start()


def wait(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Block until a catch-up query has finished (or ``timeout_s`` passed); re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators discarded as too late, over its recent progress
    reports; a monitor for how much late data a stream leaves out."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for p in query.recentProgress for op in p.get("stateOperators", []))
