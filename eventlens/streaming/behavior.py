"""Hot items, hourly page views and hourly unique visitors on an arriving behaviour log.

The watermark is the greatest event time seen so far (from any row) minus an
allowed delay, zero by default.  Filtering views out *before* the watermark
would let only views advance it, so non-view rows stay in the stream with a
null key: they move the watermark but count towards nothing, costing one extra
state row per window.  A window is emitted once, when the watermark passes its
end (append mode); a view arriving after that is dropped, one arriving while its
window is still open counts.

The distinct count per window runs in ``foreachBatch`` on the windows that just
closed: all keys of a window close in the same micro-batch.  Hot items, whose
windows overlap, are counted from panes when their windows close.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import event_time_from_seconds, millis_from_seconds, window_end_ms
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_counts
from eventlens.plans.behavior import hot_items_report
from eventlens.sinks.tables import write_batch, write_text
from eventlens.streaming.runner import start_batches, start_to_files
from eventlens.streaming.windows import closed_windows, duration_ms

HOT_ITEMS_SCHEMA = "window_end_ms bigint, item_id bigint, view_count bigint, rnk bigint"
PAGE_VIEWS_SCHEMA = "window_end_ms bigint, pv_count bigint"
UNIQUE_VISITORS_SCHEMA = "window_end_ms bigint, uv bigint"


def _with_watermark(behaviors: DataFrame, delay: str) -> DataFrame:
    return (behaviors.withColumn("event_time", event_time_from_seconds("ts"))
            .withWatermark("event_time", delay))


def view_counts(behaviors: DataFrame, key: str, size: str, slide: str | None = None,
                delay: str = "0 seconds") -> DataFrame:
    """Streaming views per (window, ``key``); rows of other behaviours form a null key."""
    events = _with_watermark(behaviors, delay)
    view_key = F.when(F.col("behavior") == "pv", F.col(key))
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (events.select("event_time", view_key.alias(key)).groupBy(w.alias("window"), key)
            .agg(F.count(key).alias("view_count")))


def hot_items_stream(behaviors: DataFrame, output: str, checkpoint: str, n: int = 5,
                     size: str = "1 hour", slide: str = "5 minutes", delay: str = "0 seconds",
                     report_output: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Each window's top ``n`` items, ranked once when the window closes, appended to ``output``.

    Views are counted per item and pane, a stretch of time that no window's border cuts; the panes are kept
    under ``checkpoint``.  With ``report_output``, each closed window's printable report block is also
    written there as text, one folder per micro-batch.
    """
    spark = behaviors.sparkSession
    size_ms, delay_ms = duration_ms(spark, size), duration_ms(spark, delay)
    pane_ms = math.gcd(size_ms, duration_ms(spark, slide))
    events = _with_watermark(behaviors, delay).where("event_time is not null").select(
        "event_time", millis_from_seconds("ts").alias("ms"), F.when(F.col("behavior") == "pv", F.col("item_id")).alias("item_id"))
    # These few rows count towards nothing, but while they wait, Spark moves the watermark on and runs a last micro-batch.
    clock = events.groupBy(F.window("event_time", slide)).agg(F.max("ms")).select(
        F.lit(None).cast("bigint").alias("ms"), F.lit(None).cast("bigint").alias("item_id"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        panes = (batch.where("ms is not null").groupBy((F.col("ms") - F.pmod("ms", F.lit(pane_ms))).alias("time_ms"), "item_id")
                 .agg(F.count("item_id").alias("view_count"), F.max("ms").alias("newest_ms")))
        closed = closed_windows(spark, panes, batch_id, f"{checkpoint.rstrip('/')}/windows", size_ms, delay_ms, "newest_ms")
        if closed is None:
            return
        rows, after, until = closed
        counts = sliding_counts(rows.where("item_id is not null"), "time_ms", ["item_id"], size, slide, "view_count", "view_count")
        counts = counts.where((F.col("window_end_ms") > after) & (F.col("window_end_ms") <= until))
        ranked = (top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("item_id")], n)
                  .select("window_end_ms", "item_id", "view_count", "rnk").persist())
        write_batch(ranked, output, batch_id)
        if report_output:
            write_text(hot_items_report(ranked), "report", f"{report_output.rstrip('/')}/batch_id={batch_id}",
                       order_by=["window_end_ms"])
        ranked.unpersist()

    return start_batches(events.select("ms", "item_id").unionByName(clock), rank, checkpoint, trigger=trigger)


def page_views_stream(behaviors: DataFrame, output: str, checkpoint: str, size: str = "1 hour",
                      delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Views per tumbling window, each window appended once when it closes."""
    events = _with_watermark(behaviors, delay)
    counts = (events.groupBy(F.window("event_time", size).alias("window"))
              .agg(F.count_if(F.col("behavior") == "pv").alias("pv_count"))
              .filter(F.col("pv_count") > 0)
              .select(window_end_ms("window").alias("window_end_ms"), "pv_count"))
    return start_to_files(counts, output, checkpoint, trigger=trigger)


def unique_visitors_stream(behaviors: DataFrame, output: str, checkpoint: str, size: str = "1 hour",
                           delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Distinct viewers per tumbling window, each window appended once when it closes.

    State holds one row per (window, viewer) while the window is open; the count
    per window is taken on the closed windows' rows in ``foreachBatch``.
    """
    pairs = view_counts(behaviors, "user_id", size, None, delay)

    def count(batch: DataFrame, batch_id: int) -> None:
        per_window = (batch.filter(F.col("user_id").isNotNull())
                      .groupBy(window_end_ms("window").alias("window_end_ms"))
                      .agg(F.count(F.lit(1)).alias("uv")))
        write_batch(per_window, output, batch_id)

    return start_batches(pairs, count, checkpoint, trigger=trigger)
