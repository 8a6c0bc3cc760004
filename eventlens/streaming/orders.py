"""Order-topic streams: the top-spenders leaderboard and the keyed latest-order table.

Top spenders.  Orders are typed as they arrive; invalid messages go to a
quarantine stream.  Event time is the order's timestamp with 5 s of allowed
disorder.  Copies of a message are dropped by de-duplication state the watermark
expires.  Orders are kept while a 600 s window sliding by 20 s that holds them is
open; when windows close, ``foreachBatch`` ranks their users, and writes the ranks
to the output table and, if a store is given, publishes them as hash entries.

Latest order per user.  Each micro-batch adds one row per user: the latest of
its new orders and their number.  Reading the table takes the latest and the sum
over all batches, so the result doesn't depend on the order in which messages
arrive or how they are cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import event_time_from_millis
from eventlens.plans.orders import leaderboard_entries, top_spenders
from eventlens.sinks.keyvalue import write_hash_entries
from eventlens.sinks.tables import read_batches, write_batch
from eventlens.sources.orders import (MESSAGE_KEY, ORDER_COLUMNS, ORDER_TOPIC, REJECT_COLUMNS,
                                      classify_order_messages, valid_orders)
from eventlens.streaming.runner import start_batches
from eventlens.streaming.windows import closed_windows, duration_ms

RANKED_SCHEMA = ("window_end_ms bigint, user_id bigint, total_price double, item_id bigint, city string, "
                 "first_ts_ms bigint, rnk bigint")
LATEST_LOG_SCHEMA = ("user_id bigint, latest struct<ts_ms: bigint, msg_partition: int, msg_offset: bigint, "
                     "item_id: bigint, city: string, price: double>, order_count bigint")


def classified_order_stream(messages: DataFrame) -> DataFrame:
    """Typed order messages; also rejects times that event-time windows can't hold."""
    orders = classify_order_messages(messages.filter(F.col("topic") == ORDER_TOPIC))
    too_far = F.col("reason").isNull() & event_time_from_millis("ts_ms").isNull()
    return orders.withColumn("reason", F.when(too_far, "time_out_of_range").otherwise(F.col("reason")))


def order_rejects_stream(messages: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Quarantine of invalid order messages, each written once (read them with ``read_batches``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), output, batch_id)

    return start_batches(classified_order_stream(messages.dropDuplicates(MESSAGE_KEY)), handle, checkpoint, trigger=trigger)


def timely_orders(messages: DataFrame, delay: str = "5 seconds", by_arrival: bool = False) -> DataFrame:
    """Valid orders that arrive at most ``delay`` behind the newest one, each message once, with ``time_ms``.

    Time is the order's own timestamp, or with ``by_arrival`` the time the message reached the topic (``msg_time``).
    """
    # De-duplication drops times equal to the watermark, which are still on time.  Event times are whole
    # milliseconds: taken half a millisecond early, they stay above it.
    time = F.date_trunc("millisecond", "msg_time") if by_arrival else event_time_from_millis("ts_ms")
    spread = messages.repartition("msg_partition", "msg_offset")  # parsing costs more than moving; files may be few
    return (valid_orders(classified_order_stream(spread))
            .withColumn("event_time", time - F.expr("INTERVAL '0.0005' SECOND"))
            .withWatermark("event_time", delay)
            .dropDuplicates(["msg_partition", "msg_offset", "event_time"])
            .select(*ORDER_COLUMNS, (F.unix_millis("msg_time") if by_arrival else F.col("ts_ms")).alias("time_ms")))


def top_spenders_stream(messages: DataFrame, output: str, checkpoint: str, n: int = 10,
                        size: str = "600 seconds", slide: str = "20 seconds", delay: str = "5 seconds",
                        store: Callable[[], object] | None = None, ttl_s: int | None = None,
                        by_arrival: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Each window's top ``n`` spenders, ranked once when the window closes.  The orders of open windows are
    kept under ``checkpoint``."""
    spark = messages.sparkSession
    size_ms, delay_ms = duration_ms(spark, size), duration_ms(spark, delay)

    def rank(batch: DataFrame, batch_id: int) -> None:
        closed = closed_windows(spark, batch, batch_id, f"{checkpoint.rstrip('/')}/windows", size_ms, delay_ms)
        if closed is None:
            return
        orders, after, until = closed
        ranked = (top_spenders(orders, n, size, slide, by_arrival=by_arrival)
                  .where((F.col("window_end_ms") > after) & (F.col("window_end_ms") <= until)).persist())
        write_batch(ranked, output, batch_id)
        if store is not None:
            write_hash_entries(leaderboard_entries(ranked), store, ttl_s=ttl_s)
        ranked.unpersist()

    return start_batches(timely_orders(messages, delay, by_arrival), rank, checkpoint,
                         trigger=trigger or {"processingTime": "60 seconds"})


def latest_order_per_user_stream(messages: DataFrame, output: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving orders into the per-user latest-order table (see ``read_latest_orders``)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        orders = batch.filter(F.col("reason").isNull())
        latest = F.max(F.struct("ts_ms", "msg_partition", "msg_offset", "item_id", "city", "price"))
        write_batch(orders.groupBy("user_id").agg(latest.alias("latest"), F.count("*").alias("order_count")),
                    output, batch_id)

    orders = messages.filter(F.col("topic") == ORDER_TOPIC).dropDuplicates(MESSAGE_KEY)
    return start_batches(classify_order_messages(orders), merge, checkpoint, trigger=trigger)


def read_latest_orders(spark: SparkSession, output: str) -> DataFrame:
    """Each user's latest order and number of orders over all batches so far."""
    return (read_batches(spark, output, LATEST_LOG_SCHEMA).groupBy("user_id")
            .agg(F.max("latest").alias("l"), F.sum("order_count").alias("order_count"))
            .select("user_id", "l.item_id", "l.city", "l.price", "l.ts_ms", "order_count"))


def start_top_spenders(messages: DataFrame, output: str, rejects_output: str, checkpoint_root: str,
                       store: Callable[[], object] | None = None, ttl_s: int | None = None,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """The full live leaderboard: invalid messages to ``rejects_output`` and each closed
    window's top 10 to ``output`` (and the store), each query with its own checkpoint
    under ``checkpoint_root``.  Defaults to a 60 s trigger, so progress is committed every minute."""
    t = trigger or {"processingTime": "60 seconds"}
    root = checkpoint_root.rstrip("/")
    return [order_rejects_stream(messages, rejects_output, f"{root}/rejects", trigger=t),
            top_spenders_stream(messages, output, f"{root}/leaderboard", store=store, ttl_s=ttl_s, trigger=t)]
