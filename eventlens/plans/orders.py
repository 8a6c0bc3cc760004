"""Jobs over the message topic dump (``topic_messages``): order ingest and quarantine,
spend leaderboards, revenue rollups, message de-duplication and topic replays.

Orders are the valid messages of topic ``orders`` (see ``eventlens.sources.orders``);
copies of a dump row count once, while the same order re-sent at a new offset
counts again.  Event time is the order's ``timeStamp`` in epoch milliseconds;
arrival time is the broker's ``msg_time``.  The *first* order of a group is the
one with the smallest (time, msg_partition, msg_offset), a total order, so the
result does not depend on how rows were partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.json import order_json
from eventlens.functions.time import utc_day_from_millis
from eventlens.operators.lateness import late_rows
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_agg, windowed_agg
from eventlens.sinks.topics import write_topic
from eventlens.sources.orders import (MESSAGE_KEY, classify_orders, distinct_messages,
                                      rejected_orders, valid_orders)
from eventlens.sources.tables import read_table

SPEND_WINDOW = "600 seconds"
SPEND_SLIDE = "20 seconds"
RANKED_COLUMNS = ["window_end_ms", "user_id", "total_price", "item_id", "city", "first_ts_ms", "rnk"]


def _window_totals(orders: DataFrame, size: str, slide: str, by_arrival: bool) -> DataFrame:
    """Per sliding window and user: total_price, order_count and ``_first_at``, the
    earliest order time (event time, or arrival time when ``by_arrival``).

    Only fixed-width values are aggregated, so this runs as a hash aggregate.
    """
    time_col = F.col("msg_time") if by_arrival else F.col("ts_ms")
    first_key = "msg_time" if by_arrival else "ts_ms"
    return sliding_agg(orders, time_col, ["user_id"],
                       {"total_price": (F.sum, "price"), "order_count": (F.sum, F.lit(1).cast("bigint")),
                        "_first_at": (F.min, first_key)}, size, slide)


def _first_orders(orders: DataFrame, by_arrival: bool) -> DataFrame:
    """One row per (user, order time): the order there with the smallest (partition, offset).

    A window's first order of a user always sits at that user's earliest time in
    the window, so joining window totals to this table on (user, ``_first_at``)
    yields the first order's details.
    """
    first_key = "msg_time" if by_arrival else "ts_ms"
    return orders.groupBy("user_id", F.col(first_key).alias("_first_at")).agg(
        F.min(F.struct("msg_partition", "msg_offset", "item_id", "city", "ts_ms")).alias("_first"))


def _with_first_order(totals: DataFrame, orders: DataFrame, by_arrival: bool) -> DataFrame:
    return (totals.join(_first_orders(orders, by_arrival), ["user_id", "_first_at"])
            .withColumn("item_id", F.col("_first.item_id")).withColumn("city", F.col("_first.city"))
            .withColumn("first_ts_ms", F.col("_first.ts_ms")))


def spend_per_user_window(orders: DataFrame, size: str = SPEND_WINDOW, slide: str = SPEND_SLIDE,
                          by_arrival: bool = False) -> DataFrame:
    """Per sliding window and user: total_price, order_count and the first order's
    item_id, city and first_ts_ms.  ``by_arrival`` windows on ``msg_time`` instead of
    the order's own timestamp (and then also picks the first order by arrival).

    The first order travels with the sums: there are many more rows per window and user than orders,
    so looking it up afterwards would cost more than everything else.
    """
    time_col = "msg_time" if by_arrival else "ts_ms"
    first = F.struct(F.col(time_col).alias("at"), "msg_partition", "msg_offset", "item_id", "city", "ts_ms")
    totals = sliding_agg(orders, time_col, ["user_id"],
                         {"total_price": (F.sum, "price"), "order_count": (F.sum, F.lit(1).cast("bigint")),
                          "_first": (F.min, first)}, size, slide, by_stretch=True)
    return totals.where(F.col("user_id").isNotNull()).select(
        "window_end_ms", "user_id", "total_price", "order_count", "_first.item_id", "_first.city",
        F.col("_first.ts_ms").alias("first_ts_ms"))


def top_spenders(orders: DataFrame, n: int = 10, size: str = SPEND_WINDOW,
                 slide: str = SPEND_SLIDE, ascending: bool = False,
                 by_arrival: bool = False) -> DataFrame:
    """Per sliding window the ``n`` users with the largest (or, ``ascending``, smallest)
    total_price, ties to the smaller user_id, with their first order's details.

    Ranking needs only the totals, so the first order is looked up for the ranked
    rows alone.
    """
    totals = _window_totals(orders, size, slide, by_arrival)
    order = F.asc("total_price") if ascending else F.desc("total_price")
    ranked = top_n(totals, ["window_end_ms"], [order, F.asc("user_id")], n)
    return _with_first_order(ranked, orders, by_arrival).select(*RANKED_COLUMNS)


def leaderboard_entries(ranked: DataFrame, prefix: str = "TOPN:") -> DataFrame:
    """Ranked spenders shaped as hash entries: hash_key ``TOPN:<window_end_ms>``,
    field = rank, value = the order as canonical JSON with the total as price.

    Keys and values depend only on the ranking, so writing them twice leaves a
    key-value store unchanged.
    """
    value = order_json(city=F.col("city"), item_id=F.col("item_id"), price=F.col("total_price"),
                       ts_ms=F.col("first_ts_ms"), user_id=F.col("user_id"))
    return ranked.select(F.concat(F.lit(prefix), F.col("window_end_ms").cast("string")).alias("hash_key"),
                         F.col("rnk").cast("string").alias("field"), value.alias("value"))


def city_revenue_per_window(orders: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Revenue and order count per tumbling window and city as sent (null city is a group)."""
    return windowed_agg(orders, F.col("ts_ms"), ["city"],
                        [F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("order_count")],
                        size).drop("window")


def item_revenue_top(orders: DataFrame, n: int = 5, size: str = "1 hour") -> DataFrame:
    """Per tumbling window the ``n`` items with most revenue, ties to the smaller item_id."""
    per = windowed_agg(orders.filter(F.col("item_id").isNotNull()), F.col("ts_ms"),
                       ["item_id"], [F.sum("price").alias("revenue"),
                                     F.count(F.lit(1)).alias("order_count")], size).drop("window")
    return (top_n(per, ["window_end_ms"], [F.desc("revenue"), F.asc("item_id")], n)
            .select("window_end_ms", "item_id", "revenue", "order_count", "rnk"))


def daily_top_spenders(orders: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day the ``n`` users with the largest total spend, ties to the smaller user_id."""
    per = (orders.groupBy(utc_day_from_millis("ts_ms").alias("day"), "user_id")
           .agg(F.sum("price").alias("total_price"), F.count(F.lit(1)).alias("order_count")))
    return (top_n(per, ["day"], [F.desc("total_price"), F.asc("user_id")], n)
            .select("day", "user_id", "total_price", "order_count", "rnk"))


def latest_order_per_user(orders: DataFrame) -> DataFrame:
    """Per user the order with the greatest (ts_ms, msg_partition, msg_offset) and the
    user's order count."""
    latest = F.max(F.struct("ts_ms", "msg_partition", "msg_offset", "item_id", "city", "price"))
    per = orders.groupBy("user_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("order_count"))
    return per.select("user_id", F.col("_l.item_id").alias("item_id"), F.col("_l.city").alias("city"),
                      F.col("_l.price").alias("price"), F.col("_l.ts_ms").alias("ts_ms"),
                      "order_count")


def late_orders(orders: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Orders whose timestamp is more than ``delay_ms`` behind the greatest timestamp of
    orders that reached the topic strictly earlier."""
    late = late_rows(orders, "msg_time", "ts_ms", delay=delay_ms)
    return late.select("msg_partition", "msg_offset", "user_id", "ts_ms",
                       F.col("high_event").alias("high_ts_ms"),
                       (F.col("high_event") - F.col("ts_ms")).alias("lateness_ms"))


def canonical_order_messages(orders: DataFrame) -> DataFrame:
    """Each valid order re-rendered as canonical JSON, keyed by its source partition and offset."""
    value = order_json(city=F.col("city"), item_id=F.col("item_id"), price=F.col("price"),
                       ts_ms=F.col("ts_ms"), user_id=F.col("user_id"))
    return orders.select("msg_partition", "msg_offset", value.alias("value"))


def publish_orders(orders: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write each valid order to ``topic`` as canonical JSON, keyed by nothing (at least once);
    its source partition and offset travel as headers so readers can drop repeats."""
    write_topic(canonical_order_messages(orders), bootstrap_servers, topic, value="value",
                headers=["msg_partition", "msg_offset"])


def dedup_order_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null order message text with its earliest copy
    (by msg_time, msg_partition, msg_offset) and the number of copies."""
    orders = distinct_messages(messages.filter(F.col("topic") == "orders")).filter(F.col("value").isNotNull())
    first = F.min(F.struct("msg_time", "msg_partition", "msg_offset"))
    per = orders.groupBy("value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    return per.select("value", F.col("_f.msg_partition").alias("msg_partition"),
                      F.col("_f.msg_offset").alias("msg_offset"), F.col("_f.msg_time").alias("msg_time"),
                      "copies")


def messages_from_offsets(messages: DataFrame,
                          start_offsets: Mapping[str, int | Mapping[int, int]]) -> DataFrame:
    """Distinct messages of the given topics at or after each partition's start offset.

    ``start_offsets`` maps a topic to one start offset for all its partitions, or
    to ``{partition: offset}`` (partitions not listed start at the earliest).
    """
    conds = []
    for topic, start in start_offsets.items():
        in_topic = F.col("topic") == topic
        if isinstance(start, Mapping):
            off = F.lit(0)
            for part, o in start.items():
                off = F.when(F.col("msg_partition") == part, F.lit(o)).otherwise(off)
            conds.append(in_topic & (F.col("msg_offset") >= off))
        else:
            conds.append(in_topic & (F.col("msg_offset") >= F.lit(start)))
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    return (distinct_messages(messages.filter(keep))
            .select(*MESSAGE_KEY, "msg_time", "value"))


def title_counts(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """Messages per tumbling window (on msg_time) and exact title on topic ``titles``."""
    titles = (distinct_messages(messages.filter(F.col("topic") == "titles"))
              .filter(F.col("value").isNotNull()).withColumnRenamed("value", "title"))
    return windowed_agg(titles, F.col("msg_time"), ["title"],
                        [F.count(F.lit(1)).alias("title_count")], size).drop("window")


# ---- jobs of (spark, base_dir) -------------------------------------------------------------

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_orders(classify_orders(_messages(spark, base_dir)))


def ingest_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders(spark, base_dir)


def order_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_orders(classify_orders(_messages(spark, base_dir)))


def top_spenders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_spenders(_orders(spark, base_dir))


def top_spenders_by_arrival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_spenders(_orders(spark, base_dir), by_arrival=True)


def top_spenders_literal_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_spenders(_orders(spark, base_dir), ascending=True)


def spend_per_user_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_per_user_window(_orders(spark, base_dir))


def publish_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard_entries(top_spenders(_orders(spark, base_dir)))


def city_revenue_per_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_revenue_per_window(_orders(spark, base_dir))


def item_revenue_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_revenue_top(_orders(spark, base_dir))


def daily_top_spenders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_top_spenders(_orders(spark, base_dir))


def latest_order_per_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_order_per_user(_orders(spark, base_dir))


def late_orders_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_orders(_orders(spark, base_dir))


def publish_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return canonical_order_messages(_orders(spark, base_dir))


def dedup_order_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_order_messages(_messages(spark, base_dir))


def read_topic_from_offsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics at once: ``titles`` from the earliest offset, ``orders`` from offset 100."""
    return messages_from_offsets(_messages(spark, base_dir), {"titles": 0, "orders": 100})


def title_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_counts(_messages(spark, base_dir))
