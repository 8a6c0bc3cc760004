"""Streams that must not depend on the order in which rows arrive or on how they are batched."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.plans import orders as O
from eventlens.sinks.tables import read_batches
from eventlens.sources.behavior_lines import parse_lines, valid_behaviors
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.streaming import ingest as SI
from eventlens.streaming import orders as SO
from eventlens.streaming.runner import wait
from tests.support import assert_same_rows, rows_of_spark


def _replay(spark, parts, table, start):
    """Land each part as one file and run the stream over it before the next arrives."""
    run = tempfile.mkdtemp(prefix="eventlens-order-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{run}/src")
        wait(start(read_table_stream(spark, f"{run}/src", table, 1), run))
    return run


def _orders_of_arrival(messages):
    by_partition = [messages.where(F.col("msg_partition") % 3 == k) for k in (2, 0, 1)]
    cuts = messages.select(F.percentile_approx("msg_time", [0.3, 0.6])).first()[0]
    late_first = [messages.where(F.col("msg_time") > cuts[1]), messages.where(F.col("msg_time") <= cuts[0]),
                  messages.where(F.col("msg_time").between(cuts[0], cuts[1]))]  # the cuts themselves come twice
    return {"by partition": by_partition, "latest first": late_first}


@pytest.mark.parametrize("way", ["by partition", "latest first"])
def test_topic_streams_lose_and_repeat_nothing(spark, small_dir, way):
    messages = read_table(spark, small_dir, "topic_messages")
    parts = _orders_of_arrival(messages)[way]
    run = _replay(spark, parts, "topic_messages",
                  lambda s, r: SI.ingest_topic(s, f"{r}/out", f"{r}/ck", trigger={"availableNow": True}))
    landed = read_batches(spark, f"{run}/out", SI.MESSAGES_SCHEMA)
    assert_same_rows(rows_of_spark(landed), rows_of_spark(messages.distinct(), landed.columns))

    run = _replay(spark, parts, "topic_messages", lambda s, r: SO.latest_order_per_user_stream(s, f"{r}/out", f"{r}/ck"))
    latest = SO.read_latest_orders(spark, f"{run}/out")
    assert_same_rows(rows_of_spark(latest), rows_of_spark(O.latest_order_per_user_job(spark, small_dir), latest.columns))

    run = _replay(spark, parts, "topic_messages", lambda s, r: SO.order_rejects_stream(s, f"{r}/out", f"{r}/ck"))
    rejects = read_batches(spark, f"{run}/out", "msg_partition int, msg_offset bigint, value string, reason string")
    assert_same_rows(rows_of_spark(rejects), rows_of_spark(O.order_rejects_job(spark, small_dir), rejects.columns))


def test_lines_of_one_file_may_arrive_in_several_batches(spark, small_dir):
    lines = read_table(spark, small_dir, "behavior_lines")
    parts = [lines.where(F.col("line_no") % 3 == k) for k in (1, 0, 2)] + [lines.where(F.col("line_no") < 20)]
    run = _replay(spark, parts, "behavior_lines", lambda s, r: SI.ingest_behaviors_stream(
        s, f"{r}/typed", f"{r}/rejects", f"{r}/ck"))
    typed = read_batches(spark, f"{run}/typed", SI.TYPED_SCHEMA)
    assert_same_rows(rows_of_spark(typed), rows_of_spark(valid_behaviors(parse_lines(lines)), typed.columns))


def test_order_as_late_as_allowed_counts(spark):
    """An order exactly 5 s behind the newest one is on time; one a millisecond later isn't."""
    def message(offset, ms, user, price):
        value = f'{{"citeName": "A", "itemId": 1, "price": {price}, "timeStamp": {ms}, "userId": {user}}}'
        return ("orders", 0, offset, value)

    newest = 1_772_409_600_000 + 19_999
    schema = "topic string, msg_partition int, msg_offset bigint, value string"
    first = [message(0, newest, 1, 1.0)]
    second = [message(1, newest - 5000, 2, 2.0), message(1, newest - 5000, 2, 2.0), message(2, newest - 5001, 3, 4.0)]
    third = [message(3, newest + 3_600_000, 4, 8.0)]
    parts = [spark.createDataFrame(rows, schema).withColumn("msg_time", F.timestamp_millis(F.lit(newest)))
             .select("topic", "msg_partition", "msg_offset", "msg_time", "value") for rows in (first, second, third)]
    run = _replay(spark, parts, "topic_messages", lambda s, r: SO.top_spenders_stream(
        s, f"{r}/out", f"{r}/ck", trigger={"availableNow": True}))
    ranked = read_batches(spark, f"{run}/out", SO.RANKED_SCHEMA)
    windows = ranked.groupBy("window_end_ms").agg(F.sort_array(F.collect_list(F.struct("user_id", "total_price"))).alias("u"))
    rows = {r.window_end_ms: [tuple(x) for x in r.u] for r in windows.collect()}
    assert rows and all(end % 20_000 == 0 for end in rows)
    assert rows[1_772_409_620_000] == [(1, 1.0), (2, 2.0)]
