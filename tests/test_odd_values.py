"""Values at the edge of what the input allows: text after JSON, line ends, far-off times, tiny groups."""

import pytest
from pyspark.sql import functions as F

from eventlens.functions.distinct import distinct_estimate
from eventlens.functions.text import line_tokens
from eventlens.plans import behavior as B
from eventlens.plans import orders as O
from eventlens.sources.orders import classify_orders, parse_orders

ORDER = '{"citeName": "A", "itemId": 1, "price": 2.5, "timeStamp": %d, "userId": 7}'


def _messages(spark, values):
    rows = [("orders", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, value string").withColumn(
        "msg_time", F.timestamp_seconds(F.lit(0)))


def test_only_one_json_object_is_an_order(spark):
    good = ORDER % 1000
    values = [good, f"  {good} \n", f"{good} trailing", good + good, f"{good},{good}", f"[{good}]", f'{good},"end"', "", None]
    reasons = [r.reason for r in classify_orders(_messages(spark, values)).orderBy("msg_offset").collect()]
    assert reasons == [None, None] + ["not_json"] * 7


def test_times_far_off_end_no_job(spark):
    orders = parse_orders(_messages(spark, [ORDER % 10 ** 18, ORDER % (2 ** 63 - 1), ORDER % 1000]))
    assert {r.window_end_ms % 20_000 for r in O.spend_per_user_window(orders).collect()} == {0}
    assert O.spend_per_user_window(orders).count() == 60  # 30 windows each for the two times that have some
    O.daily_top_spenders(orders).count()
    rows = [(1, 2, 3, "pv", t) for t in (1_772_409_600, 1_772_409_600_000_000, 2 ** 62)]
    log = spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")
    assert B.hot_items(log).count() == 24


@pytest.mark.parametrize("end", ["", "\r", "\n", "\x85", " "])
def test_only_spaces_at_the_very_end_are_dropped(spark, end):
    df = spark.createDataFrame([(f"a b  {end}",)], "value string")
    assert df.select(line_tokens("value")).first()[0] == (["a", "b", "", end] if end else ["a", "b"])


def test_estimates_of_small_groups(spark):
    groups = spark.range(2000).select("id", F.explode(F.sequence(F.lit(1), 2 + F.col("id") % 19)).alias("k"))
    users = groups.select("id", F.xxhash64("id", "k").alias("user_id"))
    off = users.groupBy("id").agg(distinct_estimate("user_id").alias("e"), F.count_distinct("user_id").alias("n"))
    assert off.where("abs(e - n) > 0.05 * n").count() == 0
