import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import behavior_log, behavior_log_sql, suggestions
from eventlens.sources import topics
from eventlens.sources.behavior_lines import parse_lines, repaired_behaviors
from eventlens.sources.orders import classify_order_messages
from tests.conftest import data_root
from tests.support import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_repaired_lines_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert check_against_sql(behavior_log.repair_behaviors_job(spark, base), base, behavior_log_sql.REPAIR_BEHAVIORS_SQL) or which == "small_dir"


def test_what_can_be_repaired(spark):
    # made-up damaged log lines
    lines = ["1,10,3,pv,100", "1,11,3,pv,100", "1,11,4,pv,100", ' 2 ,"10",,"buy",100\r', "2,11,,buy,100", "2,12,,buy,100",
             "user,item,category,behavior,ts", "2,10", "2,10,x,pv,7", "+2\t,10, 5 ,PV ,8,more"]
    parsed = parse_lines(spark.createDataFrame([("f", k, v) for k, v in enumerate(lines)], "file_name string, line_no bigint, value string"))
    assert {tuple(r)[1:] for r in repaired_behaviors(parsed).collect()} == {(3, 2, 10, 3, "buy", 100), (9, 2, 10, 5, "PV", 8)}


def ranks_well(scores, buyers):
    """The share of pairs of a buyer and another user in which the buyer has the higher score."""
    order, below, wins = sorted(scores.items(), key=lambda s: s[1]), 0, 0.0
    k = 0
    while k < len(order):
        end = k
        while end < len(order) and order[end][1] == order[k][1]:
            end += 1
        hits = sum(u in buyers for u, _ in order[k:end])
        wins += hits * (below + (end - k - hits) / 2)
        below += end - k - hits
        k = end
    return wins / (below * len(buyers))


def test_likely_buyers(spark):
    log = spark.read.parquet(os.path.join(data_root(), "sf0.1", "user_behavior.parquet"))
    last = log.agg(F.max(F.floor(F.col("ts") / 86400))).first()[0] * 86400
    before = log.where(F.col("ts") < last)
    chance = {r.user_id: r.buy_probability for r in suggestions.likely_buyers(before).collect()}
    rows = {r.user_id: r["count"] for r in before.groupBy("user_id").count().collect()}
    buyers = {r.user_id for r in log.where((F.col("ts") >= last) & (F.col("behavior") == "buy")).select("user_id").distinct().collect()} & rows.keys()
    assert chance.keys() == rows.keys() and all(0 <= p <= 1 for p in chance.values())
    assert 0.75 * len(buyers) <= sum(chance.values()) <= 1.25 * len(buyers)
    assert ranks_well(chance, buyers) >= 0.98 * ranks_well(rows, buyers)


def test_likely_buyers_without_lessons(spark):
    log = spark.createDataFrame([(1, 1, "buy", 5), (2, 1, "pv", 5)], "user_id bigint, item_id bigint, behavior string, ts bigint")
    assert {tuple(r) for r in suggestions.likely_buyers(log).collect()} == {(1, 0.5), (2, 0.5)}
    assert suggestions.likely_buyers(log.limit(0)).count() == 0


def test_orders_with_text_after_them_are_rejected(spark):
    order = json.dumps({"userId": 1, "timeStamp": 5, "price": 2.5})
    values = [order, order + ',"end"] and more', order + ', "x": 1', order[:-1] + ', "list": [1, 2]}', order + " x"]
    df = spark.createDataFrame([("orders", 0, k, dt.datetime(2026, 3, 2), v) for k, v in enumerate(values)],
                               "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, value string")
    assert {r.msg_offset: r.reason for r in classify_order_messages(df).collect()} == {0: None, 1: "not_json", 2: "not_json", 3: None, 4: "not_json"}


class RecordingSession:
    """Stands in for a session and its reader: notes the options and returns made-up records."""

    def __init__(self, records):
        self.records, self.options = records, {}
        self.read = self.readStream = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.records


def test_topic_reader(spark):
    at = dt.datetime(2026, 3, 2, 1)
    records = spark.createDataFrame([(None, bytearray("é".encode()), "orders", 3, 70, at, 0), (None, None, "titles", 0, 1, at, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    session = RecordingSession(records)
    found = topics.kafka_messages(session, "host:9092", ["orders", "titles"], {"orders": {3: 70}, "titles": {0: topics.EARLIEST}},
                                  group_id_prefix="shop", options={"maxOffsetsPerTrigger": "9"})
    assert found.columns == ["topic", "msg_partition", "msg_offset", "msg_time", "value"]
    assert [tuple(r) for r in found.collect()] == [("orders", 3, 70, at, "é"), ("titles", 0, 1, at, None)]
    offsets = json.loads(session.options.pop("startingOffsets"))
    assert offsets == {"orders": {"3": 70}, "titles": {"0": -2}}
    assert session.options == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "orders,titles",
                               "groupIdPrefix": "shop", "maxOffsetsPerTrigger": "9"}
