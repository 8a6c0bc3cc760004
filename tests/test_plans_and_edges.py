import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from eventlens.plans import behavior as B
from eventlens.plans import orders as O
from eventlens.plans import payments as P
from eventlens.plans import text as X
from eventlens.schemas import TABLES
from eventlens.sinks.topics import as_kafka_records


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hot_items_plan_pushes_filter_and_limits_before_shuffle(spark, small_dir):
    text = _formatted(B.hot_items_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in text
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text
    assert text.count("WindowGroupLimit") >= 2
    assert "Python" not in text


@pytest.mark.parametrize("job", [O.top_spenders_job, O.ingest_orders_job, X.windowed_word_count_job,
                                 P.receipt_match_job, B.late_rows_report_job])
def test_no_python_in_hot_paths(spark, small_dir, job):
    text = _formatted(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_order_json_is_parsed_once_per_message(spark, small_dir):
    text = _formatted(O.ingest_orders_job(spark, small_dir))
    assert text.count("parseJson(") == 1


def test_spend_per_user_window_shuffles_orders_once(spark, small_dir):
    text = _formatted(O.spend_per_user_window_job(spark, small_dir)).partition("\n\n")[0]
    assert text.count("Exchange") == 2  # copies of messages, then orders
    assert "Join" not in text


def test_orders_without_a_user_are_in_no_total(spark):
    # Made-up orders; the second user is unknown.
    rows = [(0, 0, 1, 7, None, 10.5, 1000), (0, 1, None, 8, "c", 30.0, 1000), (0, 2, 1, None, "c", 1.0, 1000)]
    orders = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, user_id bigint, item_id bigint, "
                                         "city string, price double, ts_ms bigint") \
        .withColumn("msg_time", F.lit(None).cast("timestamp"))
    totals = {tuple(r)[1:] for r in O.spend_per_user_window(orders).collect()}
    assert totals == {(1, 11.5, 2, 7, None, 1000)}
    assert {tuple(r)[1:] for r in O.top_spenders(orders).collect()} == {(1, 11.5, 7, None, 1000, 2)}


def test_top_spenders_hand_case(spark):
    # Made-up orders: equal totals, the first item of a user, and a one-row window.
    base = 1_772_409_600_000
    rows = [(0, 0, 1, 7, "c", 10.5, base), (0, 1, 2, 8, "c", 30.0, base + 1000),
            (0, 2, 1, 9, "c", 19.5, base + 19_999), (0, 3, 3, 7, "c", 5.0, base + 20_000)]
    orders = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, user_id bigint, item_id bigint, "
                                         "city string, price double, ts_ms bigint") \
        .withColumn("msg_time", F.lit(None).cast("timestamp"))
    got = O.top_spenders(orders).collect()
    assert len(got) == 90
    by_end = {}
    for r in got:
        by_end.setdefault((r.window_end_ms - base) // 1000, []).append(
            (r.rnk, r.user_id, r.total_price, r.item_id))
    assert sorted(by_end[20]) == [(1, 1, 30.0, 7), (2, 2, 30.0, 8)]
    for end in range(40, 601, 20):
        assert sorted(by_end[end]) == [(1, 1, 30.0, 7), (2, 2, 30.0, 8), (3, 3, 5.0, 7)]
    assert by_end[620] == [(1, 3, 5.0, 7)]
    literal = {(r.window_end_ms - base) // 1000: r.user_id for r in O.top_spenders(orders, ascending=True).collect()
               if r.rnk == 1}
    assert literal[40] == 3 and literal[20] == 1


@pytest.mark.parametrize("name,job", [("user_behavior", B.hot_items), ("user_behavior", B.user_sessions),
                                      ("user_behavior", B.late_behavior_rows),
                                      ("topic_messages", lambda m: O.top_spenders(O.valid_orders(
                                          O.classify_orders(m)))),
                                      ("text_lines", X.word_totals)])
def test_empty_input_gives_empty_output(spark, name, job):
    empty = spark.createDataFrame([], TABLES[name])
    assert job(empty).count() == 0


def test_kafka_records_carry_headers(spark):
    now = dt.datetime(2026, 3, 2, 1, 2, 3)
    lines = spark.createDataFrame([("f.txt", 7, now, "héllo  world ")],
                                  "file_name string, line_no int, received_at timestamp, value string")
    rec = as_kafka_records(X.line_messages(lines), "value", headers=["file_name", "line_no", "event_time"]).first()
    assert rec.value == "héllo  world "
    assert [(h.key, bytes(h.value).decode()) for h in rec.headers][:2] == [("file_name", "f.txt"), ("line_no", "7")]
    assert rec.headers[2].key == "event_time"
