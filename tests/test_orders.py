import json

import pytest
from pyspark.sql import functions as F

from eventlens.plans import orders as O
from eventlens.plans import orders_sql as S
from eventlens.sources.orders import classify_orders
from tests.support import check_against_sql, duck, rows_of_sql

CASES = [
    (O.ingest_orders_job, S.ORDERS_SQL),
    (O.order_rejects_job, S.ORDER_REJECTS_SQL),
    (O.spend_per_user_window_job, S.SPEND_PER_USER_WINDOW_SQL),
    (O.top_spenders_job, S.TOP_SPENDERS_SQL),
    (O.top_spenders_literal_order_job, S.TOP_SPENDERS_LITERAL_ORDER_SQL),
    (O.top_spenders_by_arrival_job, S.TOP_SPENDERS_BY_ARRIVAL_SQL),
    (O.city_revenue_per_window_job, S.CITY_REVENUE_PER_WINDOW_SQL),
    (O.item_revenue_top_job, S.ITEM_REVENUE_TOP_SQL),
    (O.daily_top_spenders_job, S.DAILY_TOP_SPENDERS_SQL),
    (O.latest_order_per_user_job, S.LATEST_ORDER_PER_USER_SQL),
    (O.late_orders_report_job, S.LATE_ORDERS_SQL),
    (O.dedup_order_messages_job, S.DEDUP_ORDER_MESSAGES_SQL),
    (O.read_topic_from_offsets_job, S.MESSAGES_FROM_OFFSETS_SQL),
    (O.title_counts_job, S.TITLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_leaderboard_and_canonical_json(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    ranked = rows_of_sql(con, S.TOP_SPENDERS_SQL,
                         ["window_end_ms", "user_id", "total_price", "item_id", "city", "first_ts_ms", "rnk"])
    want = {}
    for end, user, total, item, city, first_ts, rnk in ranked:
        obj = {"citeName": city, "itemId": item, "price": total, "timeStamp": first_ts, "userId": user}
        want[(f"TOPN:{end}", str(rnk))] = {k: v for k, v in obj.items() if v is not None}
    got = {(r.hash_key, r.field): r.value for r in O.publish_leaderboard_job(spark, base).collect()}
    assert set(got) == set(want)
    for k, text in got.items():
        obj = json.loads(text)
        assert list(obj) == [k2 for k2 in ["citeName", "itemId", "price", "timeStamp", "userId"] if k2 in obj]
        exp = want[k]
        assert set(obj) == set(exp)
        for name in obj:
            if name == "price":
                assert abs(obj[name] - exp[name]) <= 1e-9 * max(1.0, abs(exp[name]))
            else:
                assert obj[name] == exp[name]
    orders = {(r[0], r[1]): r for r in rows_of_sql(con, S.ORDERS_SQL, ["msg_partition", "msg_offset", "city",
                                                                         "item_id", "price", "ts_ms", "user_id"])}
    for r in O.publish_orders_job(spark, base).collect():
        _, _, city, item, price, ts, user = orders[(r.msg_partition, r.msg_offset)]
        obj = json.loads(r.value)
        assert "\\u" not in r.value
        assert obj.get("citeName") == city and obj.get("itemId") == item
        assert obj["timeStamp"] == ts and obj["userId"] == user and obj["price"] == price


def test_order_message_edge_cases(spark):
    # Made-up messages covering each validation rule.
    values = [
        '{"userId":1,"timeStamp":2,"price":3.5,"itemId":4,"citeName":"x","extra":[1,2]}',
        '{"userId":"1","timeStamp":2,"price":3.5}',
        '{"UserId":1,"timeStamp":2,"price":3.5}',
        '{"userId":1.0,"timeStamp":2,"price":3}',
        '{"userId":1,"timeStamp":2,"price":"3"}',
        '{"userId":99999999999999999999,"timeStamp":2,"price":3}',
        '{"userId":1,"timeStamp":2,"price":3,"citeName":5}',
        '{"userId":1,"timeStamp":2,"price":null}',
        '[1,2]',
        '{"userId":1,"timeSt',
        '{"userId":1,"timeStamp":2,"price":1e400}',
        None,
        '{"userId":1,"timeStamp":2,"price":-7,"itemId":null,"citeName":null}',
        '{"userId":1,"timeStamp":2,"price":5,"itemId":2.5}',
    ]
    rows = [("orders", 0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, value string")
    got = {r.msg_offset: r.reason for r in classify_orders(df).collect()}
    assert got == {0: None, 1: "bad_type", 2: "missing_field", 3: "bad_type", 4: "bad_type",
                   5: "bad_type", 6: "bad_type", 7: "missing_field", 8: "not_json", 9: "not_json",
                   10: "bad_type", 11: "not_json", 12: None, 13: "bad_type"}
    neg = classify_orders(df).filter(F.col("msg_offset") == 12).first()
    assert neg.price == -7.0 and neg.item_id is None and neg.city is None
