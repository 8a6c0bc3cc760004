import tempfile
import time

from eventlens.plans import logins as L
from eventlens.streaming import logins as SL
from eventlens.streaming import payments as SP
from eventlens.streaming.runner import wait

ORDER_LOG = "order_id bigint, event_type string, tx_id string, ts bigint"
RECEIPT_LOG = "tx_id string, channel string, ts bigint"
LOGIN_LOG = "user_id bigint, ip string, status string, ts bigint"


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_payment_timeouts_raised_once(spark):
    run = tempfile.mkdtemp(prefix="eventlens-timeout-")
    _land(spark, [(1, "create", "", 0), (1, "create", "", 0),          # a repeated create
                  (2, "create", "", 10), (3, "create", "", 20), (1, "pay", "t1", 100)], ORDER_LOG, f"{run}/src")
    _land(spark, [(2, "pay", "t2", 1000)], ORDER_LOG, f"{run}/src")      # 990 s after creation: too late
    _land(spark, [(9, "create", "", 5000)], ORDER_LOG, f"{run}/src")     # moves event time on
    _land(spark, [(9, "pay", "t9", 5001)], ORDER_LOG, f"{run}/src")
    wait(SP.order_pay_timeout_stream(_stream(spark, f"{run}/src", ORDER_LOG), f"{run}/out", f"{run}/ck"))
    got = sorted(tuple(r) for r in spark.read.schema(SP.TIMEOUT_SCHEMA).parquet(f"{run}/out").collect())
    assert got == [(2, 10, 910), (3, 20, 920)]


def test_reconciliation_stream_statuses(spark):
    run = tempfile.mkdtemp(prefix="eventlens-recon-")
    _land(spark, [(1, "pay", "a", 599), (2, "pay", "b", 1000), (2, "pay", "b", 1000), (3, "pay", "", 1000)],
          ORDER_LOG, f"{run}/pays")
    _land(spark, [("a", "card", 899), ("b", "Card ", 1301), ("c", None, 1200)], RECEIPT_LOG, f"{run}/receipts")
    _land(spark, [(8, "pay", "z", 90_000)], ORDER_LOG, f"{run}/pays")
    _land(spark, [("z", "wallet", 90_001)], RECEIPT_LOG, f"{run}/receipts")
    wait(SP.receipt_match_stream(_stream(spark, f"{run}/pays", ORDER_LOG),
                                 _stream(spark, f"{run}/receipts", RECEIPT_LOG), f"{run}/out", f"{run}/ck"))
    got = sorted((r.status, r.tx_id, r.pay_ts, r.receipt_ts)
                 for r in spark.read.schema(SP.RECONCILE_SCHEMA).parquet(f"{run}/out").collect())
    assert ("matched", "a", 599, 899) in got
    assert ("pay_unmatched", "b", 1000, None) in got
    assert ("receipt_unmatched", "b", None, 1301) in got
    assert ("receipt_unmatched", "c", None, 1200) in got
    assert len([g for g in got if g[1] == "b"]) == 2        # the repeated pay row counts once


def test_login_alert_stream_matches_batch_on_disordered_input(spark):
    run = tempfile.mkdtemp(prefix="eventlens-login-")
    files = [
        [(1, "10.0.0.1", "fail", 100), (1, "10.0.0.2", "fail", 102), (2, None, "fail", 100)],
        [(1, "10.0.0.3", "success", 101), (2, "10.0.0.9", "fail", 101), (2, "10.0.0.9", "fail", 101)],
        [(1, "10.0.0.1", "fail", 200), (1, "10.0.0.1", "FAIL", 201), (1, "10.0.0.1", "fail", 201)],
        [(3, "10.0.0.7", "success", 500)],
    ]
    for rows in files:
        _land(spark, rows, LOGIN_LOG, f"{run}/src")
    wait(SL.login_fail_alert_stream(_stream(spark, f"{run}/src", LOGIN_LOG), f"{run}/out", f"{run}/ck"))
    got = sorted(tuple(r) for r in spark.read.schema(SL.ALERT_SCHEMA).parquet(f"{run}/out").collect())
    every = spark.createDataFrame([r for f in files for r in f], LOGIN_LOG)
    want = sorted(tuple(r) for r in L.login_fail_alert(every).collect())
    assert got == want
    assert (2, 100, 101, None, "10.0.0.9") in got and (1, 200, 201, "10.0.0.1", "10.0.0.1") in got
