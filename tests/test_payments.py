import pytest

from eventlens.plans import payments as P
from eventlens.plans import payments_sql as S
from tests.support import check_against_sql, duck

CASES = [
    (P.order_pay_timeout_job, S.ORDER_PAY_TIMEOUT_SQL),
    (P.order_paid_in_time_job, S.ORDER_PAID_IN_TIME_SQL),
    (P.receipt_match_job, S.RECEIPT_MATCH_SQL),
    (P.unmatched_pays_job, S.UNMATCHED_PAYS_SQL),
    (P.unmatched_receipts_job, S.UNMATCHED_RECEIPTS_SQL),
    (P.payment_channel_daily_job, S.PAYMENT_CHANNEL_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_pay_delay_quantiles_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    delays = sorted(r[0] for r in duck(base).sql(S.PAY_DELAYS_SQL).fetchall())
    n = len(delays)
    row = P.pay_delay_quantiles_job(spark, base).first()
    assert row.order_count == n
    for q, got in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
        assert got in delays
        lo = next(i for i, d in enumerate(delays) if d == got) + 1
        hi = max(i for i, d in enumerate(delays) if d == got) + 1
        target = q * n
        assert lo - 0.01 * n <= target + 1 and target <= hi + 0.01 * n


def test_settlement_edges(spark):
    rows = [(1, "create", "", 100), (1, "pay", "b", 1000), (1, "pay", "a", 1000),   # tie in ts -> smaller tx
            (2, "create", "", 100), (2, "pay", "x", 1001),                            # 901 s: timed out
            (3, "create", "", 100), (3, "CREATE", "", 50),                            # case matters
            (4, "pay", "z", 10),                                                      # no create: left out
            (5, "create", "", 100), (5, "create", "", 100), (5, "pay", None, 90)]     # pay before create
    log = spark.createDataFrame(rows, "order_id bigint, event_type string, tx_id string, ts bigint")
    paid = {r.order_id: (r.pay_ts, r.tx_id) for r in P.order_paid_in_time(log).collect()}
    late = {r.order_id: r.first_pay_ts for r in P.order_pay_timeout(log).collect()}
    assert paid == {1: (1000, "a"), 5: (90, None)}
    assert late == {2: 1001, 3: None}


def test_band_join_edges(spark):
    log = [(1, "pay", "a", 599), (2, "pay", "b", 1000), (3, "pay", "c", 0)]
    log += [(10 + i, "pay", "hot", i * 10_000) for i in range(20)]          # one tx id, far-apart events
    receipts = [("a", "card", 899), ("b", "wallet", 1301), ("c", None, -300)]
    receipts += [("hot", "card", i * 10_000 + 5) for i in range(20)]
    ol = spark.createDataFrame(log, "order_id bigint, event_type string, tx_id string, ts bigint")
    rl = spark.createDataFrame(receipts, "tx_id string, channel string, ts bigint")
    matched = sorted((r.tx_id, r.pay_ts, r.receipt_ts) for r in P.receipt_match(ol, rl).collect())
    assert [m for m in matched if m[0] != "hot"] == [("a", 599, 899), ("c", 0, -300)]
    assert len([m for m in matched if m[0] == "hot"]) == 20
    assert [(r.tx_id, r.pay_ts) for r in P.unmatched_pays(ol, rl).collect()] == [("b", 1000)]
    assert [(r.tx_id, r.receipt_ts) for r in P.unmatched_receipts(ol, rl).collect()] == [("b", 1301)]
