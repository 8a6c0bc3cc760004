import pytest

from eventlens.plans import clicks as C
from eventlens.plans import clicks_logins_sql as S
from eventlens.plans import logins as L
from tests.support import check_against_sql, duck, rows_of_sql

CASES = [
    (C.ad_clicks_by_province_job, S.AD_CLICKS_BY_PROVINCE_SQL),
    (C.ad_click_blacklist_job, S.AD_CLICK_BLACKLIST_SQL),
    (C.ad_clicks_filtered_by_province_job, S.AD_CLICKS_FILTERED_BY_PROVINCE_SQL),
    (L.login_fail_alert_job, S.LOGIN_FAIL_ALERT_SQL),
    (L.login_fail_counts_job, S.LOGIN_FAIL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ad_reach_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(d, a): n for d, a, n in rows_of_sql(duck(base), S.AD_USERS_EXACT_SQL, ["day", "ad_id", "n"])}
    got = {(r.day, r.ad_id): r.users_estimate for r in C.ad_unique_users_approx_job(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_alert_pairs_cross_bucket_boundaries(spark):
    rows = [(1, "10.0.0.1", "fail", 3599), (1, "10.0.0.2", "fail", 3600),   # straddles an hour bucket
            (1, None, "fail", 3601), (1, "10.0.0.1", "success", 3601),     # null ip sorts first
            (1, "10.0.0.9", "fail", 3604),
            (2, "10.0.0.5", "FAIL", 10), (2, "10.0.0.5", "fail", 11),      # FAIL does not count
            (3, "10.0.0.7", "fail", 20), (3, "10.0.0.7", "fail", 20)]      # a repeated row is one event
    df = spark.createDataFrame(rows, "user_id bigint, ip string, status string, ts bigint")
    got = sorted((r.user_id, r.first_fail_ts, r.second_fail_ts, r.first_ip, r.second_ip)
                 for r in L.login_fail_alert(df, bucket_s=3600).collect())
    assert got == [(1, 3599, 3600, "10.0.0.1", "10.0.0.2"), (1, 3600, 3601, "10.0.0.2", None)]
    small_buckets = sorted((r.user_id, r.first_fail_ts, r.second_fail_ts)
                           for r in L.login_fail_alert(df, bucket_s=1).collect())
    assert small_buckets == [(1, 3599, 3600), (1, 3600, 3601)]


def test_blacklist_threshold_and_capping(spark):
    day0 = 1_772_409_600
    rows = [(7, 1, "p", "c", day0 + i // 3) for i in range(150)]        # 150 clicks, 3 per second
    rows += [(8, 1, "p", "c", day0 + i) for i in range(99)]             # 99 clicks: not listed
    df = spark.createDataFrame(rows, "user_id bigint, ad_id bigint, province string, city string, ts bigint")
    bl = [(r.user_id, r.click_count, r.reached_ts) for r in C.ad_click_blacklist(df).collect()]
    assert bl == [(7, 150, day0 + 33)]
    kept = sum(r.kept for r in C.capped_clicks(df).collect() if r.user_id == 7)
    assert kept == 100
