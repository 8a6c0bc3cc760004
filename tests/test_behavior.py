import pytest
from pyspark.sql import functions as F

from eventlens.plans import behavior as B
from eventlens.plans import behavior_sql as S
from tests.support import check_against_sql, duck, rows_of_sql

CASES = [
    (B.hot_items_job, S.HOT_ITEMS_SQL),
    (B.hot_items_report_job, S.HOT_ITEMS_REPORT_SQL),
    (B.hot_items_per_category_job, S.HOT_ITEMS_PER_CATEGORY_SQL),
    (B.hot_categories_job, S.HOT_CATEGORIES_SQL),
    (B.page_views_per_hour_job, S.PAGE_VIEWS_PER_HOUR_SQL),
    (B.unique_visitors_per_hour_job, S.UNIQUE_VISITORS_PER_HOUR_SQL),
    (B.behavior_mix_per_hour_job, S.BEHAVIOR_MIX_PER_HOUR_SQL),
    (B.item_conversion_job, S.ITEM_CONVERSION_SQL),
    (B.category_conversion_job, S.CATEGORY_CONVERSION_SQL),
    (B.user_daily_activity_job, S.USER_DAILY_ACTIVITY_SQL),
    (B.top_buyers_per_day_job, S.TOP_BUYERS_PER_DAY_SQL),
    (B.dedup_behaviors_job, S.DEDUP_BEHAVIORS_SQL),
    (B.user_sessions_job, S.USER_SESSIONS_SQL),
    (B.export_key_values_job, S.LATEST_ITEM_PER_USER_SQL),
    (B.late_rows_report_job, S.LATE_BEHAVIOR_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


def _behaviors(spark, rows):
    schema = "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint, received_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_hot_items_boundaries_ties_and_filter(spark):
    import datetime as dt
    t0 = 1_700_000_000 - 1_700_000_000 % 3600   # a whole hour
    now = dt.datetime(2026, 1, 1)
    rows = [(1, 10, 1, "pv", t0 + 0, now), (1, 10, 1, "pv", t0 + 1, now),
            (2, 20, 1, "pv", t0 + 299, now), (2, 20, 1, "buy", t0 + 299, now),
            (3, 20, 1, "pv", t0 + 300, now), (4, 30, 1, "PV", t0 + 301, now),
            (5, 40, 1, None, t0 + 302, now), (6, 50, 1, "pv ", t0 + 303, now)]
    got = B.hot_items(_behaviors(spark, rows)).collect()
    by_end = {}
    for r in got:
        by_end.setdefault((r.window_end_ms // 1000) - t0, []).append((r.rnk, r.item_id, r.view_count))
    assert len(got) == 25
    assert sorted(by_end[300]) == [(1, 10, 2), (2, 20, 1)]
    for end in range(600, 3601, 300):
        assert sorted(by_end[end]) == [(1, 10, 2), (2, 20, 2)]
    assert by_end[3900] == [(1, 20, 1)]


def test_report_layout(spark):
    import datetime as dt
    now = dt.datetime(2026, 1, 1)
    rows = [(1, 7, 1, "pv", 3600, now), (1, 7, 1, "pv", 3601, now), (2, 9, 1, "pv", 3602, now)]
    reports = B.hot_items_report(B.hot_items(_behaviors(spark, rows))).collect()
    first = min(reports, key=lambda r: r.window_end_ms)
    assert first.report == ("---------------------\n窗口结束时间：3900000\n"
                            "No 1:7,2\nNo 2:9,1\n-----------------------")
    for r in reports:
        assert r.report.count("\n") == 2 + 2


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    exact = dict(rows_of_sql(con, S.UNIQUE_VISITORS_PER_HOUR_SQL, ["window_end_ms", "uv"]))
    got = {r.window_end_ms: r.uv_estimate for r in B.unique_visitors_approx_job(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k]
    cat_exact = dict(((d, c), n) for d, c, n in rows_of_sql(con, """
        SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, category_id,
               count(DISTINCT user_id) AS n
        FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2""", ["day", "category_id", "n"]))
    cat = {(r.day, r.category_id): r.users_estimate
           for r in B.category_unique_users_approx_job(spark, base).collect()}
    assert set(cat) == set(cat_exact)
    for k, v in cat.items():
        assert abs(v - cat_exact[k]) <= 0.05 * cat_exact[k]


def test_duplicates_do_not_move_estimates(spark, small_dir):
    b = B._behaviors(spark, small_dir)
    once = {r.window_end_ms: r.uv_estimate for r in B.unique_visitors_approx(b).collect()}
    twice = {r.window_end_ms: r.uv_estimate for r in B.unique_visitors_approx(b.union(b)).collect()}
    assert once == twice


def test_late_rows_law(spark, odd_dir):
    late = B.late_rows_report_job(spark, odd_dir)
    assert late.filter(F.col("lateness_s") <= 0).count() == 0


def test_sessions_break_only_on_long_gaps(spark):
    import datetime as dt
    now = dt.datetime(2026, 3, 2)
    rows = [(1, 1, 1, "pv", 0, now), (1, 2, 1, "buy", 1799, now), (1, 3, 1, "pv", 3599, now),   # chained
            (1, 4, 1, "pv", 5400, now),                                                           # 1801 s later
            (2, 5, None, None, 100, now), (2, 5, None, None, 100, now)]                           # repeated row
    got = sorted(tuple(r) for r in B.user_sessions(_behaviors(spark, rows)).collect())
    assert got == [(1, 0, 3599, 3599, 3, 2, 1), (1, 5400, 5400, 0, 1, 1, 0), (2, 100, 100, 0, 2, 0, 0)]
