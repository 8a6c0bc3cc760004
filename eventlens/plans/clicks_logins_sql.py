"""Reference SQL (DuckDB dialect) for the ad-click and login jobs."""

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms, province, count(*) AS click_count
FROM ad_click_log, range(1, 13) AS r(i) GROUP BY 1, 2
"""

AD_CLICK_BLACKLIST_SQL = """
WITH c AS (
  SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, user_id, ad_id, ts,
         row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), user_id, ad_id
                            ORDER BY ts) AS k
  FROM ad_click_log
)
SELECT day, user_id, ad_id, count(*) AS click_count, max(ts) FILTER (WHERE k = 100) AS reached_ts
FROM c GROUP BY 1, 2, 3 HAVING count(*) >= 100
"""

AD_CLICKS_FILTERED_BY_PROVINCE_SQL = """
WITH c AS (
  SELECT province, ts,
         row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), user_id, ad_id
                            ORDER BY ts NULLS FIRST, province NULLS FIRST, city NULLS FIRST) AS k
  FROM ad_click_log
)
SELECT (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms, province, count(*) AS click_count
FROM c, range(1, 13) AS r(i) WHERE k <= 100 GROUP BY 1, 2
"""

LOGIN_FAIL_ALERT_SQL = """
WITH ev AS (
  SELECT DISTINCT user_id, ts, status, ip FROM login_log WHERE status IN ('success', 'fail')
), seq AS (
  SELECT user_id, ts, status, ip,
         lead(ts) OVER w AS next_ts, lead(status) OVER w AS next_status, lead(ip) OVER w AS next_ip
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, status NULLS FIRST, ip NULLS FIRST)
)
SELECT user_id, ts AS first_fail_ts, next_ts AS second_fail_ts, ip AS first_ip, next_ip AS second_ip
FROM seq WHERE status = 'fail' AND next_status = 'fail' AND next_ts - ts <= 2
"""

LOGIN_FAIL_COUNTS_SQL = """
SELECT (CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, ip,
       count(*) AS fail_count, count(DISTINCT user_id) AS users
FROM login_log WHERE status = 'fail' GROUP BY 1, 2
"""

AD_USERS_EXACT_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, ad_id, count(DISTINCT user_id) AS n
FROM ad_click_log GROUP BY 1, 2
"""
