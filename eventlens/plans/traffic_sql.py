"""Reference SQL (DuckDB dialect) for the jobs on movement, presence and linked accounts."""

CATEGORY_FLOW_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, ts, received_at, item_id, category_id FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL
), n AS (
  SELECT category_id, lead(category_id) OVER w AS after, lead(ts) OVER w - ts AS gap
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, received_at, item_id, category_id)
), m AS (
  SELECT category_id, CASE WHEN gap <= 1800 THEN after END AS next_category_id, count(*) AS moves FROM n GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY category_id) AS share FROM m WHERE next_category_id IS DISTINCT FROM category_id
"""

PEAK_VISITORS_SQL = """
WITH p AS (
  SELECT s AS ts, count(DISTINCT user_id) AS users
  FROM (SELECT DISTINCT user_id, ts FROM user_behavior), LATERAL (SELECT unnest(range(ts, ts + 1800)) AS s) GROUP BY s
)
SELECT (CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, max(users) AS peak_users, arg_max(ts, (users, -ts)) AS peak_ts
FROM p GROUP BY window_end_ms
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT user_id, trim(ip, ' ') AS ip, ts FROM login_log WHERE status = 'success'),
e AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM l x JOIN l y ON x.ip = y.ip AND x.ip <> '' AND abs(x.ts - y.ts) <= 600
), r AS (
  SELECT DISTINCT user_id, user_id AS other FROM l UNION SELECT r.user_id, e.b FROM r JOIN e ON e.a = r.other
), g AS (SELECT user_id, min(other) AS group_id FROM r GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
