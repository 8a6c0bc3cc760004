"""Reference SQL (DuckDB dialect) for the behaviour-log jobs, over views named after the tables.

Each statement restates a job's definition independently of the Spark code:
sliding windows are enumerated by integer arithmetic on epoch seconds (a view at
``ts`` belongs to the windows ending at ``(floor(ts / 300) + i) * 300`` for i in
1..12), and calendar days are counted from the epoch.  The tests run them on
DuckDB and compare with the Spark results.
"""

HOT_ITEMS_SQL = """
WITH hits AS (
  SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv'
), counts AS (
  SELECT window_end_ms, item_id, count(*) AS view_count FROM hits GROUP BY ALL
)
SELECT window_end_ms, item_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rnk
FROM counts QUALIFY rnk <= 5
"""

HOT_ITEMS_REPORT_SQL = """
WITH ranked AS (""" + HOT_ITEMS_SQL + """)
SELECT window_end_ms,
       '---------------------' || chr(10) || '窗口结束时间：' || CAST(window_end_ms AS VARCHAR) || chr(10)
       || string_agg('No ' || rnk || ':' || item_id || ',' || view_count || chr(10), '' ORDER BY rnk)
       || '-----------------------' AS report
FROM ranked GROUP BY window_end_ms
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH hits AS (
  SELECT category_id, item_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
), counts AS (
  SELECT window_end_ms, category_id, item_id, count(*) AS view_count FROM hits GROUP BY ALL
)
SELECT window_end_ms, category_id, item_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms, category_id
                          ORDER BY view_count DESC, item_id) AS rnk
FROM counts QUALIFY rnk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH hits AS (
  SELECT category_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
), counts AS (
  SELECT window_end_ms, category_id, count(*) AS view_count FROM hits GROUP BY ALL
)
SELECT window_end_ms, category_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, category_id) AS rnk
FROM counts QUALIFY rnk <= 5
"""

PAGE_VIEWS_PER_HOUR_SQL = """
SELECT (CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, count(*) AS pv_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_PER_HOUR_SQL = """
SELECT (CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

BEHAVIOR_MIX_PER_HOUR_SQL = """
SELECT (CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, behavior,
       count(*) AS event_count
FROM user_behavior GROUP BY 1, 2
"""

ITEM_CONVERSION_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END
         AS buy_rate
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

CATEGORY_CONVERSION_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, category_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END
         AS buy_rate
FROM user_behavior
WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, user_id,
       count(*) AS event_count, count(DISTINCT item_id) AS distinct_items,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM user_behavior GROUP BY 1, 2
"""

TOP_BUYERS_PER_DAY_SQL = """
WITH counts AS (
  SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, user_id, count(*) AS buy_count
  FROM user_behavior WHERE behavior = 'buy' GROUP BY 1, 2
)
SELECT day, user_id, buy_count,
       row_number() OVER (PARTITION BY day ORDER BY buy_count DESC, user_id) AS rnk
FROM counts QUALIFY rnk <= 10
"""

USER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT user_id, ts FROM user_behavior),
b AS (
  SELECT user_id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM t
), k AS (
  SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM b
)
SELECT u.user_id, min(u.ts) AS session_start, max(u.ts) AS session_end, max(u.ts) - min(u.ts) AS duration_s,
       count(*) AS event_count, count(*) FILTER (WHERE u.behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE u.behavior = 'buy') AS buy_count
FROM user_behavior u JOIN k ON u.user_id = k.user_id AND u.ts = k.ts
GROUP BY u.user_id, k.session
"""

DEDUP_BEHAVIORS_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, ts, received_at FROM user_behavior
"""

LATEST_ITEM_PER_USER_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key, CAST(item_id AS VARCHAR) AS value
FROM user_behavior
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, item_id DESC) = 1
"""

LATE_BEHAVIOR_ROWS_SQL = """
WITH per_arrival AS (
  SELECT received_at, max(ts) AS top_ts FROM user_behavior GROUP BY received_at
), marks AS (
  SELECT received_at,
         max(top_ts) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM per_arrival
)
SELECT b.user_id, b.item_id, b.behavior, b.ts, b.received_at, m.high_ts, m.high_ts - b.ts AS lateness_s
FROM user_behavior b JOIN marks m ON b.received_at = m.received_at
WHERE b.ts < m.high_ts
"""
