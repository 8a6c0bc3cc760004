"""Reference SQL (DuckDB dialect) for the customer jobs, the baskets and guessed logins."""

from eventlens.plans.orders_sql import ORDERS_SQL

BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, CAST(floor(ts / 86400) AS BIGINT) AS day, item_id FROM user_behavior WHERE behavior = 'buy'
), p AS (
  SELECT x.item_id, y.item_id AS other_item_id, count(*) AS basket_count
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY basket_count DESC, other_item_id) AS rnk FROM p
)
SELECT item_id, rnk, other_item_id, basket_count, basket_count / (SELECT count(*) FROM b WHERE b.item_id = r.item_id) AS share
FROM r WHERE rnk <= 10
"""

PURCHASE_JOURNEYS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
p AS (
  SELECT user_id, item_id, ts AS buy_ts, lag(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts) AS before
  FROM (SELECT DISTINCT user_id, item_id, ts FROM e WHERE behavior = 'buy')
)
SELECT p.user_id, p.item_id, p.buy_ts, count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count, count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       min(e.ts) AS first_ts
FROM p LEFT JOIN e ON e.user_id = p.user_id AND e.item_id = p.item_id AND e.behavior <> 'buy' AND e.ts <= p.buy_ts
  AND (p.before IS NULL OR e.ts > p.before)
GROUP BY ALL
"""

ABANDONED_CARTS_SQL = """
WITH c AS (SELECT user_id, item_id, max(ts) AS last_cart_ts FROM user_behavior WHERE behavior = 'cart' GROUP BY ALL)
SELECT * FROM c
WHERE to_timestamp(last_cart_ts + 86400) <= (SELECT max(received_at) FROM user_behavior)
  AND NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                  AND b.behavior = 'buy' AND b.ts >= c.last_cart_ts)
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS BIGINT) AS day_number, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM a JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

CUSTOMER_SCORES_SQL = """
WITH u AS (
  SELECT user_id, max(ts_ms) AS last_order_ms, count(*) AS order_count, sum(price) AS total_spend
  FROM (""" + ORDERS_SQL + """) GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_ms) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS monetary_score
FROM u
"""

GUESSED_LOGINS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, status, ip FROM login_log WHERE status IN ('success', 'fail')),
r AS (
  SELECT *, coalesce(count(*) FILTER (WHERE status = 'success') OVER (
    PARTITION BY user_id ORDER BY ts, status, ip NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM e
)
SELECT user_id, max(ts) FILTER (WHERE status = 'success') AS success_ts, max(ip) FILTER (WHERE status = 'success') AS success_ip,
       count(*) FILTER (WHERE status = 'fail') AS fail_count, min(ts) FILTER (WHERE status = 'fail') AS first_fail_ts,
       max(ts) FILTER (WHERE status = 'fail') AS last_fail_ts
FROM r GROUP BY user_id, run HAVING fail_count >= 3 AND success_ts IS NOT NULL
"""
