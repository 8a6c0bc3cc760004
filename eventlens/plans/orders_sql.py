"""Reference SQL (DuckDB dialect) for the order-topic jobs.

Validation uses DuckDB's JSON type inspection: ``json_type`` reports an integer
kind only for plain integers (DOUBLE for fractions and exponents) and VARCHAR for
quoted numbers, and key paths are case-sensitive.  It names non-negative
integers UBIGINT, so both integer kinds are accepted and then range-checked.  Sliding 600 s / 20 s windows
are enumerated as ends ``(floor(ts_ms / 20000) + i) * 20000`` for i in 1..30.
"""

CLASSIFIED_ORDERS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, msg_partition, msg_offset) msg_partition, msg_offset, msg_time, value
  FROM topic_messages WHERE topic = 'orders'
), typed AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM msgs
), kinds AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(value, '$.userId') END AS k_user,
    CASE WHEN is_object THEN json_type(value, '$.timeStamp') END AS k_ts,
    CASE WHEN is_object THEN json_type(value, '$.price') END AS k_price,
    CASE WHEN is_object THEN json_type(value, '$.itemId') END AS k_item,
    CASE WHEN is_object THEN json_type(value, '$.citeName') END AS k_city
  FROM typed
)
SELECT msg_partition, msg_offset, msg_time, value,
  CASE WHEN is_object AND k_user IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) END AS user_id,
  CASE WHEN is_object AND k_item IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(value, '$.itemId') AS BIGINT) END AS item_id,
  CASE WHEN is_object AND k_city = 'VARCHAR' THEN json_extract_string(value, '$.citeName') END AS city,
  CASE WHEN is_object AND k_price IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS price,
  CASE WHEN is_object AND k_ts IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(value, '$.timeStamp') AS BIGINT) END AS ts_ms,
  CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN coalesce(k_user, 'NULL') = 'NULL' OR coalesce(k_ts, 'NULL') = 'NULL'
         OR coalesce(k_price, 'NULL') = 'NULL' THEN 'missing_field'
    WHEN k_user NOT IN ('BIGINT', 'UBIGINT') OR k_ts NOT IN ('BIGINT', 'UBIGINT')
         OR TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) IS NULL
         OR TRY_CAST(json_extract_string(value, '$.timeStamp') AS BIGINT) IS NULL
         OR k_price NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR NOT isfinite(TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE))
         OR coalesce(k_item, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
         OR (k_item IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(value, '$.itemId') AS BIGINT) IS NULL)
         OR coalesce(k_city, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_type'
  END AS reason
FROM kinds
"""

ORDERS_SQL = """
SELECT msg_partition, msg_offset, msg_time, user_id, item_id, city, price, ts_ms
FROM (""" + CLASSIFIED_ORDERS_SQL + """) WHERE reason IS NULL
"""

ORDER_REJECTS_SQL = """
SELECT msg_partition, msg_offset, value, reason FROM (""" + CLASSIFIED_ORDERS_SQL + """)
WHERE reason IS NOT NULL
"""

SPEND_PER_USER_WINDOW_SQL = """
WITH o AS (""" + ORDERS_SQL + """),
w AS (
  SELECT o.*, (CAST(floor(ts_ms / 20000) AS BIGINT) + i) * 20000 AS window_end_ms
  FROM o, range(1, 31) AS r(i)
)
SELECT window_end_ms, user_id, sum(price) AS total_price, count(*) AS order_count,
       first(item_id ORDER BY ts_ms, msg_partition, msg_offset) AS item_id,
       first(city ORDER BY ts_ms, msg_partition, msg_offset) AS city,
       min(ts_ms) AS first_ts_ms
FROM w GROUP BY window_end_ms, user_id
"""

TOP_SPENDERS_SQL = """
SELECT window_end_ms, user_id, total_price, item_id, city, first_ts_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY total_price DESC, user_id) AS rnk
FROM (""" + SPEND_PER_USER_WINDOW_SQL + """) QUALIFY rnk <= 10
"""

TOP_SPENDERS_LITERAL_ORDER_SQL = """
SELECT window_end_ms, user_id, total_price, item_id, city, first_ts_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY total_price ASC, user_id) AS rnk
FROM (""" + SPEND_PER_USER_WINDOW_SQL + """) QUALIFY rnk <= 10
"""

TOP_SPENDERS_BY_ARRIVAL_SQL = """
WITH o AS (""" + ORDERS_SQL + """),
w AS (
  SELECT o.*, (CAST(floor(epoch_ms(msg_time) / 20000) AS BIGINT) + i) * 20000 AS window_end_ms
  FROM o, range(1, 31) AS r(i)
), s AS (
  SELECT window_end_ms, user_id, sum(price) AS total_price,
         first(item_id ORDER BY msg_time, msg_partition, msg_offset) AS item_id,
         first(city ORDER BY msg_time, msg_partition, msg_offset) AS city,
         first(ts_ms ORDER BY msg_time, msg_partition, msg_offset) AS first_ts_ms
  FROM w GROUP BY window_end_ms, user_id
)
SELECT window_end_ms, user_id, total_price, item_id, city, first_ts_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY total_price DESC, user_id) AS rnk
FROM s QUALIFY rnk <= 10
"""

CITY_REVENUE_PER_WINDOW_SQL = """
SELECT (CAST(floor(ts_ms / 300000) AS BIGINT) + 1) * 300000 AS window_end_ms, city,
       sum(price) AS revenue, count(*) AS order_count
FROM (""" + ORDERS_SQL + """) GROUP BY 1, 2
"""

ITEM_REVENUE_TOP_SQL = """
WITH s AS (
  SELECT (CAST(floor(ts_ms / 3600000) AS BIGINT) + 1) * 3600000 AS window_end_ms, item_id,
         sum(price) AS revenue, count(*) AS order_count
  FROM (""" + ORDERS_SQL + """) WHERE item_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY revenue DESC, item_id) AS rnk
FROM s QUALIFY rnk <= 5
"""

DAILY_TOP_SPENDERS_SQL = """
WITH s AS (
  SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, user_id,
         sum(price) AS total_price, count(*) AS order_count
  FROM (""" + ORDERS_SQL + """) GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_price DESC, user_id) AS rnk
FROM s QUALIFY rnk <= 10
"""

LATEST_ORDER_PER_USER_SQL = """
SELECT user_id,
       last(item_id ORDER BY ts_ms, msg_partition, msg_offset) AS item_id,
       last(city ORDER BY ts_ms, msg_partition, msg_offset) AS city,
       last(price ORDER BY ts_ms, msg_partition, msg_offset) AS price,
       max(ts_ms) AS ts_ms, count(*) AS order_count
FROM (""" + ORDERS_SQL + """) GROUP BY user_id
"""

LATE_ORDERS_SQL = """
WITH o AS (""" + ORDERS_SQL + """),
per_arrival AS (SELECT msg_time, max(ts_ms) AS top_ts FROM o GROUP BY msg_time),
marks AS (
  SELECT msg_time,
         max(top_ts) OVER (ORDER BY msg_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts_ms
  FROM per_arrival
)
SELECT o.msg_partition, o.msg_offset, o.user_id, o.ts_ms, m.high_ts_ms, m.high_ts_ms - o.ts_ms AS lateness_ms
FROM o JOIN marks m ON o.msg_time = m.msg_time
WHERE o.ts_ms < m.high_ts_ms - 5000
"""

DEDUP_ORDER_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, msg_partition, msg_offset) msg_partition, msg_offset, msg_time, value
  FROM topic_messages WHERE topic = 'orders'
)
SELECT value,
       first(msg_partition ORDER BY msg_time, msg_partition, msg_offset) AS msg_partition,
       first(msg_offset ORDER BY msg_time, msg_partition, msg_offset) AS msg_offset,
       min(msg_time) AS msg_time, count(*) AS copies
FROM msgs WHERE value IS NOT NULL GROUP BY value
"""

MESSAGES_FROM_OFFSETS_SQL = """
SELECT DISTINCT ON (topic, msg_partition, msg_offset) topic, msg_partition, msg_offset, msg_time, value
FROM topic_messages
WHERE topic = 'titles' OR (topic = 'orders' AND msg_offset >= 100)
"""

TITLE_COUNTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, msg_partition, msg_offset) msg_time, value
  FROM topic_messages WHERE topic = 'titles'
)
SELECT (CAST(floor(epoch_ms(msg_time) / 60000) AS BIGINT) + 1) * 60000 AS window_end_ms,
       value AS title, count(*) AS title_count
FROM msgs WHERE value IS NOT NULL GROUP BY 1, 2
"""
