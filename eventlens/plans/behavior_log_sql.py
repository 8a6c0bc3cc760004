"""Reference SQL (DuckDB dialect) for the raw behaviour-line jobs.

DuckDB's ``regexp_full_match`` must match the whole field, so a trailing carriage
return or space fails it, as the definition requires.
"""

PARSED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM behavior_lines
), f AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS p FROM lines
), typed AS (
  SELECT file_name, line_no, value, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS category_id,
         p[4] AS behavior,
         CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ts
  FROM f
)
SELECT *, CASE WHEN n < 5 THEN 'too_few_fields'
               WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR ts IS NULL
               THEN 'bad_number' END AS reason
FROM typed
"""

INGEST_BEHAVIORS_SQL = """
SELECT file_name, line_no, user_id, item_id, category_id, behavior, ts
FROM (""" + PARSED_LINES_SQL + """) WHERE reason IS NULL
"""

BEHAVIOR_REJECTS_SQL = """
SELECT file_name, line_no, value, reason FROM (""" + PARSED_LINES_SQL + """) WHERE reason IS NOT NULL
"""

HOT_ITEMS_FROM_LOG_SQL = """
WITH v AS (""" + INGEST_BEHAVIORS_SQL + """),
hits AS (
  SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) + i) * 300000 AS window_end_ms
  FROM v, range(1, 13) AS r(i) WHERE behavior = 'pv'
), counts AS (
  SELECT window_end_ms, item_id, count(*) AS view_count FROM hits GROUP BY ALL
)
SELECT window_end_ms, item_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rnk
FROM counts QUALIFY rnk <= 5
"""

REPAIR_BEHAVIORS_SQL = """
WITH t AS (""" + PARSED_LINES_SQL + """),
c AS (SELECT item_id, min(category_id) AS category FROM t WHERE reason IS NULL GROUP BY item_id HAVING min(category_id) = max(category_id)),
b AS (
  SELECT file_name, line_no, list_transform(string_split(value, ',')[1:5], lambda f: trim(f, E' \\t\\r\\n"')) AS p
  FROM t WHERE reason IS NOT NULL AND n >= 5
), r AS (
  SELECT file_name, line_no, p[1] AS u, p[2] AS i, p[4] AS behavior, p[5] AS s,
         CASE WHEN p[3] <> '' THEN p[3] WHEN regexp_full_match(p[2], '[+-]?[0-9]+')
              THEN (SELECT CAST(category AS VARCHAR) FROM c WHERE c.item_id = TRY_CAST(p[2] AS BIGINT)) END AS k
  FROM b
)
SELECT file_name, line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id,
       TRY_CAST(k AS INTEGER) AS category_id, behavior, TRY_CAST(s AS BIGINT) AS ts
FROM r
WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(i, '[+-]?[0-9]+') AND regexp_full_match(k, '[+-]?[0-9]+')
  AND regexp_full_match(s, '[+-]?[0-9]+') AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
"""
