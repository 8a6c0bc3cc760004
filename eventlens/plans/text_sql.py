"""Reference SQL (DuckDB dialect) for the text-feed jobs.

Tokens: ``string_split`` on a single space keeps every empty token, so trailing
empties are removed by splitting the line with its trailing spaces cut off; a
non-empty line of only spaces has no tokens.
"""

TOKENS_SQL = """
SELECT file_name, line_no, received_at, unnest(
  CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM text_lines
"""

WINDOWED_WORD_COUNT_SQL = """
SELECT (CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) + 1) * 5000 AS window_end_ms,
       word, count(*) AS word_count
FROM (""" + TOKENS_SQL + """) GROUP BY 1, 2
"""

TOP_WORDS_PER_WINDOW_SQL = """
WITH c AS (
  SELECT (CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) + 1) * 60000 AS window_end_ms,
         word, count(*) AS word_count
  FROM (""" + TOKENS_SQL + """) WHERE word <> '' GROUP BY 1, 2
)
SELECT window_end_ms, word, word_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY word_count DESC, word) AS rnk
FROM c QUALIFY rnk <= 10
"""

WORD_TOTALS_SQL = """
SELECT word, count(*) AS word_count, count(DISTINCT (file_name, line_no)) AS line_count
FROM (""" + TOKENS_SQL + """) GROUP BY word
"""

LINE_MESSAGES_SQL = """
SELECT file_name, line_no, received_at AS event_time, value FROM text_lines
"""
