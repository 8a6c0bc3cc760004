"""Reference SQL (DuckDB dialect) for the order-log and receipt jobs."""

SETTLEMENT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM order_log WHERE event_type IN ('create', 'pay')),
created AS (SELECT order_id, min(ts) AS create_ts FROM ev WHERE event_type = 'create' GROUP BY order_id),
first_pay AS (
  SELECT order_id, ts AS pay_ts, tx_id FROM ev WHERE event_type = 'pay'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, tx_id NULLS LAST) = 1
)
SELECT c.order_id, c.create_ts, f.pay_ts, f.tx_id FROM created c LEFT JOIN first_pay f USING (order_id)
"""

ORDER_PAY_TIMEOUT_SQL = """
SELECT order_id, create_ts, pay_ts AS first_pay_ts FROM (""" + SETTLEMENT_SQL + """)
WHERE pay_ts IS NULL OR pay_ts > create_ts + 900
"""

ORDER_PAID_IN_TIME_SQL = """
SELECT order_id, create_ts, pay_ts, tx_id FROM (""" + SETTLEMENT_SQL + """)
WHERE pay_ts <= create_ts + 900
"""

PAYMENTS_AND_RECEIPTS = """
WITH p AS (
  SELECT DISTINCT order_id, tx_id, ts AS pay_ts FROM order_log
  WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), r AS (SELECT DISTINCT tx_id, channel, ts AS receipt_ts FROM receipt_log)
"""

RECEIPT_MATCH_SQL = PAYMENTS_AND_RECEIPTS + """
SELECT p.tx_id, p.order_id, p.pay_ts, r.channel, r.receipt_ts
FROM p JOIN r ON p.tx_id = r.tx_id AND abs(p.pay_ts - r.receipt_ts) <= 300
"""

UNMATCHED_PAYS_SQL = PAYMENTS_AND_RECEIPTS + """
SELECT order_id, tx_id, pay_ts FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND abs(p.pay_ts - r.receipt_ts) <= 300)
"""

UNMATCHED_RECEIPTS_SQL = PAYMENTS_AND_RECEIPTS + """
SELECT tx_id, channel, receipt_ts FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE r.tx_id = p.tx_id AND abs(p.pay_ts - r.receipt_ts) <= 300)
"""

PAYMENT_CHANNEL_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, channel,
       count(*) AS receipts, count(DISTINCT tx_id) AS transactions
FROM receipt_log GROUP BY 1, 2
"""

PAY_DELAYS_SQL = """
SELECT pay_ts - create_ts AS delay FROM (""" + SETTLEMENT_SQL + """) WHERE pay_ts IS NOT NULL
"""
