"""Jobs over the order event log (``order_log``) and payment receipts (``receipt_log``):
payment timeouts, settled orders, payment-receipt reconciliation and pay delays.

Only ``event_type`` exactly ``create`` or ``pay`` counts.  An order's creation
time is its earliest create event; it is *paid in time* when some pay event is at
most 15 minutes (900 s) after that.  Everything per order is one aggregate keyed
by ``order_id`` whose map side folds repeated rows, so a hot order costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day_from_seconds
from eventlens.sources.tables import read_table

PAY_TIMEOUT_S = 900
RECEIPT_WAIT_S = 300


def first_payment_times(order_log: DataFrame) -> DataFrame:
    """Per order with a create event: create_ts and first_pay_ts (null if never paid).

    Only fixed-width values are aggregated, so this runs as a hash aggregate.
    """
    def earliest(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("ts")))

    per = order_log.filter(F.col("event_type").isin("create", "pay")).groupBy("order_id").agg(
        earliest("create").alias("create_ts"), earliest("pay").alias("first_pay_ts"))
    return per.filter(F.col("create_ts").isNotNull())


def order_settlement(order_log: DataFrame) -> DataFrame:
    """Per order with a create event: create_ts and its first payment.

    ``_pay`` is the earliest pay event by (ts, tx_id null last, tx_id).
    """
    events = order_log.filter(F.col("event_type").isin("create", "pay"))
    is_create = F.col("event_type") == "create"
    pay = F.when(~is_create, F.struct(F.col("ts").alias("ts"), F.col("tx_id").isNull().alias("tx_null"),
                                      F.col("tx_id").alias("tx_id")))
    per = events.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("ts"))).alias("create_ts"),
        F.min(pay).alias("_pay"))
    return per.filter(F.col("create_ts").isNotNull())


def order_pay_timeout(order_log: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Orders not paid within ``timeout_s`` of creation: order_id, create_ts, first_pay_ts (null if never)."""
    first = F.col("first_pay_ts")
    return first_payment_times(order_log).filter(first.isNull() | (first > F.col("create_ts") + timeout_s))


def order_paid_in_time(order_log: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Orders paid within ``timeout_s``: order_id, create_ts, pay_ts and the settling tx_id."""
    s = order_settlement(order_log)
    first = F.col("_pay.ts")
    return (s.filter(first <= F.col("create_ts") + timeout_s)
             .select("order_id", "create_ts", first.alias("pay_ts"), F.col("_pay.tx_id").alias("tx_id")))


def pay_delay_quantiles(order_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: orders with a create and a pay event, and approximate p50/p90/p99 of
    first pay ts minus create ts.  ``percentile_approx`` keeps a bounded sketch per
    task and returns delays that occur, each within rank error n / ``accuracy``."""
    s = first_payment_times(order_log).filter(F.col("first_pay_ts").isNotNull())
    delay = F.col("first_pay_ts") - F.col("create_ts")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "order_count", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"))


def payments(order_log: DataFrame) -> DataFrame:
    """Distinct pay events with a non-empty tx_id: order_id, tx_id, pay_ts."""
    return (order_log.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                             & (F.col("tx_id") != ""))
            .select("order_id", "tx_id", F.col("ts").alias("pay_ts")).distinct())


def receipts(receipt_log: DataFrame) -> DataFrame:
    """Distinct receipts: tx_id, channel, receipt_ts."""
    return receipt_log.select("tx_id", "channel", F.col("ts").alias("receipt_ts")).distinct()


def _band_keys(keep: DataFrame, keep_ts: str, other: DataFrame, other_ts: str, wait_s: int):
    """Keys for a band join on (tx_id, time bucket of ``wait_s`` seconds).

    Rows of ``keep`` are keyed by their own bucket; rows of ``other`` are copied
    into their own and the two neighbouring buckets.  Any pair at most ``wait_s``
    apart then shares exactly one key, so the equi-join finds each matching pair
    once, an anti-join from ``keep`` is exact, and events of one tx_id that are
    far apart in time are never compared.
    """
    k = keep.withColumn("_b", F.floor(F.col(keep_ts) / wait_s))
    bucket = F.floor(F.col(other_ts) / wait_s)
    o = other.withColumn("_b", F.explode(F.sequence(bucket - 1, bucket + 1)))
    cond = ((k["tx_id"] == o["tx_id"]) & (k["_b"] == o["_b"])
            & (F.abs(k[keep_ts] - o[other_ts]) <= wait_s))
    return k, o, cond


def receipt_match(order_log: DataFrame, receipt_log: DataFrame, wait_s: int = RECEIPT_WAIT_S) -> DataFrame:
    """Every (payment, receipt) pair with equal tx_id and times at most ``wait_s`` apart.

    A band join: equi-join on (tx_id, time bucket), then the exact time condition
    on each candidate pair.
    """
    p, r, cond = _band_keys(payments(order_log), "pay_ts", receipts(receipt_log), "receipt_ts", wait_s)
    return p.join(r, cond).select(p["tx_id"], p["order_id"], p["pay_ts"], r["channel"], r["receipt_ts"])


def unmatched_pays(order_log: DataFrame, receipt_log: DataFrame, wait_s: int = RECEIPT_WAIT_S) -> DataFrame:
    """Payments without a receipt within ``wait_s``: order_id, tx_id, pay_ts."""
    p, r, cond = _band_keys(payments(order_log), "pay_ts", receipts(receipt_log), "receipt_ts", wait_s)
    return p.join(r, cond, "left_anti").select("order_id", "tx_id", "pay_ts")


def unmatched_receipts(order_log: DataFrame, receipt_log: DataFrame, wait_s: int = RECEIPT_WAIT_S) -> DataFrame:
    """Receipts without a payment within ``wait_s``: tx_id, channel, receipt_ts."""
    r, p, cond = _band_keys(receipts(receipt_log), "receipt_ts", payments(order_log), "pay_ts", wait_s)
    return r.join(p, cond, "left_anti").select("tx_id", "channel", "receipt_ts")


def payment_channel_daily(receipt_log: DataFrame) -> DataFrame:
    """Receipts and distinct transactions per UTC day and channel as stored (null is a group)."""
    return (receipt_log.groupBy(utc_day_from_seconds("ts").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("receipts"), F.count_distinct("tx_id").alias("transactions")))


# ---- jobs of (spark, base_dir) -------------------------------------------------------------

def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def _receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "receipt_log")


def order_pay_timeout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_pay_timeout(_orders(spark, base_dir))


def order_paid_in_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_paid_in_time(_orders(spark, base_dir))


def pay_delay_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_delay_quantiles(_orders(spark, base_dir))


def receipt_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_match(_orders(spark, base_dir), _receipts(spark, base_dir))


def unmatched_pays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_pays(_orders(spark, base_dir), _receipts(spark, base_dir))


def unmatched_receipts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_receipts(_orders(spark, base_dir), _receipts(spark, base_dir))


def payment_channel_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_channel_daily(_receipts(spark, base_dir))
