"""Payment timeouts and payment-receipt reconciliation on arriving logs.

Both are stream-stream joins with watermarks, so Spark itself holds the waiting
rows in its state store and releases the unmatched ones exactly when their wait
is over:

* Timeouts: creates left-outer-joined with pays of the same order within
  [create - delay, create + 15 min].  A create with no such pay comes out, once,
  when the pay side's watermark passes create + 15 min.
* Reconciliation: pays full-outer-joined with receipts on tx_id within +-5 min.
  Matches come out as they meet; an unmatched pay or receipt comes out once the
  other side's watermark passes its 5-minute wait.  ``status`` tells the three
  kinds apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import event_time_from_seconds
from eventlens.streaming.runner import start_to_files

TIMEOUT_SCHEMA = "order_id bigint, create_ts bigint, deadline_ts bigint"
RECONCILE_SCHEMA = ("status string, tx_id string, order_id bigint, pay_ts bigint, channel string, "
                    "receipt_ts bigint")


def order_pay_timeout_stream(order_log: DataFrame, output: str, checkpoint: str, timeout_s: int = 900,
                             delay: str = "1 minute", early: str = "1 hour",
                             trigger: dict | None = None) -> StreamingQuery:
    """Report each order that isn't paid in time, once its wait has passed.

    Payments stamped up to ``early`` before their order still settle it; that long, unmatched
    payments are kept.
    """
    events = order_log.withColumn("event_time", event_time_from_seconds("ts"))
    creates = (events.filter(F.col("event_type") == "create")
               .withWatermark("event_time", delay)
               .dropDuplicatesWithinWatermark(["order_id"])
               .select("order_id", F.col("ts").alias("create_ts"), F.col("event_time").alias("create_time")))
    pays = (events.filter(F.col("event_type") == "pay").withWatermark("event_time", delay)
            .select(F.col("order_id").alias("pay_order_id"), F.col("event_time").alias("pay_time")))
    cond = F.expr(f"""pay_order_id = order_id AND pay_time >= create_time - INTERVAL {early}
                      AND pay_time <= create_time + INTERVAL {timeout_s} SECONDS""")
    timed_out = (creates.join(pays, cond, "leftOuter").filter(F.col("pay_order_id").isNull())
                 .select("order_id", "create_ts", (F.col("create_ts") + timeout_s).alias("deadline_ts")))
    return start_to_files(timed_out, output, checkpoint, trigger=trigger)


def receipt_match_stream(order_log: DataFrame, receipt_log: DataFrame, output: str, checkpoint: str,
                         wait_s: int = 300, delay: str = "1 minute",
                         trigger: dict | None = None) -> StreamingQuery:
    pays = (order_log.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .withColumn("pay_time", event_time_from_seconds("ts")).withWatermark("pay_time", delay)
            .dropDuplicatesWithinWatermark(["order_id", "tx_id", "ts"])
            .select("order_id", F.col("tx_id").alias("pay_tx"), F.col("ts").alias("pay_ts"), "pay_time"))
    receipts = (receipt_log.withColumn("receipt_time", event_time_from_seconds("ts"))
                .withWatermark("receipt_time", delay)
                .dropDuplicatesWithinWatermark(["tx_id", "channel", "ts"])
                .select(F.col("tx_id").alias("receipt_tx"), "channel", F.col("ts").alias("receipt_ts"),
                        "receipt_time"))
    cond = F.expr(f"""pay_tx = receipt_tx
                      AND receipt_time >= pay_time - INTERVAL {wait_s} SECONDS
                      AND receipt_time <= pay_time + INTERVAL {wait_s} SECONDS""")
    joined = pays.join(receipts, cond, "fullOuter")
    status = (F.when(F.col("pay_tx").isNull(), F.lit("receipt_unmatched"))
               .when(F.col("receipt_tx").isNull(), F.lit("pay_unmatched")).otherwise(F.lit("matched")))
    out = joined.select(status.alias("status"), F.coalesce("pay_tx", "receipt_tx").alias("tx_id"),
                        "order_id", "pay_ts", "channel", "receipt_ts")
    return start_to_files(out, output, checkpoint, trigger=trigger)
