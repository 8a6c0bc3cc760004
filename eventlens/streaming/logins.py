"""Repeated-failure login alerts on an arriving login log.

Two failures in a row need each user's events in event-time order, which arrival does not guarantee.
Time is cut into slices; a slice is looked at once, when the watermark (latest event time minus ``delay``) has
passed its end.  It comes with the last ``within_s`` seconds of the slice before, so both failures of every
alert and all that lies between them are together, and nothing has to be remembered from slice to slice.
State holds the events of open slices only, each once.

Events that arrive more than ``delay`` behind the newest one may find their slice closed; they are left
out and counted in the query's progress (``eventlens.streaming.runner.rows_dropped_by_watermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import event_time_from_seconds
from eventlens.streaming.runner import start_to_files

ALERT_SCHEMA = "user_id bigint, first_fail_ts bigint, second_fail_ts bigint, first_ip string, second_ip string"


def login_fail_alert_stream(login_log: DataFrame, output: str, checkpoint: str, within_s: int = 2, slice_s: int = 10,
                            delay: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Alerts (``user_id, first_fail_ts, second_fail_ts, first_ip, second_ip``), each written once."""
    events = (login_log.filter(F.col("status").isin("success", "fail"))
              .withColumn("event_time", event_time_from_seconds("ts")).withWatermark("event_time", delay))
    early = f"{(slice_s - within_s % slice_s) % slice_s} seconds"
    window = F.window("event_time", f"{slice_s + within_s} seconds", f"{slice_s} seconds", early)
    slices = (events.groupBy(window.alias("window"), "user_id")
              .agg(F.sort_array(F.collect_set(F.struct("ts", "status", "ip"))).alias("e")).where(F.size("e") > 1))
    pairs = F.transform(F.sequence(F.lit(2), F.size("e")), lambda k: F.struct(
        F.element_at("e", k - 1).alias("prev"), F.element_at("e", k).alias("cur")))
    opened = F.unix_seconds(F.col("window.start")) + within_s
    alerts = slices.select("user_id", opened.alias("opened"), F.explode(pairs).alias("p")).where(
        (F.col("p.prev.status") == "fail") & (F.col("p.cur.status") == "fail") & (F.col("p.cur.ts") >= F.col("opened"))
        & (F.col("p.cur.ts") - F.col("p.prev.ts") <= within_s))
    found = alerts.select("user_id", F.col("p.prev.ts").alias("first_fail_ts"), F.col("p.cur.ts").alias("second_fail_ts"),
                          F.col("p.prev.ip").alias("first_ip"), F.col("p.cur.ip").alias("second_ip"))
    return start_to_files(found, output, checkpoint, trigger=trigger)
