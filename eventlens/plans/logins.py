"""Jobs over the login log (``login_log``): repeated-failure alerts and failures per address.

Only ``status`` exactly ``success`` or ``fail`` counts (``FAIL`` and null do not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import millis_from_seconds
from eventlens.operators.sequence import adjacent_pairs
from eventlens.operators.windows import windowed_agg
from eventlens.sources.tables import read_table


def login_fail_alert(login_log: DataFrame, within_s: int = 2, bucket_s: int = 60) -> DataFrame:
    """Two failures in a row for a user at most ``within_s`` apart.

    Events are de-duplicated, then ordered per user by (ts, status, ip), nulls
    first; each adjacent pair of failures within the limit is one alert, so a
    run of k failures can raise k - 1 alerts.  ``bucket_s`` sizes the time slices
    that keep a busy user's history spread over many tasks: with one-minute
    slices a user's events are ordered a minute at a time, and the per-user
    summary used to pair events across slice borders has at most one row per
    active minute (1,440 a day), however many events the user has.
    """
    events = (login_log.filter(F.col("status").isin("success", "fail"))
              .select("user_id", "ts", "status", "ip").distinct())
    pairs = adjacent_pairs(events, ["user_id"], ["ts", "status", "ip"],
                           F.floor(F.col("ts") / bucket_s))
    alerts = pairs.filter((F.col("prev.status") == "fail") & (F.col("cur.status") == "fail")
                          & (F.col("cur.ts") - F.col("prev.ts") <= within_s))
    return alerts.select("user_id", F.col("prev.ts").alias("first_fail_ts"),
                         F.col("cur.ts").alias("second_fail_ts"), F.col("prev.ip").alias("first_ip"),
                         F.col("cur.ip").alias("second_ip"))


def login_fail_counts(login_log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Failures and distinct failing users per tumbling window and ip as stored."""
    fails = login_log.filter(F.col("status") == "fail")
    return windowed_agg(fails, millis_from_seconds("ts"), ["ip"],
                        [F.count(F.lit(1)).alias("fail_count"),
                         F.count_distinct("user_id").alias("users")], size).drop("window")


def guessed_logins(login_log: DataFrame, least: int = 3, slice_s: int = 3600) -> DataFrame:
    """Successful logins directly after ``least`` or more failures by the same user, however long ago those were:
    ``user_id, success_ts, success_ip, fail_count, first_fail_ts, last_fail_ts``.

    Events are de-duplicated and ordered per user by (ts, status, ip), nulls first.  A run of failures and
    the success that ends it are the events with the same number of successes before them.  That number is counted
    inside slices of ``slice_s`` seconds and moved up by the successes of the slices before, so a busy user's
    events are put in order a slice at a time, and what a run has in each slice is added up.
    """
    events = (login_log.where(F.col("status").isin("success", "fail")).select("user_id", "ts", "status", "ip").distinct()
              .withColumn("_slice", F.floor(F.col("ts") / slice_s)))
    won = F.col("status") == "success"
    by_time = Window.partitionBy("user_id", "_slice").orderBy("ts", "status", "ip").rowsBetween(Window.unboundedPreceding, -1)
    runs = (events.withColumn("_run", F.coalesce(F.count_if(won).over(by_time), F.lit(0))).groupBy("user_id", "_slice", "_run")
            .agg(F.count_if(~won).alias("fail_count"), F.min(F.when(~won, F.col("ts"))).alias("first_fail_ts"),
                 F.max(F.when(~won, F.col("ts"))).alias("last_fail_ts"), F.max(F.when(won, F.struct("ts", "ip"))).alias("_success")))
    slices = runs.groupBy("user_id", "_slice").agg(F.count("_success").alias("_successes"))
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("user_id", "_slice", F.coalesce(F.sum("_successes").over(earlier), F.lit(0)).alias("_before"))
    whole = runs.join(slices, ["user_id", "_slice"]).groupBy("user_id", (F.col("_run") + F.col("_before")).alias("_run")).agg(
        F.sum("fail_count").alias("fail_count"), F.min("first_fail_ts").alias("first_fail_ts"),
        F.max("last_fail_ts").alias("last_fail_ts"), F.max("_success").alias("_success"))
    return whole.where((F.col("fail_count") >= least) & F.col("_success").isNotNull()).select(
        "user_id", F.col("_success.ts").alias("success_ts"), F.col("_success.ip").alias("success_ip"),
        "fail_count", "first_fail_ts", "last_fail_ts")


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_log")


def login_fail_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_fail_alert(_logins(spark, base_dir))


def login_fail_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_fail_counts(_logins(spark, base_dir))


def guessed_logins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return guessed_logins(_logins(spark, base_dir))
