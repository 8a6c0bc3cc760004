"""Jobs over the ad click log (``ad_click_log``): clicks per province, the click-fraud
blacklist, capped counts and approximate reach per ad.

A (day, user_id, ad_id) is *blacklisted* once it has 100 clicks in a UTC day.
Counting towards the threshold first folds clicks into one row per second (a
day has at most 86,400), so even a user who clicks one ad millions of times is
ranked over a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.distinct import distinct_estimate
from eventlens.functions.time import millis_from_seconds, utc_day_from_seconds
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_table

CLICK_LIMIT = 100
GROUP = ["day", "user_id", "ad_id"]


def ad_clicks_by_province(clicks: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Clicks per sliding window and province as stored (null is its own group)."""
    return sliding_counts(clicks, millis_from_seconds("ts"), ["province"], size, slide, "click_count")


def ad_click_blacklist(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Blacklisted (day, user_id, ad_id) with their click_count and reached_ts, the ts
    of the ``limit``-th click in time order."""
    per_second = (clicks.groupBy(utc_day_from_seconds("ts").alias("day"), "user_id", "ad_id", "ts")
                  .agg(F.count(F.lit(1)).alias("n")))
    running = F.sum("n").over(Window.partitionBy(*GROUP).orderBy("ts")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_group = (per_second.withColumn("_run", running).groupBy(*GROUP)
                 .agg(F.max("_run").alias("click_count"),
                      F.min(F.when(F.col("_run") >= limit, F.col("ts"))).alias("reached_ts")))
    return per_group.filter(F.col("click_count") >= limit)


def capped_clicks(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks folded to (day, user_id, ad_id, ts, province, city) with ``kept``, how many of
    them survive when each (day, user_id, ad_id) keeps only its first ``limit`` clicks
    ordered by (ts, province, city), nulls first.  Rows with nothing kept are dropped."""
    folded = (clicks.groupBy(utc_day_from_seconds("ts").alias("day"), "user_id", "ad_id",
                             "ts", "province", "city")
              .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy(*GROUP)
         .orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("province"), F.asc_nulls_first("city"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum("n").over(w) - F.col("n")
    kept = F.greatest(F.lit(0), F.least(F.col("n"), F.lit(limit) - before))
    return folded.withColumn("kept", kept).filter(F.col("kept") > 0)


def ad_clicks_filtered_by_province(clicks: DataFrame, limit: int = CLICK_LIMIT, size: str = "1 hour",
                                   slide: str = "5 minutes") -> DataFrame:
    """Clicks per sliding window and province after capping each user's clicks on an ad
    at ``limit`` per day."""
    kept = capped_clicks(clicks, limit)
    return sliding_counts(kept, millis_from_seconds("ts"), ["province"], size, slide, "click_count",
                          weight="kept")


def ad_unique_users_approx(clicks: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct clicking users per UTC day and ad."""
    return (clicks.groupBy(utc_day_from_seconds("ts").alias("day"), "ad_id")
            .agg(distinct_estimate("user_id").alias("users_estimate")))


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_log")


def ad_clicks_by_province_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_clicks_by_province(_clicks(spark, base_dir))


def ad_click_blacklist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_click_blacklist(_clicks(spark, base_dir))


def ad_clicks_filtered_by_province_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_clicks_filtered_by_province(_clicks(spark, base_dir))


def ad_unique_users_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_unique_users_approx(_clicks(spark, base_dir))
