"""How people move through the shop, how many are there at once, and which accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.components import linked_groups
from eventlens.operators.sequence import adjacent_pairs
from eventlens.plans.behavior import user_sessions, views
from eventlens.sources.tables import read_table

HOUR = 3600


def category_flow(behaviors: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Where users go from each category: ``category_id, next_category_id, moves, share``.

    A view followed by one of another category within ``gap_s`` seconds is a move there; one that
    nothing follows in that time is a move to null, as the user leaves.  A user's views are ordered by time, arrival, item and
    category, an hour at a time.
    """
    order = ["ts", "received_at", "item_id", "category_id"]
    seen = views(behaviors).where("category_id is not null").select("user_id", *order).distinct()
    pairs = adjacent_pairs(seen, ["user_id"], order, F.floor(F.col("ts") / HOUR))
    stays = F.col("cur.ts") - F.col("prev.ts") <= gap_s
    moves = pairs.select(F.col("prev.category_id").alias("category_id"), F.when(stays, F.col("cur.category_id")).alias("next_category_id"))
    last = seen.groupBy("user_id").agg(F.max(F.struct(*order)).alias("e")).select("e.category_id", F.lit(None).cast("int").alias("next_category_id"))
    counts = (moves.where(~F.col("next_category_id").eqNullSafe(F.col("category_id"))).unionByName(last)
              .groupBy("category_id", "next_category_id").agg(F.count("*").alias("moves")))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("category_id")))


def peak_visitors(behaviors: DataFrame, stay_s: int = 1800) -> DataFrame:
    """The most users present at one second of each hour, and the first such second: ``window_end_ms,
    peak_users, peak_ts``.

    Every row keeps its user present for ``stay_s`` seconds.  Users are turned into stretches of presence, these into
    arrivals and departures by the second, and the number present is their running sum: over the hours, and within each
    hour from its start.
    """
    stretches = user_sessions(behaviors, stay_s).select(F.col("session_start").alias("a"), (F.col("session_end") + stay_s).alias("b"))
    hours = F.transform(F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)),
                        lambda h: F.struct((h * HOUR).alias("ts"), F.lit(0).alias("change")))
    ends = F.array(F.struct(F.col("a").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("b").alias("ts"), F.lit(-1).alias("change")))
    seconds = (stretches.select(F.inline(F.concat(hours, ends))).groupBy("ts").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("ts") / HOUR)))
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    totals = seconds.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(before, F.lit(0)).alias("_before"))
    present = seconds.join(totals, "hour").withColumn("users", F.col("_before") + F.sum("change").over(Window.partitionBy("hour").orderBy("ts")))
    peak = F.max(F.struct("users", (-F.col("ts")).alias("early")))
    return present.groupBy("hour").agg(peak.alias("p")).where("p.users > 0").select(
        ((F.col("hour") + 1) * HOUR * 1000).alias("window_end_ms"), F.col("p.users").alias("peak_users"), (-F.col("p.early")).alias("peak_ts"))


def linked_accounts(login_log: DataFrame, within_s: int = 600) -> DataFrame:
    """Accounts that logged in from one address at most ``within_s`` seconds apart, directly or through a chain of
    others: ``user_id, group_id, group_size``; ``group_id`` is the smallest account of the group.

    It is enough to link logins that follow each other at an address, since all those between two that are close
    are closer still.  So there is at most one link for each login.
    """
    logins = login_log.where(F.col("status") == "success").select("user_id", F.trim("ip").alias("ip"), "ts")
    known = logins.where("ip <> ''").distinct()
    pairs = adjacent_pairs(known, ["ip"], ["ts", "user_id"], F.floor(F.col("ts") / HOUR))
    close = pairs.where(F.col("cur.ts") - F.col("prev.ts") <= within_s).select(F.col("prev.user_id").alias("a"), F.col("cur.user_id").alias("b"))
    groups = (logins.select("user_id").distinct().join(linked_groups(close, "a", "b").withColumnRenamed("member", "user_id"), "user_id", "left")
              .select("user_id", F.coalesce("first", "user_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def category_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_flow(read_table(spark, base_dir, "user_behavior"))


def peak_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_visitors(read_table(spark, base_dir, "user_behavior"))


def linked_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_accounts(read_table(spark, base_dir, "login_log"))
