"""What customers do over time: how a purchase came about, carts left behind, who comes back, and
how valuable a buyer is.

All but the scores read the behaviour log (``user_behavior``); ``behavior`` is compared exactly, and ``ts`` is
event time in epoch seconds.  Scores read the orders of the message topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day_from_seconds
from eventlens.operators.quantiles import order_statistics
from eventlens.session import stored
from eventlens.sources.orders import parse_orders
from eventlens.sources.tables import read_table

INTEREST = ("pv", "cart", "fav")


def purchase_journeys(behaviors: DataFrame) -> DataFrame:
    """For each purchase (a distinct user, item and time with ``buy``), what the user did with the item since
    their purchase of it before: ``user_id, item_id, buy_ts, pv_count, cart_count, fav_count, first_ts``.

    Rows that are equal in every column are one event; an event in the second of a purchase belongs to
    it.  Events are first counted by second, so that even a user who views one item without end has no more rows to put in
    order than there are seconds.
    """
    b = F.col("behavior")
    events = behaviors.where(b.isin(*INTEREST, "buy")).distinct()
    seconds = events.groupBy("user_id", "item_id", "ts").agg(
        *[F.count_if(b == kind).alias(f"{kind}_count") for kind in INTEREST], F.bool_or(b == "buy").alias("_bought"),
        F.min(F.when(b != "buy", F.col("ts"))).alias("first_ts"))
    onward = Window.partitionBy("user_id", "item_id").orderBy("ts").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    assigned = seconds.withColumn("buy_ts", F.min(F.when(F.col("_bought"), F.col("ts"))).over(onward)).where("buy_ts is not null")
    return assigned.groupBy("user_id", "item_id", "buy_ts").agg(
        *[F.sum(f"{kind}_count").alias(f"{kind}_count") for kind in INTEREST], F.min("first_ts").alias("first_ts"))


def abandoned_carts(behaviors: DataFrame, after_s: int = 86400) -> DataFrame:
    """Items last put in the cart at least ``after_s`` seconds ago and not bought since: ``user_id, item_id,
    last_cart_ts``.

    The present is when the newest row arrived.  A purchase in the second of the last ``cart`` row counts as since.
    """
    now = behaviors.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    last = {kind: F.max(F.when(F.col("behavior") == kind, F.col("ts"))) for kind in ("cart", "buy")}
    items = (behaviors.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id")
             .agg(last["cart"].alias("last_cart_ts"), last["buy"].alias("_last_buy")))
    due = F.col("last_cart_ts") <= now // 1_000_000 - after_s
    return items.where(due & F.coalesce(F.col("_last_buy") < F.col("last_cart_ts"), F.lit(True))).drop("_last_buy")


def user_retention(behaviors: DataFrame) -> DataFrame:
    """How many of the users first seen on a UTC day are active again so many days later: ``cohort_day,
    day_number, cohort_size, active_users, retention``.

    A user is gathered as the set of their active days, which copies of rows don't change and which is
    small however much they do.
    """
    days = behaviors.groupBy("user_id").agg(F.collect_set(utc_day_from_seconds("ts")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").cast("long").alias("day_number")).agg(
        F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_day", "day_number", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def customer_scores(orders: DataFrame, scores: int = 5) -> DataFrame:
    """Every buyer's last order, number of orders and total spend, each also as a score from 1 to ``scores``.

    A score tells which fifth of the buyers have strictly smaller values: ``1 + floor(scores * smaller / buyers)``.
    It changes only at ``scores - 1`` values, the order statistics at those fifths, so buyers are compared with
    these few instead of being ranked against each other, and equal values score alike.
    """
    buyers = stored(orders.groupBy("user_id").agg(F.max("ts_ms").alias("last_order_ms"), F.count("*").alias("order_count"),
                                                  F.sum("price").alias("total_spend")), "buyers")
    n = buyers.count()
    ranks = [-(-k * n // scores) for k in range(1, scores)]
    for name, column in (("recency", "last_order_ms"), ("frequency", "order_count"), ("monetary", "total_spend")):
        steps = order_statistics(buyers, column, ranks) if n else []
        score = sum((F.when(F.col(column) > F.lit(step), 1).otherwise(0) for step in steps), F.lit(1))
        buyers = buyers.withColumn(f"{name}_score", score.cast("long"))
    return buyers


def _behaviors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def purchase_journeys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_journeys(_behaviors(spark, base_dir))


def abandoned_carts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return abandoned_carts(_behaviors(spark, base_dir))


def user_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(_behaviors(spark, base_dir))


def customer_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_scores(parse_orders(read_table(spark, base_dir, "topic_messages")))
