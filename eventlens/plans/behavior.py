"""Jobs over the behaviour log (``user_behavior``).

A *view* is a row whose ``behavior`` is exactly ``pv``: case and spaces matter,
so ``PV`` and ``pv `` are not views and null never is.  ``ts`` is event time in
epoch seconds.  Windows are epoch-aligned and half-open and are named by their
exclusive end in epoch milliseconds (``window_end_ms``).  Repeated and late rows
count like any other in the batch jobs; the streaming versions live in
``eventlens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.distinct import distinct_estimate
from eventlens.functions.time import millis_from_seconds, utc_day_from_seconds
from eventlens.operators.lateness import late_rows
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_counts, windowed_agg
from eventlens.sinks.keyvalue import write_key_values
from eventlens.sources.tables import read_table

VIEW = "pv"
FUNNEL = ("pv", "cart", "fav", "buy")

# Header and footer of the printed hot-items report: 21 hyphens, the label
# "window end time：" in Chinese (full-width colon), and 23 hyphens.
REPORT_HEAD = "---------------------"
REPORT_LABEL = "窗口结束时间："
REPORT_FOOT = "-----------------------"


def views(behaviors: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``."""
    return behaviors.filter(F.col("behavior") == VIEW)


def item_view_counts(behaviors: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Views per item and sliding window: ``window_end_ms, item_id, view_count``."""
    return sliding_counts(views(behaviors), millis_from_seconds("ts"), ["item_id"], size, slide,
                          "view_count")


def hot_items(behaviors: DataFrame, n: int = 5, size: str = "1 hour",
              slide: str = "5 minutes") -> DataFrame:
    """Per sliding window the ``n`` most viewed items, ties to the smaller item_id.

    Columns: window_end_ms, item_id, view_count, rnk.
    """
    counts = item_view_counts(behaviors, size, slide)
    ranked = top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_end_ms", "item_id", "view_count", "rnk")


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One printable text block per window from hot-item rankings.

    The block is the head line, the label with the window end, one
    ``No <rnk>:<item_id>,<view_count>`` line per ranked item in rank order, and
    the foot line without a final line feed.  Each window holds at most N ranked
    rows, so gathering them per window is bounded.
    """
    per_window = ranked.groupBy("window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "item_id", "view_count"))).alias("rows"))
    body = F.array_join(F.transform("rows", lambda r: F.format_string(
        "No %d:%d,%d\n", r["rnk"], r["item_id"], r["view_count"])), "")
    report = F.concat(F.lit(REPORT_HEAD + "\n" + REPORT_LABEL),
                      F.col("window_end_ms").cast("string"), F.lit("\n"), body, F.lit(REPORT_FOOT))
    return per_window.select("window_end_ms", report.alias("report"))


def hot_items_per_category(behaviors: DataFrame, n: int = 3, size: str = "1 hour",
                           slide: str = "5 minutes") -> DataFrame:
    """Per window and category the ``n`` most viewed items; views without a category are left out."""
    counts = sliding_counts(views(behaviors).filter(F.col("category_id").isNotNull()),
                            millis_from_seconds("ts"), ["category_id", "item_id"], size, slide,
                            "view_count")
    ranked = top_n(counts, ["window_end_ms", "category_id"],
                   [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_end_ms", "category_id", "item_id", "view_count", "rnk")


def hot_categories(behaviors: DataFrame, n: int = 5, size: str = "1 hour",
                   slide: str = "5 minutes") -> DataFrame:
    """Per sliding window the ``n`` most viewed categories, ties to the smaller category_id."""
    counts = sliding_counts(views(behaviors).filter(F.col("category_id").isNotNull()),
                            millis_from_seconds("ts"), ["category_id"], size, slide, "view_count")
    ranked = top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("category_id")], n)
    return ranked.select("window_end_ms", "category_id", "view_count", "rnk")


def page_views_per_hour(behaviors: DataFrame, size: str = "1 hour") -> DataFrame:
    """Views per tumbling window: window_end_ms, pv_count."""
    return windowed_agg(views(behaviors), millis_from_seconds("ts"), [],
                        [F.count(F.lit(1)).alias("pv_count")], size).drop("window")


def unique_visitors_per_hour(behaviors: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct viewing users per tumbling window: window_end_ms, uv."""
    return windowed_agg(views(behaviors), millis_from_seconds("ts"), [],
                        [F.count_distinct("user_id").alias("uv")], size).drop("window")


def unique_visitors_approx(behaviors: DataFrame, size: str = "1 hour") -> DataFrame:
    """Estimate of distinct viewers per window, from a sketch of bounded size per window.

    Estimates stay well inside 5% of the exact count, and repeated rows don't change them.
    """
    return windowed_agg(views(behaviors), millis_from_seconds("ts"), [],
                        [distinct_estimate("user_id").alias("uv_estimate")],
                        size).drop("window")


def behavior_mix_per_hour(behaviors: DataFrame, size: str = "1 hour") -> DataFrame:
    """Rows per stored behaviour value (null and dirty spellings included) per window."""
    return windowed_agg(behaviors, millis_from_seconds("ts"), ["behavior"],
                        [F.count(F.lit(1)).alias("event_count")], size).drop("window")


def item_conversion(behaviors: DataFrame) -> DataFrame:
    """Daily per-item funnel: pv, cart, fav and buy counts and buy_count / pv_count."""
    b = F.col("behavior")
    daily = (behaviors.filter(b.isin(*FUNNEL))
             .groupBy(utc_day_from_seconds("ts").alias("day"), "item_id")
             .agg(F.count_if(b == "pv").alias("pv_count"),
                  F.count_if(b == "cart").alias("cart_count"),
                  F.count_if(b == "fav").alias("fav_count"),
                  F.count_if(b == "buy").alias("buy_count")))
    rate = F.when(F.col("pv_count") > 0, F.col("buy_count") / F.col("pv_count"))
    return daily.withColumn("buy_rate", rate.cast("double"))


def category_conversion(behaviors: DataFrame) -> DataFrame:
    """Daily per-category funnel: pv, cart, fav and buy counts and buy_count / pv_count.

    Rows without a category are left out; like ``item_conversion`` only the four
    exact behaviour spellings count.
    """
    b = F.col("behavior")
    daily = (behaviors.filter(b.isin(*FUNNEL) & F.col("category_id").isNotNull())
             .groupBy(utc_day_from_seconds("ts").alias("day"), "category_id")
             .agg(F.count_if(b == "pv").alias("pv_count"),
                  F.count_if(b == "cart").alias("cart_count"),
                  F.count_if(b == "fav").alias("fav_count"),
                  F.count_if(b == "buy").alias("buy_count")))
    rate = F.when(F.col("pv_count") > 0, F.col("buy_count") / F.col("pv_count"))
    return daily.withColumn("buy_rate", rate.cast("double"))


def user_daily_activity(behaviors: DataFrame) -> DataFrame:
    """Per user and UTC day: actions, distinct items, first and last event time."""
    return (behaviors.groupBy(utc_day_from_seconds("ts").alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("item_id").alias("distinct_items"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def top_buyers_per_day(behaviors: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day the ``n`` users with most ``buy`` rows, ties to the smaller user_id."""
    counts = (behaviors.filter(F.col("behavior") == "buy")
              .groupBy(utc_day_from_seconds("ts").alias("day"), "user_id")
              .agg(F.count(F.lit(1)).alias("buy_count")))
    ranked = top_n(counts, ["day"], [F.desc("buy_count"), F.asc("user_id")], n)
    return ranked.select("day", "user_id", "buy_count", "rnk")


def user_sessions(behaviors: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per user, activity sessions: a new session starts when an event comes more than
    ``gap_s`` seconds after the user's previous event (any behaviour).

    Columns: user_id, session_start, session_end, duration_s, event_count, pv_count, buy_count.

    Events are first folded into one row per (user, slot of ``gap_s`` seconds)
    holding the slot's first and last time and counts.  Events within one slot
    are less than ``gap_s`` apart, so no session break falls inside a slot, and
    sessionising the slot rows (a break where a slot starts more than ``gap_s``
    after the previous slot ends) gives exactly the sessions of the events.  A
    user then has at most one row per ``gap_s`` of time, however many events it
    has, so the per-user ordering runs over a bounded number of rows.
    """
    b = F.col("behavior")
    slots = (behaviors.groupBy("user_id", F.floor(F.col("ts") / gap_s).alias("_slot"))
             .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                  F.count(F.lit(1)).alias("_n"), F.count_if(b == "pv").alias("_pv"),
                  F.count_if(b == "buy").alias("_buy")))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    starts = F.when(F.col("_first") - F.lag("_last").over(by_time) <= gap_s, 0).otherwise(1)
    numbered = slots.withColumn("_session", F.sum(starts).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("event_count"), F.sum("_pv").alias("pv_count"),
                 F.sum("_buy").alias("buy_count"))
            .select("user_id", "session_start", "session_end",
                    (F.col("session_end") - F.col("session_start")).alias("duration_s"),
                    "event_count", "pv_count", "buy_count"))


def dedup_behaviors(behaviors: DataFrame) -> DataFrame:
    """Exact repeated rows removed (nulls equal); copies collapse in the map-side partial aggregate."""
    return behaviors.distinct()


def latest_item_per_user(behaviors: DataFrame) -> DataFrame:
    """Key/value pairs: user_id -> item_id of the user's newest received row (ties to larger item)."""
    latest = behaviors.groupBy("user_id").agg(
        F.max(F.struct("received_at", "item_id")).getField("item_id").alias("item_id"))
    return latest.select(F.col("user_id").cast("string").alias("key"),
                         F.col("item_id").cast("string").alias("value"))


def export_latest_items(behaviors: DataFrame, client_factory) -> None:
    """Publish user -> latest item pairs to a key-value store (``SET``; one write per key,
    so the newest value wins and a rerun writes the same values)."""
    write_key_values(latest_item_per_user(behaviors), client_factory)


def late_behavior_rows(behaviors: DataFrame) -> DataFrame:
    """Rows whose ``ts`` is below the greatest ``ts`` of rows received strictly earlier.

    Columns: user_id, item_id, behavior, ts, received_at, high_ts, lateness_s.
    """
    late = late_rows(behaviors, "received_at", "ts")
    return late.select("user_id", "item_id", "behavior", "ts", "received_at",
                       F.col("high_event").alias("high_ts"),
                       (F.col("high_event") - F.col("ts")).alias("lateness_s"))


# ---- jobs of (spark, base_dir) -------------------------------------------------------------

def _behaviors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def hot_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items(_behaviors(spark, base_dir))


def hot_items_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_report(hot_items(_behaviors(spark, base_dir)))


def hot_items_per_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_per_category(_behaviors(spark, base_dir))


def hot_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_categories(_behaviors(spark, base_dir))


def page_views_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views_per_hour(_behaviors(spark, base_dir))


def unique_visitors_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visitors_per_hour(_behaviors(spark, base_dir))


def unique_visitors_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visitors_approx(_behaviors(spark, base_dir))


def behavior_mix_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior_mix_per_hour(_behaviors(spark, base_dir))


def item_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_conversion(_behaviors(spark, base_dir))


def category_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_conversion(_behaviors(spark, base_dir))


def user_daily_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_daily_activity(_behaviors(spark, base_dir))


def top_buyers_per_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_buyers_per_day(_behaviors(spark, base_dir))


def user_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_sessions(_behaviors(spark, base_dir))


def dedup_behaviors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_behaviors(_behaviors(spark, base_dir))


def export_key_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_item_per_user(_behaviors(spark, base_dir))


def late_rows_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_behavior_rows(_behaviors(spark, base_dir))


def category_unique_users_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_unique_users_approx(_behaviors(spark, base_dir))


def category_unique_users_approx(behaviors: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day and category (any behaviour)."""
    return (behaviors.filter(F.col("category_id").isNotNull())
            .groupBy(utc_day_from_seconds("ts").alias("day"), "category_id")
            .agg(distinct_estimate("user_id").alias("users_estimate")))
