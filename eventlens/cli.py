"""Command line: run batch jobs over landed tables, publish their results, and start streams.

    python -m eventlens list
    python -m eventlens run hot_items --input /data/landed --output /data/out [--master local[8]]
    python -m eventlens publish publish_leaderboard --input /data/landed --redis HOST
    python -m eventlens publish publish_orders --input /data/landed --kafka HOST:9092 --topic clean
    python -m eventlens stream hot_items --input /landing/behavior --output /data/out
    python -m eventlens stream top_spenders --kafka HOST:9092 --topic orders --output /data/out

Each job writes its main result to ``<output>/<job>``; jobs with side outputs
(quarantines, blacklists, unmatched rows) write them next to it.  A stream
reads Parquet files as they arrive in a folder, or a topic, and carries on from its checkpoint
under the output when started again.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans import behavior, behavior_log, clicks, customers, logins, orders, payments, suggestions, text, traffic
from eventlens.session import build_session
from eventlens.sinks.keyvalue import redis_client_factory, write_hash_entries, write_key_values
from eventlens.sinks.tables import write_table, write_text
from eventlens.sinks.topics import write_topic
from eventlens.sources import behavior_lines as lines_src
from eventlens.sources import orders as orders_src
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.sources.topics import kafka_messages
from eventlens.streaming import behavior as behavior_streams
from eventlens.streaming import clicks as click_streams
from eventlens.streaming import ingest, runner
from eventlens.streaming import logins as login_streams
from eventlens.streaming import orders as order_streams
from eventlens.streaming import payments as payment_streams
from eventlens.streaming import text as text_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "hot_items": behavior.hot_items_job,
    "hot_items_per_category": behavior.hot_items_per_category_job,
    "hot_categories": behavior.hot_categories_job,
    "page_views_per_hour": behavior.page_views_per_hour_job,
    "unique_visitors_per_hour": behavior.unique_visitors_per_hour_job,
    "unique_visitors_approx": behavior.unique_visitors_approx_job,
    "behavior_mix_per_hour": behavior.behavior_mix_per_hour_job,
    "item_conversion": behavior.item_conversion_job,
    "category_conversion": behavior.category_conversion_job,
    "user_daily_activity": behavior.user_daily_activity_job,
    "top_buyers_per_day": behavior.top_buyers_per_day_job,
    "dedup_behaviors": behavior.dedup_behaviors_job,
    "user_sessions": behavior.user_sessions_job,
    "late_rows_report": behavior.late_rows_report_job,
    "category_unique_users_approx": behavior.category_unique_users_approx_job,
    "export_key_values": behavior.export_key_values_job,
    "recommend_items": suggestions.recommend_items_job,
    "bought_together": suggestions.bought_together_job,
    "purchase_journeys": customers.purchase_journeys_job,
    "abandoned_carts": customers.abandoned_carts_job,
    "user_retention": customers.user_retention_job,
    "customer_scores": customers.customer_scores_job,
    "guessed_logins": logins.guessed_logins_job,
    "likely_buyers": suggestions.likely_buyers_job,
    "category_flow": traffic.category_flow_job,
    "peak_visitors": traffic.peak_visitors_job,
    "linked_accounts": traffic.linked_accounts_job,
    "top_spenders": orders.top_spenders_job,
    "top_spenders_by_arrival": orders.top_spenders_by_arrival_job,
    "top_spenders_literal_order": orders.top_spenders_literal_order_job,
    "spend_per_user_window": orders.spend_per_user_window_job,
    "publish_leaderboard": orders.publish_leaderboard_job,
    "city_revenue_per_window": orders.city_revenue_per_window_job,
    "item_revenue_top": orders.item_revenue_top_job,
    "daily_top_spenders": orders.daily_top_spenders_job,
    "latest_order_per_user": orders.latest_order_per_user_job,
    "late_orders_report": orders.late_orders_report_job,
    "publish_orders": orders.publish_orders_job,
    "dedup_order_messages": orders.dedup_order_messages_job,
    "read_topic_from_offsets": orders.read_topic_from_offsets_job,
    "title_counts": orders.title_counts_job,
    "order_pay_timeout": payments.order_pay_timeout_job,
    "order_paid_in_time": payments.order_paid_in_time_job,
    "pay_delay_quantiles": payments.pay_delay_quantiles_job,
    "payment_channel_daily": payments.payment_channel_daily_job,
    "ad_clicks_by_province": clicks.ad_clicks_by_province_job,
    "ad_click_blacklist": clicks.ad_click_blacklist_job,
    "ad_unique_users_approx": clicks.ad_unique_users_approx_job,
    "login_fail_alert": logins.login_fail_alert_job,
    "login_fail_counts": logins.login_fail_counts_job,
    "windowed_word_count": text.windowed_word_count_job,
    "top_words_per_window": text.top_words_per_window_job,
    "word_totals": text.word_totals_job,
    "publish_lines": text.publish_lines_job,
}


def _ingest_behaviors(spark: SparkSession, base: str, out: str) -> None:
    parsed = lines_src.parse_lines(read_table(spark, base, "behavior_lines"))
    write_table(lines_src.valid_behaviors(parsed), f"{out}/ingest_behaviors")
    write_table(lines_src.rejected_lines(parsed), f"{out}/behavior_rejects")


def _ingest_orders(spark: SparkSession, base: str, out: str) -> None:
    classified = orders_src.classify_orders(read_table(spark, base, "topic_messages"))
    write_table(orders_src.valid_orders(classified), f"{out}/ingest_orders")
    write_table(orders_src.rejected_orders(classified), f"{out}/order_rejects")


def _receipt_match(spark: SparkSession, base: str, out: str) -> None:
    write_table(payments.receipt_match_job(spark, base), f"{out}/receipt_match")
    write_table(payments.unmatched_pays_job(spark, base), f"{out}/unmatched_pays")
    write_table(payments.unmatched_receipts_job(spark, base), f"{out}/unmatched_receipts")


def _ad_clicks_filtered(spark: SparkSession, base: str, out: str) -> None:
    write_table(clicks.ad_click_blacklist_job(spark, base), f"{out}/ad_click_blacklist")
    write_table(clicks.ad_clicks_filtered_by_province_job(spark, base), f"{out}/ad_clicks_filtered_by_province")


def _hot_items_report(spark: SparkSession, base: str, out: str) -> None:
    write_text(behavior.hot_items_report_job(spark, base), "report", f"{out}/hot_items_report",
               order_by=["window_end_ms"])


def _hot_items_from_log(spark: SparkSession, base: str, out: str) -> None:
    write_table(behavior_log.hot_items_from_log_job(spark, base), f"{out}/hot_items_from_log")
    write_table(behavior_log.behavior_rejects_job(spark, base), f"{out}/behavior_rejects")


def _repair_behaviors(spark: SparkSession, base: str, out: str) -> None:
    """The typed table with the repaired rows, and a quarantine without them."""
    parsed = lines_src.parse_lines(read_table(spark, base, "behavior_lines"))
    repaired = behavior_log.repair_behaviors_job(spark, base)
    write_table(repaired, f"{out}/repair_behaviors")
    repaired = spark.read.parquet(f"{out}/repair_behaviors")
    write_table(lines_src.valid_behaviors(parsed).unionByName(repaired), f"{out}/ingest_behaviors")
    left = lines_src.rejected_lines(parsed).join(repaired, ["file_name", "line_no"], "left_anti")
    write_table(left, f"{out}/behavior_rejects")


COMPOSITE: dict[str, Callable[[SparkSession, str, str], None]] = {
    "repair_behaviors": _repair_behaviors,
    "hot_items_from_log": _hot_items_from_log,
    "ingest_behaviors": _ingest_behaviors,
    "ingest_orders": _ingest_orders,
    "receipt_match": _receipt_match,
    "ad_clicks_filtered_by_province": _ad_clicks_filtered,
    "hot_items_report": _hot_items_report,
}


#: Results for a key-value store and how they are written there.
TO_STORE = {"export_key_values": write_key_values, "publish_leaderboard": write_hash_entries}
#: Results for a topic and the columns that become headers.
TO_TOPIC = {"publish_lines": ("file_name", "line_no", "received_at"), "publish_orders": ()}

#: Streams by name: the table whose rows they read, and how they start on (rows, output, checkpoint, trigger).
STREAMS: dict[str, tuple[str, Callable[..., StreamingQuery | list[StreamingQuery]]]] = {
    "hot_items": ("user_behavior", behavior_streams.hot_items_stream),
    "page_views": ("user_behavior", behavior_streams.page_views_stream),
    "unique_visitors": ("user_behavior", behavior_streams.unique_visitors_stream),
    "ingest_behaviors": ("behavior_lines", lambda rows, out, state, trigger: ingest.ingest_behaviors_stream(
        rows, f"{out}/typed", f"{out}/rejects", state, trigger=trigger)),
    "ingest_topic": ("topic_messages", ingest.ingest_topic),
    "top_spenders": ("topic_messages", lambda rows, out, state, trigger: order_streams.start_top_spenders(
        rows, f"{out}/ranked", f"{out}/rejects", state, trigger=trigger)),
    "latest_order_per_user": ("topic_messages", order_streams.latest_order_per_user_stream),
    "windowed_word_count": ("text_lines", text_streams.windowed_word_count_stream),
    "ad_click_blacklist": ("ad_click_log", click_streams.ad_click_blacklist_stream),
    "login_fail_alert": ("login_log", login_streams.login_fail_alert_stream),
    "order_pay_timeout": ("order_log", payment_streams.order_pay_timeout_stream),
}


def publish(spark: SparkSession, job: str, base: str, store: Callable[[], object] | None = None,
            servers: str | None = None, topic: str | None = None) -> None:
    """Send a job's result to the key-value store or the topic it is meant for."""
    result = JOBS[job](spark, base)
    if job in TO_STORE and store:
        TO_STORE[job](result, store)
    elif job in TO_TOPIC and servers and topic:
        write_topic(result, servers, topic, headers=[h for h in TO_TOPIC[job] if h in result.columns])
    else:
        raise ValueError(f"{job} is published to a {'key-value store' if job in TO_STORE else 'topic'}: say which")


def stream(spark: SparkSession, job: str, out: str, landing: str | None = None, servers: str | None = None,
           topic: str | None = None, once: bool = False) -> None:
    """Run a stream until it is stopped or, with ``once``, until it has read what is there now."""
    table, start = STREAMS[job]
    if servers and table != "topic_messages":
        raise ValueError(f"{job} reads rows of {table}, not a topic")
    rows = kafka_messages(spark, servers, [topic]) if servers else read_table_stream(spark, landing, table)
    trigger = {"availableNow": True} if once else {"processingTime": "10 seconds"}
    found = start(rows, f"{out}/{job}", f"{out}/{job}-checkpoint", trigger=trigger)
    for query in found if isinstance(found, list) else [found]:
        runner.wait(query)


def run(spark: SparkSession, job: str, base: str, out: str) -> None:
    if job in COMPOSITE:
        COMPOSITE[job](spark, base, out)
    else:
        write_table(JOBS[job](spark, base), f"{out}/{job}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    runp = sub.add_parser("run")
    runp.add_argument("job", choices=sorted({*JOBS, *COMPOSITE}))
    runp.add_argument("--input", required=True, help="folder holding <table>.parquet files")
    runp.add_argument("--output", required=True)
    runp.add_argument("--master", default=None)
    pub = sub.add_parser("publish")
    pub.add_argument("job", choices=sorted({*TO_STORE, *TO_TOPIC}))
    pub.add_argument("--input", required=True, help="folder holding <table>.parquet files")
    pub.add_argument("--redis", help="host of the key-value store")
    live = sub.add_parser("stream")
    live.add_argument("job", choices=sorted(STREAMS))
    live.add_argument("--input", help="folder in which Parquet files arrive")
    live.add_argument("--output", required=True)
    live.add_argument("--once", action="store_true", help="stop when everything there is has been read")
    for p in (pub, live):
        p.add_argument("--kafka", help="bootstrap servers")
        p.add_argument("--topic")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted({*JOBS, *COMPOSITE}):
            print(name)
        return
    spark = build_session(master=args.master)
    if args.command == "run":
        run(spark, args.job, args.input, args.output)
    elif args.command == "publish":
        publish(spark, args.job, args.input, redis_client_factory(args.redis) if args.redis else None, args.kafka, args.topic)
    else:
        stream(spark, args.job, args.output, args.input, args.kafka, args.topic, args.once)


if __name__ == "__main__":
    main()
