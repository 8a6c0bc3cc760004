import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from eventlens.plans import behavior as B
from eventlens.plans import behavior_log_sql, orders as O
from eventlens.sinks.keyvalue import write_hash_entries, write_key_values
from eventlens.sinks.tables import read_batches
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.streaming import behavior as SB
from eventlens.streaming import clicks as SC
from eventlens.streaming import ingest as SI
from eventlens.streaming import orders as SO
from eventlens.streaming.runner import rows_dropped_by_watermark, start_to_files, wait
from eventlens.functions.time import window_end_ms
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def _run_dir():
    return tempfile.mkdtemp(prefix="eventlens-stream-test-")


def test_late_rows_count_only_in_open_windows(spark):
    run = _run_dir()
    src = f"{run}/src"
    batches = [[(101, "a")], [(125, "a")], [(126, "a")], [(115, "part"), (102, "gone")], [(900, "z")]]
    for rows in batches:
        _land(spark.createDataFrame(rows, "t long, k string"), src)
    stream = (spark.readStream.schema("t long, k string").option("maxFilesPerTrigger", "1").parquet(src)
              .withColumn("et", F.timestamp_seconds("t")).withWatermark("et", "0 seconds")
              .groupBy(F.window("et", "20 seconds", "10 seconds").alias("window"), "k").count()
              .select("k", (window_end_ms("window") / 1000).cast("long").alias("end"), "count"))
    q = wait(start_to_files(stream, f"{run}/out", f"{run}/ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [("a", 110, 1), ("a", 120, 1), ("a", 130, 2), ("a", 140, 2), ("part", 130, 1)]
    assert rows_dropped_by_watermark(q) == 3    # "gone" in both of its windows, "part" in one


def test_restart_resumes_state(spark):
    run = _run_dir()
    src = f"{run}/src"

    def start():
        s = (spark.readStream.schema("t long").parquet(src)
             .withColumn("et", F.timestamp_seconds("t")).withWatermark("et", "0 seconds")
             .groupBy(F.window("et", "10 seconds").alias("window")).count()
             .select((window_end_ms("window") / 1000).cast("long").alias("end"), "count"))
        return start_to_files(s, f"{run}/out", f"{run}/ckpt")

    _land(spark.createDataFrame([(101,), (102,)], "t long"), src)
    wait(start())
    _land(spark.createDataFrame([(103,), (120,)], "t long"), src)
    wait(start())
    assert sorted(tuple(r) for r in spark.read.parquet(f"{run}/out").collect()) == [(110, 3)]


def _behavior_slices(spark, base, n=4):
    df = read_table(spark, base, "user_behavior")
    qs = df.select(F.percentile_approx("received_at", [i / n for i in range(1, n)], 1000)).first()[0]
    lo, parts = None, []
    for hi in list(qs) + [None]:
        p = df
        if lo is not None:
            p = p.filter(F.col("received_at") > F.lit(lo))
        if hi is not None:
            p = p.filter(F.col("received_at") <= F.lit(hi))
        parts.append(p)
        lo = hi
    return parts


def test_hot_items_stream_between_on_time_and_total(spark, small_dir):
    run = _run_dir()
    parts = _behavior_slices(spark, small_dir)
    for p in parts[:2]:
        _land(p, f"{run}/src")
    q = SB.hot_items_stream(read_table_stream(spark, f"{run}/src", "user_behavior", 1), f"{run}/out", f"{run}/ck")
    wait(q)
    for p in parts[2:]:
        _land(p, f"{run}/src")
    wait(SB.hot_items_stream(read_table_stream(spark, f"{run}/src", "user_behavior", 1), f"{run}/out", f"{run}/ck",
                             report_output=f"{run}/reports"))
    got = read_batches(spark, f"{run}/out", SB.HOT_ITEMS_SCHEMA).collect()
    reports = spark.read.option("wholetext", "false").text(f"{run}/reports").collect()
    assert sum(1 for r in reports if r.value.startswith("窗口结束时间：")) > 0
    batch = {(r.window_end_ms, r.rnk): r for r in B.hot_items_job(spark, small_dir).collect()}
    max_ts = read_table(spark, small_dir, "user_behavior").agg(F.max("ts")).first()[0]
    keys = [(r.window_end_ms, r.rnk) for r in got]
    assert len(keys) == len(set(keys)), "a window was emitted twice"
    must = {k for k in batch if k[0] <= max_ts * 1000}
    assert {k[0] for k in must} <= {k[0] for k in keys}
    totals = {(r.window_end_ms, r.item_id): r.view_count for r in B.item_view_counts(
        read_table(spark, small_dir, "user_behavior")).collect()}
    for r in got:
        assert r.view_count <= totals[(r.window_end_ms, r.item_id)]


def test_ingest_stream_is_exactly_once_across_restart(spark, odd_dir):
    run = _run_dir()
    lines = read_table(spark, odd_dir, "behavior_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    cut = names[len(names) // 2]
    first, second = lines.filter(F.col("file_name") < cut), lines.filter(F.col("file_name") >= cut)

    def run_once():
        wait(SI.ingest_behaviors_stream(read_table_stream(spark, f"{run}/src", "behavior_lines", 1),
                                        f"{run}/typed", f"{run}/rejects", f"{run}/ck"))

    _land(first, f"{run}/src")
    run_once()
    _land(second, f"{run}/src")
    _land(first.limit(50), f"{run}/src")      # a re-landed file arrives again later
    run_once()
    typed = read_batches(spark, f"{run}/typed", SI.TYPED_SCHEMA)
    want = rows_of_sql(duck(odd_dir), behavior_log_sql.INGEST_BEHAVIORS_SQL, typed.columns)
    assert_same_rows(rows_of_spark(typed), want)


def test_latest_order_table_and_blacklist_stream(spark, odd_dir):
    run = _run_dir()
    msgs = read_table(spark, odd_dir, "topic_messages")
    cut = msgs.agg(F.percentile_approx("msg_time", 0.5)).first()[0]
    _land(msgs.filter(F.col("msg_time") <= cut), f"{run}/src")
    wait(SO.latest_order_per_user_stream(read_table_stream(spark, f"{run}/src", "topic_messages", 1),
                                         f"{run}/out", f"{run}/ck"))
    _land(msgs.filter(F.col("msg_time") > cut), f"{run}/src")
    wait(SO.latest_order_per_user_stream(read_table_stream(spark, f"{run}/src", "topic_messages", 1),
                                         f"{run}/out", f"{run}/ck"))
    got = SO.read_latest_orders(spark, f"{run}/out")
    assert_same_rows(rows_of_spark(got), rows_of_spark(O.latest_order_per_user_job(spark, odd_dir), got.columns))

    clicks = read_table(spark, odd_dir, "ad_click_log")
    _land(clicks, f"{run}/clicks")
    wait(SC.ad_click_blacklist_stream(read_table_stream(spark, f"{run}/clicks", "ad_click_log"),
                                      f"{run}/bl", f"{run}/bl_ck"))
    from eventlens.plans.clicks import ad_click_blacklist
    want = {(r.day, r.user_id, r.ad_id) for r in ad_click_blacklist(clicks).collect()}
    got_bl = [tuple(r) for r in read_batches(spark, f"{run}/bl", SC.BLACKLIST_SCHEMA).collect()]
    assert len(got_bl) == len(set(got_bl)) and set(got_bl) == want


class RecordingStore:
    """A stand-in key-value client that appends every command to a file (made up for the test)."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def set(self, k, v):
        self._log(["SET", k, v])

    def hset(self, h, f, v):
        self._log(["HSET", h, f, v])

    def expire(self, h, s):
        self._log(["EXPIRE", h, s])

    def _log(self, cmd):
        with open(os.path.join(self.path, f"{os.getpid()}.log"), "a") as fh:
            fh.write(json.dumps(cmd) + "\n")

    def execute(self):
        return []


def _replay(folder):
    store = {}
    for name in os.listdir(folder):
        for line in open(os.path.join(folder, name)):
            cmd = json.loads(line)
            if cmd[0] == "SET":
                store[cmd[1]] = cmd[2]
            elif cmd[0] == "HSET":
                store.setdefault(cmd[1], {})[cmd[2]] = cmd[3]
    return store


def test_key_value_writes_are_idempotent(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="eventlens-kv-")
    pairs = B.export_key_values_job(spark, small_dir)
    write_key_values(pairs, lambda: RecordingStore(folder))
    once = _replay(folder)
    write_key_values(pairs, lambda: RecordingStore(folder))
    assert _replay(folder) == once
    assert once == {r.key: r.value for r in pairs.collect()}

    hashes = tempfile.mkdtemp(prefix="eventlens-kv-")
    entries = O.publish_leaderboard_job(spark, small_dir)
    write_hash_entries(entries, lambda: RecordingStore(hashes), ttl_s=3600)
    first = _replay(hashes)
    write_hash_entries(entries, lambda: RecordingStore(hashes), ttl_s=3600)
    assert _replay(hashes) == first
    assert sum(len(v) for v in first.values()) == entries.count()


def test_last_write_wins(spark):
    from eventlens.sinks.keyvalue import last_write_wins
    df = spark.createDataFrame([("u1", "a", 1), ("u1", "b", 3), ("u1", "c", 2), ("u2", "z", 0)],
                               "k string, v string, seq int")
    assert sorted(tuple(r) for r in last_write_wins(df, "k", "v", ["seq"]).collect()) == [("u1", "b"), ("u2", "z")]


def test_word_count_stream_on_processing_time(spark):
    from eventlens.streaming.text import WORD_COUNT_SCHEMA, windowed_word_count_stream
    run = _run_dir()
    os.makedirs(f"{run}/src")

    def leg():
        wait(windowed_word_count_stream(spark.readStream.text(f"{run}/src"), f"{run}/out", f"{run}/ck",
                                        delay="0 seconds", arrival_col=None))

    with open(f"{run}/src/a.txt", "w") as fh:
        fh.write("a b a\n\n  \n")
    leg()
    time.sleep(6)                      # the clock passes the end of the first file's window
    with open(f"{run}/src/b.txt", "w") as fh:
        fh.write("c\n")
    leg()
    rows = spark.read.schema(WORD_COUNT_SCHEMA).parquet(f"{run}/out").collect()
    first = min(r.window_end_ms for r in rows)
    assert sorted((r.word, r.word_count) for r in rows if r.window_end_ms == first) == [("", 1), ("a", 2), ("b", 1)]


def test_spender_stream_by_arrival_matches_batch_on_closed_windows(spark, small_dir):
    run = _run_dir()
    msgs = read_table(spark, small_dir, "topic_messages")
    _land(msgs, f"{run}/src")
    wait(SO.top_spenders_stream(read_table_stream(spark, f"{run}/src", "topic_messages"), f"{run}/out",
                                f"{run}/ck", by_arrival=True, delay="0 seconds", trigger={"availableNow": True}))
    got = read_batches(spark, f"{run}/out", SO.RANKED_SCHEMA)
    last = msgs.agg(F.max(F.unix_millis("msg_time"))).first()[0]
    want = O.top_spenders_by_arrival_job(spark, small_dir).filter(F.col("window_end_ms") <= last)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want, got.columns))


def _state_rows(query):
    return max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress)


def test_spender_stream_state_holds_an_order_once(spark, small_dir):
    run = _run_dir()
    _land(read_table(spark, small_dir, "topic_messages"), f"{run}/src")
    q = wait(SO.top_spenders_stream(read_table_stream(spark, f"{run}/src", "topic_messages"), f"{run}/out", f"{run}/ck",
                                    trigger={"availableNow": True}))
    assert 0 < _state_rows(q) <= O.ingest_orders_job(spark, small_dir).count()


def test_hot_items_stream_state_does_not_grow_with_the_views(spark):
    run = _run_dir()
    rows = [(user, item, 1, "pv", 1_772_409_600 + item) for user in range(5) for item in range(300)]
    views = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    _land(views.withColumn("received_at", F.timestamp_seconds("ts")), f"{run}/src")
    q = wait(SB.hot_items_stream(read_table_stream(spark, f"{run}/src", "user_behavior"), f"{run}/out", f"{run}/ck"))
    assert _state_rows(q) <= 2
