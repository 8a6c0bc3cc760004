import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequence import adjacent_pairs
from eventlens.operators.topn import top_n
from eventlens.operators.windows import duration_seconds, sliding_agg, sliding_counts, windowed_agg


def test_duration_seconds():
    assert duration_seconds("5 minutes") == 300
    assert duration_seconds("1 hour") == 3600
    assert duration_seconds("600 seconds") == 600
    assert duration_seconds("1 day") == 86400
    assert duration_seconds("1.5 hours") is None


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("10 minutes", "3 minutes"),
                                        ("600 seconds", "20 seconds")])
def test_pane_counts_equal_direct_expansion(spark, size, slide):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3, None]), 1_772_409_600 + rng.randrange(-7200, 7200)) for _ in range(3000)]
    rows += [(1, 1_772_409_600)] * 50 + [(None, 1_772_409_599)]      # a hot key, a null key, a boundary
    df = spark.createDataFrame(rows, "k int, ts bigint").withColumn("t", F.timestamp_seconds("ts"))
    def rows_of(frame):
        return sorted(((r[0], -1 if r[1] is None else r[1], r[2]) for r in frame.collect()))
    got = rows_of(sliding_counts(df, "t", ["k"], size, slide, "n"))
    by_struct = (df.groupBy(F.window("t", size, slide).alias("w"), "k").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.unix_millis("w.end").alias("window_end_ms"), "k", "n"))
    want = rows_of(by_struct)
    assert rows_of(windowed_agg(df, "t", ["k"], [F.count(F.lit(1)).alias("n")], size, slide)
                   .select("window_end_ms", "k", "n")) == want
    assert got == want


def test_windows_by_stretch_equal_windows_by_pane(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, None]), rng.randrange(-9_000_000, 9_000_000), rng.choice(["a", "b", None]))
            for _ in range(1000)]
    # a busy key, a border between stretches, no time, and times at the ends of 64 bits
    rows += [(1, 3_600_000, "c")] * 50 + [(1, 3_599_999, "d"), (2, None, "e"), (2, 2 ** 63 - 1, "f"),
                                         (2, 2 ** 63 - 700_000, "g"), (3, 700_000 - 2 ** 63, "h")]
    df = spark.createDataFrame(rows, "k int, ms bigint, tag string")
    aggs = {"n": (F.sum, F.lit(1).cast("bigint")), "first": (F.min, F.struct("ms", "tag"))}
    want = sliding_agg(df, "ms", ["k"], aggs, "600 seconds", "20 seconds")
    got = sliding_agg(df, "ms", ["k"], aggs, "600 seconds", "20 seconds", by_stretch=True)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_top_n_keeps_first_n_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 9), (2, "z", 1)], "g int, k string, v int")
    got = sorted(tuple(r) for r in top_n(df, ["g"], [F.desc("v"), F.asc("k")], 2)
                 .select("g", "k", "rnk").collect())
    assert got == [(1, "a", 2), (1, "c", 1), (2, "z", 1)]
    with pytest.raises(ValueError):
        top_n(df, ["g"], [F.desc("v")], 0)


def test_adjacent_pairs_match_a_sorted_scan(spark):
    rng = random.Random(11)
    rows = list({(rng.randrange(3), rng.randrange(0, 500), rng.choice(["x", "y", None])) for _ in range(400)})
    df = spark.createDataFrame(rows, "u int, ts int, tag string")
    got = sorted(((r.u, tuple(r.prev), tuple(r.cur)) for r in
                  adjacent_pairs(df, ["u"], ["ts", "tag"], F.floor(F.col("ts") / 37)).collect()), key=repr)

    def key(e):
        return (e[0], e[1] is not None, e[1] or "")
    want = []
    for u in {r[0] for r in rows}:
        seq = sorted(((ts, tag) for uu, ts, tag in rows if uu == u), key=key)
        want += [(u, a, b) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want, key=repr)
