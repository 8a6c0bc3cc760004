import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.functions.text import line_tokens
from eventlens.plans import payments as P


def split_rule(line: str) -> list[str]:
    """The token rule stated directly: split on U+0020, drop trailing empty tokens;
    a line without a space is one token (so an empty line is one empty token)."""
    if " " not in line:
        return [line]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=["a", "b", " ", "\t", "　", "."], max_size=12), min_size=50, max_size=50))
def test_tokens_follow_the_split_rule(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", line_tokens("value").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == split_rule(line), repr(line)


def test_band_join_equals_nested_loop(spark):
    rng = random.Random(5)
    txs = ["t1", "t2", "t3", "hot"]
    pays = {(rng.randrange(1, 6), rng.choice(txs), rng.randrange(0, 3000)) for _ in range(120)}
    recs = {(rng.choice(txs), rng.choice(["card", None]), rng.randrange(-200, 3200)) for _ in range(120)}
    log = [(o, "pay", t, ts) for o, t, ts in pays]
    ol = spark.createDataFrame(log, "order_id bigint, event_type string, tx_id string, ts bigint")
    rl = spark.createDataFrame(list(recs), "tx_id string, channel string, ts bigint")

    def key(row):
        return tuple("" if v is None else v for v in row)
    want = sorted(((t, o, pts, ch, rts) for o, t, pts in pays for rt, ch, rts in recs
                   if rt == t and abs(pts - rts) <= 300), key=key)
    got = sorted((tuple(r) for r in P.receipt_match(ol, rl).collect()), key=key)
    assert got == want
    matched_pays = {(w[1], w[0], w[2]) for w in want}
    assert sorted(tuple(r) for r in P.unmatched_pays(ol, rl).collect()) == sorted(
        p for p in pays if p not in matched_pays)
    matched_recs = {(w[0], w[3], w[4]) for w in want}
    assert sorted((tuple(r) for r in P.unmatched_receipts(ol, rl).collect()), key=key) == sorted(
        (r for r in recs if r not in matched_recs), key=key)


def test_lateness_equals_brute_force_prefix_maximum(spark):
    from eventlens.operators.lateness import late_rows
    rng = random.Random(9)
    rows = [(rng.randrange(0, 40), rng.randrange(0, 100)) for _ in range(300)]
    rows += [(20, 99)] * 30 + [(21, 5)] * 10                   # a hot arrival instant and repeated rows
    df = spark.createDataFrame(rows, "arrival bigint, event bigint")
    want = []
    for a, e in rows:
        earlier = [e2 for a2, e2 in rows if a2 < a]
        if earlier and e < max(earlier) - 3:
            want.append((a, e, max(earlier)))
    for parts in (1, 3, 16):
        got = sorted(tuple(r) for r in late_rows(df, "arrival", "event", delay=3, length=parts)
                     .select("arrival", "event", "high_event").collect())
        assert got == sorted(want), parts
