"""Every operator on odd input: nulls, empty and long texts, repeated rows, other columns, no rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.llm import archives, contamination, credentials, extraction, neighbours, pieces, quality, repeats, similarity, toxicity

LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, "  \t "), (4, "one"), (5, "one"), (5, "one"), (6, "two words"), (None, "two words"),
       (None, None), (7, LONG), (8, LONG), (9, "▁ \U0001F600 \x00 café"), (-3, "One")]


@pytest.fixture(scope="module")
def odd(spark):
    # columns named like those that operators make for themselves
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("chunk", "key", "found", "n_words", "component_id", "score", "label", "lang")}).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(-3, 10)] + [(None, 1, 1), (4, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_repeats(spark, odd):
    rows = repeats.remove_repeats(odd).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7].n_removed == 0 and by_id[8].n_removed == 30_000 and by_id[8].kept == ""
    assert by_id[8].repeats[0].asDict() == {"start": 0, "end": 30_000}
    assert by_id[1].n_words == by_id[2].n_words == by_id[3].n_words == 0 and by_id[5].kept == "one"
    assert repeats.remove_repeats(odd.limit(0)).count() == 0


def test_similarity(spark, odd):
    rows = similarity.similar_documents(odd).collect()
    assert len(rows) == len(ODD)
    found = {(r.doc_id, r.component_id) for r in rows}
    assert found == {(1, 1), (2, 2), (3, 3), (4, -3), (5, -3), (6, 6), (None, 6), (None, None), (7, 7), (8, 7), (9, 9), (-3, -3)}
    assert similarity.similar_documents(odd.limit(0)).count() == 0


def test_contamination(spark, odd):
    items = spark.createDataFrame([(1, "ONE"), (1, "café"), (2, None), (3, ""), (None, "words")], "item_id long, text string")
    rows = contamination.scan(odd, items).select("doc_id", "found").collect()
    hits = sorted((r.doc_id, r.found.n_hit, r.found.items, r.found.clean) for r in rows if r.found.n_hit)
    assert hits == [(-3, 1, ["1"], ""), (4, 1, ["1"], ""), (5, 1, ["1"], ""), (5, 1, ["1"], ""), (9, 1, ["1"], "▁ \U0001F600 \x00 ")]
    assert all(r.found.n_hit == 0 for r in contamination.scan(odd, items.limit(0)).collect())
    with pytest.raises(ValueError):
        contamination.contamination(items.withColumn("text", F.repeat(F.lit("x"), 1 << 28)))


def test_scores(spark, odd, labels):
    for fit in (toxicity.toxicity_score, quality.quality_score):
        score = fit(odd, labels)
        assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
        assert odd.limit(0).select(score("text")).count() == 0
        with pytest.raises(ValueError):
            fit(odd, labels.limit(0))


def test_secrets_and_pieces(spark, odd):
    assert odd.select(credentials.redact_secrets("text").alias("t")).where("t is null").count() == 2
    assert all(r[0] == [] for r in odd.select(credentials.find_secrets("text")).collect())
    coder = pieces.load(pieces.default_model())
    back = odd.select("text", pieces.decoder(spark, coder)(pieces.encoder(spark, coder)("text")).alias("t")).collect()
    assert all(r.t == (r.text or "").replace("▁", " ") for r in back)


def test_pages_and_archives(spark):
    inner = "<p>a</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    pages = [(1, "http://a", None), (2, None, ""), (3, "x\r\ny", inner), (4, "u", inner), (5, "u", LONG), (5, "u", LONG),
             (None, "u", inner), (6, "u", "WARC/1.1"), (7, "u", "ends in \r\n"), (8, "u", "café \U0001F600")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("size", F.lit("x")).repartition(2)
    assert len(df.select(extraction.extract_main_text("html")).collect()) == len(pages)
    path = tempfile.mkdtemp(prefix="eventlens-warc-") + "/out"
    archives.write_archives(df, path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (old, "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            kind, page = archives.header_field("WARC-Type"), archives.header_field("WARC-Record-ID")
            got = sorted((r.page, r.kind, bytes(r.payload).decode()) for r in archives.read_archives(spark, path).select(
                page.alias("page"), kind.alias("kind"), "payload").collect())
            want = [("<urn:page:%s>" % ("" if i is None else i), "revisit" if i in (2, 4) else "response",
                     "" if i in (2, 4) else h or "") for i, _, h in pages]
            assert got == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    archives.write_archives(df.limit(0), path + "-none")
    assert archives.read_archives(spark, path + "-none").count() == 0


def test_vectors(spark):
    nan = float("nan")
    rows = [(i, [float(i), 1.0]) for i in range(0, 40)] + [(100, None), (101, []), (102, [0.0, 0.0]), (103, [nan, 1.0]),
            (104, [None, 1.0]), (None, [1.0, 1.0]), (105, [1.0, 2.0, 3.0]), (7, [7.0, 1.0])] + [(200 + i, [5.0, 1.0]) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = neighbours.nearest_neighbours(df, F.col("vec_id").isin(0, 5, 105, 210), k=4)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert by_query == {0: [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)], 5: [(200 + i, 0.0) for i in range(4)],
                        210: [(5, 0.0), (200, 0.0), (201, 0.0), (202, 0.0)]}
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
