"""The corpus pipeline on made-up documents with odd rows and columns."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Column names that stages might take for themselves.
TAKEN = ["key", "_key", "first", "last", "found", "score", "chunk", "token"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(900)]
    rude = ["vilescum", "hatefulslur", "filthyswine", "wretchedfool", "stupidvermin"]  # made up, to stand for toxic language
    clean = lambda n=60: " ".join(rng.choices(words, k=n))
    texts = {i: clean() for i in range(120)} | {i: " ".join(f"{rng.choice(rude)} {rng.choice(words)}" for _ in range(30)) for i in range(120, 180)}
    exam = clean(30)
    texts |= {200: texts[3], 201: texts[4] + " more", 202: None, 203: "", 204: f"before {exam} after", 205: "password = hunter2hunter2"}  # no real password
    base = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()] + [(None, "no id", None, None, None), (5, texts[5], "en", "s", 9), (6, "another text", "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in TAKEN})
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(120 <= i < 180), int(i < 120)) for i in texts], "doc_id long, toxic int, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("q", exam)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{base}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{base}/none/{name}.parquet")
    return base


def test_stages_with_odd_rows_and_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {r.doc_id for r in stages["toxicity"](spark, docs, tables).collect()}
    assert not kept & set(range(120, 180)) and len(kept & set(range(120))) > 110
    alone = [r.doc_id for r in stages["near duplicates"](spark, docs, tables).collect()]
    assert 200 not in alone and 201 not in alone and alone.count(5) == 1 and alone.count(6) == 2 and {None, 202, 203} <= set(alone)
    texts = {r.doc_id: r for r in stages["benchmark decontamination"](spark, docs, tables).collect()}
    assert texts[204].text.split() == ["before", "after"] and texts[202].text is None and texts[204].found == "x"
    texts = {r.doc_id: r.text for r in stages["secret scan"](spark, docs, tables).collect()}
    assert "hunter2" not in texts[205] and texts[202] is None and texts[203] == ""
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns


def test_whole_pipeline(spark, tables):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert 200 not in found and 130 not in found and found[203].n_tokens == 0 and found[10].n_tokens > 60


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
    assert queries.toxicity_job(spark, f"{tables}/none").count() == queries.quality_job(spark, f"{tables}/none").count() == 0
