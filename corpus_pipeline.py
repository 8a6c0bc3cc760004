"""From raw documents to training data: filter, de-duplicate, decontaminate, redact and encode.

Each stage is a function of the session, the documents the stage before it kept, and the folder of
tables; its result is written as Parquet and read again for the next one.  All stages but the last
return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import contamination, credentials, pieces, similarity, toxicity
from eventlens.llm.scratch import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half; the labelled ones teach the classifier.

    Null and empty texts score like a text without any sign of toxicity.  An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    score = toxicity.toxicity_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Documents without words are similar to nothing and stay, as do those without an id.  Where an id
    is repeated with other texts, each text is a document of its own; all but one of them come after
    other documents in their groups.  Rows whose id and text are both equal count once.
    """
    known, text_hash = docs.where("doc_id is not null"), F.xxhash64("text")
    key, own, last = (_unused(docs, name) for name in ("key", "first", "last"))
    repeated = written(known.groupBy("doc_id").agg(F.min(text_hash).alias(own), F.max(text_hash).alias(last))
                       .where(F.col(own) != F.col(last)).select("doc_id", own), "repeated-ids")
    own_key = F.xxhash64("doc_id", text_hash).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    keyed = known.join(repeated, "doc_id", "left").withColumn(
        key, F.when(F.col(own) != text_hash, own_key).otherwise(F.col("doc_id")))
    groups = similarity.similar_documents(keyed.select(key, "text"), doc_id=key)
    first = groups.where("component_id = doc_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(first, key, "left_semi").dropDuplicates([key])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have, too.

    A text without such a passage, null and empty ones included, stays as it is.
    """
    found = contamination.contamination(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))("text")
    name = _unused(docs, "found")
    clean = F.when(F.col(name)["n_hit"] > 0, F.col(name)["clean"]).otherwise(F.col("text"))
    return _with_text(docs.withColumn(name, found), clean).select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets blotted out; a null text stays null."""
    return _with_text(docs, credentials.redact_secrets("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's subword ids: ``doc_id, token_ids, n_tokens``; null and empty texts have none."""
    ids = pieces.encoder(spark, pieces.load(pieces.default_model()))
    return docs.select("doc_id", ids("text").alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", redact),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
