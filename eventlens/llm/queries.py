"""Whole-table jobs of the training-data operators: each takes a session and a folder of tables.

A job runs its operator over every row with production parameters and returns one row per
document, page or match, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (archives, contamination, credentials, extraction, neighbours, pieces, quality, repeats,
                           similarity, token_files, toxicity)
from eventlens.llm.scratch import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _no_score(text: str) -> Column:
    """The score column of a table without rows, from which nothing can be learned."""
    return F.lit(None).cast("double")


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in passages that an earlier document has, and the SHA-256
    of the words that are left."""
    found = repeats.remove_repeats(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return similarity.similar_documents(_table(spark, base_dir, "documents"), shingle=3, percent=90)


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest other vectors found for every vector whose id is divisible by 100."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def tokens_job(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Every document's subword ids, and whether they decode to the same text.

    ``model`` is the path of a SentencePiece model; by default, the one in ``TOKENIZER_DIR``.
    """
    docs = _table(spark, base_dir, "documents")
    coder = pieces.load(model or pieces.default_model())
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                          pieces.encoder(spark, coder)("text").alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (pieces.decoder(spark, coder)("token_ids") == F.col("text")).alias("decodes"))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many secrets of each basic kind it has, a digest of where those are, and the
    places of all secrets, including keys and tokens recognised by their structure."""
    found = _table(spark, base_dir, "documents").select("doc_id", credentials.find_secrets("text").alias("spans"))
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(basic), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page."""
    text = extraction.extract_main_text("html")
    return _table(spark, base_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    score = _no_score if docs.isEmpty() else toxicity.toxicity_score(docs, _table(spark, base_dir, "labels"), allowed=~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words are in benchmark passages, and a digest of the items."""
    found = contamination.scan(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each page's record."""
    path = scratch_path(spark, "archives")
    archives.write_archives(_table(spark, base_dir, "pages"), path)
    field, page = archives.header_field, r"<urn:page:(-?\d+)>"
    kind = field("WARC-Type")
    response = kind == "response"
    return archives.read_archives(spark, path).select(
        F.regexp_extract(field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(field("X-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, archives.sha1_base32(F.col("payload")))
        .otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), F.regexp_extract(field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the documents is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    score = _no_score if docs.isEmpty() else quality.quality_score(docs, _table(spark, base_dir, "labels"), allowed=~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def token_files_job(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to packed files, read these back and report where each document is.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default, ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
