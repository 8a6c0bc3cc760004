"""Jobs over the arriving text feed (``text_lines``): windowed word counts, top words
per window, whole-feed word totals, and lines shaped as topic messages.

Tokens follow ``eventlens.functions.text.line_tokens`` (split on U+0020 only,
trailing empties dropped, no case folding).  Time is the line's arrival,
``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import line_tokens
from eventlens.operators.topn import top_n
from eventlens.operators.windows import windowed_agg
from eventlens.sinks.topics import write_topic
from eventlens.sources.tables import read_table


def words(lines: DataFrame) -> DataFrame:
    """One row per token: ``received_at, word``."""
    return lines.select("received_at", F.explode(line_tokens("value")).alias("word"))


def windowed_word_count(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Tokens per tumbling arrival window and word (the empty token is a word)."""
    return windowed_agg(words(lines), F.col("received_at"), ["word"],
                        [F.count(F.lit(1)).alias("word_count")], size).drop("window")


def top_words_per_window(lines: DataFrame, n: int = 10, size: str = "1 minute") -> DataFrame:
    """Per tumbling window the ``n`` most frequent non-empty words, ties to the word
    first in code point order (Spark compares strings by UTF-8 bytes, which is that order)."""
    counts = windowed_agg(words(lines).filter(F.col("word") != ""), F.col("received_at"), ["word"],
                          [F.count(F.lit(1)).alias("word_count")], size).drop("window")
    return (top_n(counts, ["window_end_ms"], [F.desc("word_count"), F.asc("word")], n)
            .select("window_end_ms", "word", "word_count", "rnk"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Per distinct word: tokens over the whole feed and lines containing it.

    Each line emits its tokens flagged (1, 0) and its distinct tokens flagged
    (0, 1) in one ``explode``; a single aggregate then sums both, with the
    partial aggregate folding the very common words before the shuffle.
    """
    toks = line_tokens("value")
    tagged = F.concat(
        F.transform(toks, lambda w: F.struct(w.alias("word"), F.lit(1).alias("t"), F.lit(0).alias("l"))),
        F.transform(F.array_distinct(toks),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("t"), F.lit(1).alias("l"))))
    exploded = lines.select(F.explode(tagged).alias("e"))
    return (exploded.groupBy(F.col("e.word").alias("word"))
            .agg(F.sum("e.t").cast("bigint").alias("word_count"),
                 F.sum("e.l").cast("bigint").alias("line_count")))


def line_messages(lines: DataFrame) -> DataFrame:
    """Lines as unkeyed topic messages: value unchanged, with file_name, line_no and
    event_time (= received_at) carried alongside as message headers."""
    return lines.select("file_name", "line_no", F.col("received_at").alias("event_time"), "value")


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write every line to ``topic`` as an unkeyed UTF-8 message with file_name, line_no and
    event_time headers (at least once)."""
    write_topic(line_messages(lines), bootstrap_servers, topic, value="value",
                headers=["file_name", "line_no", "event_time"])


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def windowed_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windowed_word_count(_lines(spark, base_dir))


def top_words_per_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_window(_lines(spark, base_dir))


def word_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_totals(_lines(spark, base_dir))


def publish_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_messages(_lines(spark, base_dir))
