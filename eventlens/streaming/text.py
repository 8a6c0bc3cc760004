"""The socket word count as a restartable stream over arriving text files.

Windows are 5-second tumbling windows on arrival time; each closes once the
watermark (latest arrival minus ``delay``) passes its end and is then appended
exactly once by the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import line_tokens
from eventlens.functions.time import window_end_ms
from eventlens.streaming.runner import start_to_files

WORD_COUNT_SCHEMA = "window_end_ms bigint, word string, word_count bigint"


def windowed_word_count_stream(lines: DataFrame, output: str, checkpoint: str, size: str = "5 seconds",
                               delay: str = "10 seconds", arrival_col: str | None = "received_at",
                               trigger: dict | None = None) -> StreamingQuery:
    """Tokens per tumbling arrival window and word, each window appended once.

    ``arrival_col`` names the stored arrival time; with ``None`` (a plain folder
    of text files, say) each micro-batch's rows are stamped with the batch's
    processing time, so windows follow the clock of the stream itself.
    """
    if arrival_col is None:
        lines = lines.withColumn("received_at", F.current_timestamp())
        arrival_col = "received_at"
    words = (lines.withWatermark(arrival_col, delay)
             .select(F.col(arrival_col).alias("received_at"), F.explode(line_tokens("value")).alias("word")))
    counts = (words.groupBy(F.window("received_at", size).alias("window"), "word")
              .agg(F.count(F.lit(1)).alias("word_count"))
              .select(window_end_ms("window").alias("window_end_ms"), "word", "word_count"))
    return start_to_files(counts, output, checkpoint, trigger=trigger)
