"""Raw text files landed in a folder, as ``(file_name, line_no, value)`` rows.

Spark reads large text files in splits spread over many tasks, which loses
line numbers.  They are restored without sending a file to one task:
``monotonically_increasing_id`` packs the task's partition index above bit 33
and the row's position within the task below it; one small summary row per
(file, partition) gives each split's line count, a running sum over a file's
splits gives every split its first line number, and a row's number is that
plus its position.  A file's splits are laid out in partition order by offset
(equal-sized splits keep their order and only the last one is shorter), so the
numbering follows the file.

``file_name`` is the file's path relative to the folder that was read, the way
landed files are named in the ``behavior_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_BITS = 33


def _relative(path_col, root: str):
    root = root.rstrip("/") + "/"
    plain = F.regexp_replace(path_col, r"^file:(//)?", "")
    return F.when(plain.startswith(root), F.substring(plain, len(root) + 1, 1 << 30)).otherwise(plain)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Rows of a text read (``value`` plus ``_metadata``) numbered per file from 1."""
    tagged = raw.select(_relative(F.col("_metadata.file_path"), root).alias("file_name"),
                        F.monotonically_increasing_id().alias("_id"), "value")
    tagged = tagged.select("file_name", F.shiftright("_id", ROW_BITS).alias("_part"),
                           (F.col("_id") - F.shiftleft(F.shiftright("_id", ROW_BITS), ROW_BITS)).alias("_pos"),
                           "value")
    splits = tagged.groupBy("file_name", "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("_pos").alias("_first_pos"))
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "_part", "_first_pos",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(starts, ["file_name", "_part"])
    return numbered.select("file_name",
                           (F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1).cast("bigint").alias("line_no"),
                           "value")


def read_line_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every line of the text files under ``root`` as ``(file_name, line_no, value)``.

    Lines end at LF (a CR before it stays in the value, as in the landed logs).
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern).text(root)
           .select("value", "_metadata"))
    return number_lines(raw, root)


def stream_line_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving text files under ``root`` as a stream of ``value`` plus ``_metadata`` rows;
    number them per micro-batch with ``number_lines`` (a file arrives whole in one batch)."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(root).select("value", "_metadata")
