"""Validation of raw behaviour CSV lines into the typed five-field table.

A line is ``user_id,item_id,category_id,behavior,ts`` with no header and no
quoting.  It is valid when splitting on commas gives at least five fields,
fields 1, 2 and 5 are decimal integers that fit 64 bits and field 3 one that
fits 32 bits.  Integers are plain digits with an optional leading sign: spaces,
quotes and carriage returns make a field invalid.  Field 4 is kept exactly as
written and further fields are ignored.  Invalid lines are quarantined with a
reason, ``too_few_fields`` or ``bad_number``, so every distinct line ends up in
exactly one of the two outputs.

The checks are JVM-side column expressions (a regular expression for the shape,
``try_cast`` for the range), so validation runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal integer: optional sign then digits, anchored at the true end of input.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

TYPED_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts"]
REJECT_COLUMNS = ["file_name", "line_no", "value", "reason"]


def _integer(field: Column, sql_type: str) -> Column:
    """The field as ``sql_type`` when it is a well-formed integer in range, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(sql_type))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their typed fields and a ``reason`` (null when valid).

    Rows repeating a ``(file_name, line_no)`` are copies of one landed line, so a
    whole-row ``distinct`` (a hash aggregate folding copies map-side) is the same
    as de-duplicating on that key.
    """
    distinct = lines.distinct()
    fields = F.split(F.col("value"), ",", -1)
    parsed = distinct.select(
        "file_name", "line_no", "value",
        F.size(fields).alias("_n"),
        _integer(F.get(fields, 0), "bigint").alias("user_id"),
        _integer(F.get(fields, 1), "bigint").alias("item_id"),
        _integer(F.get(fields, 2), "int").alias("category_id"),
        F.when(F.size(fields) >= 5, F.get(fields, 3)).alias("behavior"),
        _integer(F.get(fields, 4), "bigint").alias("ts"),
    )
    numbers_ok = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                  & F.col("category_id").isNotNull() & F.col("ts").isNotNull())
    reason = (F.when(F.col("_n") < 5, F.lit("too_few_fields"))
               .when(~numbers_ok, F.lit("bad_number")))
    return parsed.withColumn("reason", reason).drop("_n")


def valid_behaviors(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no, user_id, item_id, category_id, behavior, ts.

    Selected with an ``explode`` of a zero-or-one element array rather than a
    ``filter``: a filter would be pushed below the de-duplication with the split
    and the checks substituted into it, evaluating them a second time for the
    many valid lines.
    """
    keep = F.when(F.col("reason").isNull(), F.array(F.struct(*TYPED_COLUMNS)))
    return parsed.select(F.inline(keep))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file_name, line_no, value (unchanged) and reason.

    A plain filter: pushed below the de-duplication it drops the (few) rejects'
    complement before the shuffle, which outweighs checking those lines twice.
    """
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def repaired_behaviors(parsed: DataFrame) -> DataFrame:
    """Typed rows of those quarantined lines whose fault is plain; the others give none.

    Padding and quotes around the first five fields are taken off.  An empty category becomes that of
    the valid lines with the same item, if these agree on one.  The line must then pass the usual checks.
    """
    fields = F.split(F.col("value"), ",", -1)
    bare = [F.btrim(F.get(fields, k), F.lit(" \t\r\n\"")).alias(f"_{k}") for k in range(5)]
    broken = rejected_lines(parsed).where(F.size(fields) >= 5).select("file_name", "line_no", *bare)
    known = (valid_behaviors(parsed).groupBy(F.col("item_id").alias("_item"))
             .agg(F.min("category_id").alias("_category"), F.max("category_id").alias("_most")).where("_category = _most"))
    item = F.when(F.col("_2") == "", _integer(F.col("_1"), "bigint"))
    category = F.when(F.col("_2") != "", F.col("_2")).otherwise(F.coalesce(F.col("_category").cast("string"), F.lit("")))
    lines = broken.join(known, item == F.col("_item"), "left").select(
        "file_name", "line_no", F.concat_ws(",", "_0", "_1", category, "_3", "_4").alias("value"))
    return valid_behaviors(parse_lines(lines))
