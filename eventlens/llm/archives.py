"""Web archives (WARC): writing pages as records, and reading archives of any size in parallel.

An archive has no index, and a record's payload may itself contain what looks like a record, so a
task that starts in the middle of a file can't know which matches are real.  Every match is taken
as a candidate, with the offset at which its successor should start.  Following these links from
the start of each file, by pointer jumping, reaches exactly the real records.

Everything runs on Spark's own text reader and writer, so archives can be in any store it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.scratch import written

MAGIC = "WARC/1."
#: What stands between a record's header and payload, and after the payload.
GAP = "\r\n\r\n"
#: The alphabet of base32, and the digits 0-9 and A-V that ``conv`` writes to base 32.
BASE32, DIGITS32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
#: Most revisits that are sent to every task; more are joined by a shuffle of the pages.
MOST_SENT = 1_000_000


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives write it."""
    digits = F.sha1(data)
    # 5 hexadecimal digits are 4 digits to base 32
    parts = [F.lpad(F.conv(F.substring(digits, a + 1, n), 16, 32), n * 4 // 5, "0") for a, n in ((0, 15), (15, 15), (30, 10))]
    return F.translate(F.concat(*parts), DIGITS32, BASE32)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is
    written as a response and the others as revisits that refer to it, without a payload.

    A null ``html`` is an empty payload; a null ``url`` leaves out the record's target; line breaks in
    a URL are percent-encoded.  Rows with the same id and payload are one response and revisits of
    it, told apart by nothing but their order; rows without an id are responses.  Other columns are
    ignored.  An empty table gives no records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    signed = pages.select("page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    firsts = (signed.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("size", "sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = written(signed.join(firsts, ["size", "sha1"]).where("page_id <> first")
                       .select("page_id", "size", "sha1", "first").distinct(), "revisits")
    if revisits.count() <= MOST_SENT:
        revisits = F.broadcast(revisits)
    rows = (pages.withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload")})
            .join(revisits, ["page_id", "size", "sha1"], "left"))
    body = F.when(F.col("first").isNull(), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(_header(), F.lit("\r\n\r\n").cast("binary"), body).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _header() -> Column:
    """The header lines of a record, as binary."""
    first, url = F.col("first"), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("payload"))),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), first.cast("string"), F.lit(">")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.concat(F.lit("Content-Length: "), F.when(first.isNull(), F.col("size")).otherwise(0).cast("string")),
    ]
    return F.concat_ws("\r\n", *lines).cast("binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: ``file, header, payload`` (binary).

    Files are split between tasks by bytes.  What looks like a record inside a payload is part of
    that payload.  A record that is cut off at the end of a file, and everything after a record that
    isn't followed by another, is left out, as nothing tells where the next one starts.
    """
    # pieces get their numbers as files are read, which goes by splits, and these may differ another time
    pieces = written(_pieces(spark, path), "pieces", compression="zstd")
    placed = written(_placed(pieces), "candidates")
    whole = (F.col("offset") >= F.col("entry")) & (F.col("stop") >= F.col("body") + F.col("length"))
    record = F.when(F.col("offset") >= F.col("entry"), F.struct("offset", F.expr("body + length").alias("end"), whole.alias("whole")))
    before = Window.partitionBy("file").orderBy("offset")
    # most records are one piece; the rest of a payload with marks in it belongs to the last real record
    owned = (placed.join(_reached(placed), ["file", "run"], "left").withColumn("is_whole", F.coalesce(whole, F.lit(False)))
             .withColumn("owner", F.last(record, ignorenulls=True).over(before)))
    odd = written(owned.where("not is_whole").select(
        "file", "block", "seq", "offset", F.when(~F.col("owner.whole") & (F.col("offset") < F.col("owner.end")),
                                                 F.col("owner.offset")).alias("owner")), "odd-pieces")
    odd = F.broadcast(odd) if odd.count() <= MOST_SENT else odd
    keys = ["file", "block", "seq"]
    joined = (pieces.select(*keys, "piece").join(odd.where("owner is not null"), keys).groupBy("file", "owner")
              .agg(F.sort_array(F.collect_list(F.struct("offset", "piece"))).alias("parts"))
              .select("file", F.array_join("parts.piece", MAGIC).alias("piece")))
    records = pieces.join(odd, keys, "left_anti").where("length is not null").select("file", "piece").unionByName(joined)
    payload = F.substring(F.col("piece").cast("binary"), F.octet_length("header") + len(GAP) + 1, F.col("length").cast("int"))
    return (_with_header(records).withColumn("payload", payload)
            .where(F.octet_length("payload") == F.col("length")).select("file", "header", "payload"))


def _with_header(pieces: DataFrame) -> DataFrame:
    header = F.substring_index("piece", GAP, 1)
    return pieces.withColumn("header", header).withColumn("length", header_field("Content-Length").try_cast("long"))


def header_field(name: str) -> Column:
    """A field of ``header``; null if it isn't there."""
    return F.nullif(F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the record marks of each file, in the order of reading."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return _with_header(text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("piece")))


def _placed(pieces: DataFrame) -> DataFrame:
    """Each candidate's offset in its file, where its payload starts, where its successor should, and
    the run it is in: neighbours of one block, each of which is the successor of the one before."""
    sizes = pieces.select("file", "block", "seq", "length", F.octet_length("header").alias("head"),
                          (F.octet_length("piece") + len(MAGIC)).cast("long").alias("size"))
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "block").orderBy("seq")
    linked = F.col("offset") == F.lag("successor").over(within)
    return (sizes.join(blocks, ["file", "block"])
            .withColumn("stop", F.col("base") + F.sum("size").over(within) - len(MAGIC))
            .withColumn("offset", F.col("stop") - F.col("size")).where("offset >= 0")
            .withColumn("body", F.col("offset") + len(MAGIC) + F.col("head") + len(GAP))
            .withColumn("successor", F.col("body") + F.col("length") + len(GAP))
            .withColumn("run", F.last(F.when(~F.coalesce(linked, F.lit(False)), F.col("offset")), ignorenulls=True).over(within))
            .select("file", "block", "seq", "offset", "stop", "body", "length", "successor", "run"))


def _reached(placed: DataFrame) -> DataFrame:
    """The runs on the chain from the start of each file, and the offset at which it enters them.

    Each round doubles how far the links between runs jump, so a chain of a million runs takes 20.
    """
    exits = placed.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("offset"))
    jumps = written(exits.join(placed.select("file", "offset", F.col("run").alias("next")), ["file", "offset"])
                    .select("file", "run", "next", F.col("offset").alias("entry")), "jumps")
    reached = exits.where("run = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"), "entry")
        reached = written(reached.union(further), "reached")
        after = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("last"), F.col("entry").alias("end"))
        jumps = written(jumps.join(after, ["file", "next"]).select("file", "run", F.col("last").alias("next"), F.col("end").alias("entry")), "jumps")
    return reached
