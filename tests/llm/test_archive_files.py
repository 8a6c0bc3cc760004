"""Archives read back as they were written, however Spark splits the files."""

import base64
import hashlib
import random
import re
import tempfile

from pyspark.sql import functions as F

from eventlens.llm import archives, queries


def test_records_do_not_depend_on_splits(spark):
    rng = random.Random(6)
    # made-up pages, some of which hold what looks like a record
    pages = {i: f"page {i} " + rng.choice(["", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"]) * rng.randrange(9) + "x" * rng.randrange(300) for i in range(900)}
    path = tempfile.mkdtemp(prefix="archives-") + "/files"
    archives.write_archives(spark.createDataFrame(list(pages.items()), "page_id long, html string").withColumn("url", F.lit("u")).repartition(2), path)
    name, old = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(name, "20000")
        records = archives.read_archives(spark, path)
        spark.conf.set(name, "3000")
        found = records.collect()
    finally:
        spark.conf.set(name, old)
    ids = [int(re.search(r"<urn:page:(\d+)>", r.header)[1]) for r in found]
    assert sorted(ids) == sorted(pages) and all(bytes(r.payload).decode() == pages[i] for i, r in zip(ids, found))
    assert all(re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.header) for r in found)


def test_digests_and_references(spark):
    html = {7: "same", 3: "same", 5: None, 9: "", 2: "é", 4: "same"}
    base = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in html.items()], "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    first = {3: None, 4: 3, 7: 3, 5: None, 9: 5, 2: None}
    for r in queries.archives_job(spark, base).collect():
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.refers_to, r.record_type) == (first[r.page_id], "revisit" if first[r.page_id] else "response")
        first.pop(r.page_id)
    assert not first
