import os
import tempfile

from eventlens.sources.behavior_lines import parse_lines, rejected_lines, valid_behaviors
from eventlens.sources.files import read_line_files


def test_line_numbers_survive_file_splits(spark):
    root = tempfile.mkdtemp(prefix="eventlens-lines-")
    os.makedirs(f"{root}/2026-03-02")
    big = [f"{100 + i},{200 + i},3,pv,{1_772_409_600 + i}" for i in range(400)]
    # Made-up landed log files, with a header, a CRLF line, a blank line and a short row.
    with open(f"{root}/2026-03-02/log-a.csv", "w", newline="") as fh:
        fh.write("user_id,item_id,category_id,behavior,ts\n" + "\n".join(big) + "\n")
    with open(f"{root}/2026-03-02/log-b.csv", "w", newline="") as fh:
        fh.write("1,2,3,pv,4\r\n\n5,6,7\n8,9,10,buy,11\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")     # force several splits per file
    try:
        lines = read_line_files(spark, root)
        assert lines.rdd.getNumPartitions() > 2
        got = {(r.file_name, r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got[("2026-03-02/log-a.csv", 1)].startswith("user_id")
    for i, text in enumerate(big):
        assert got[("2026-03-02/log-a.csv", i + 2)] == text
    assert len([k for k in got if k[0].endswith("log-a.csv")]) == 401
    assert got[("2026-03-02/log-b.csv", 1)] == "1,2,3,pv,4\r"
    assert got[("2026-03-02/log-b.csv", 2)] == ""
    parsed = parse_lines(read_line_files(spark, root))
    bad = {(r.file_name, r.line_no): r.reason for r in rejected_lines(parsed).collect()}
    assert bad == {("2026-03-02/log-a.csv", 1): "bad_number", ("2026-03-02/log-b.csv", 1): "bad_number",
                   ("2026-03-02/log-b.csv", 2): "too_few_fields", ("2026-03-02/log-b.csv", 3): "too_few_fields"}
    assert valid_behaviors(parsed).count() == 401


def test_file_stream_ingest_numbers_lines_and_resumes(spark):
    import time
    from eventlens.sinks.tables import read_batches
    from eventlens.streaming.ingest import REJECTS_SCHEMA, TYPED_SCHEMA, ingest_behavior_files_stream
    root = tempfile.mkdtemp(prefix="eventlens-landing-")
    run = tempfile.mkdtemp(prefix="eventlens-run-")
    # Made-up landed log files.
    files = {"d1/a.csv": "1,10,3,pv,100\n2,11,3,buy,101\nbad\n",
             "d1/b.csv": "3,12,4,cart,102\n 4,13,4,pv,103\n",
             "d2/c.csv": "5,14,5,fav,104\n"}

    def land(name, text):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as fh:
            fh.write(text)
        time.sleep(0.02)

    def run_once():
        q = ingest_behavior_files_stream(spark, root, f"{run}/typed", f"{run}/rejects",
                                         f"{run}/ck", max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    land("d1/a.csv", files["d1/a.csv"])
    land("d1/b.csv", files["d1/b.csv"])
    run_once()
    land("d2/c.csv", files["d2/c.csv"])
    run_once()
    typed = sorted(tuple(r) for r in read_batches(spark, f"{run}/typed", TYPED_SCHEMA).collect())
    rejects = sorted(tuple(r) for r in read_batches(spark, f"{run}/rejects", REJECTS_SCHEMA).collect())
    assert [t[:3] for t in typed] == [("d1/a.csv", 1, 1), ("d1/a.csv", 2, 2), ("d1/b.csv", 1, 3),
                                      ("d2/c.csv", 1, 5)]
    assert rejects == [("d1/a.csv", 3, "bad", "too_few_fields"), ("d1/b.csv", 2, " 4,13,4,pv,103", "bad_number")]
