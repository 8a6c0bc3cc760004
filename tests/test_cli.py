import os
import tempfile

import pytest

from eventlens import cli


def test_cli_lists_and_runs_jobs(spark, small_dir, capsys):
    cli.main(["list"])
    listed = capsys.readouterr().out.split()
    assert "hot_items" in listed and "ingest_behaviors" in listed and "receipt_match" in listed
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    cli.main(["run", "hot_items", "--input", small_dir, "--output", out])
    cli.main(["run", "ingest_behaviors", "--input", small_dir, "--output", out])
    assert spark.read.parquet(f"{out}/hot_items").count() == cli.JOBS["hot_items"](spark, small_dir).count()
    assert os.path.isdir(f"{out}/behavior_rejects")
    typed = spark.read.parquet(f"{out}/ingest_behaviors").count()
    rejects = spark.read.parquet(f"{out}/behavior_rejects").count()
    lines = spark.read.parquet(f"{small_dir}/behavior_lines.parquet").select("file_name", "line_no").distinct().count()
    assert typed + rejects == lines


def test_cli_streams_arriving_files(spark, small_dir):
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    for table, job in (("topic_messages", "top_spenders"), ("user_behavior", "hot_items"), ("topic_messages", "ingest_topic")):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.mode("overwrite").parquet(f"{out}/{table}")
        cli.main(["stream", job, "--input", f"{out}/{table}", "--output", out, "--once"])
    assert spark.read.parquet(f"{out}/top_spenders/ranked").count() and spark.read.parquet(f"{out}/hot_items").count()
    assert spark.read.parquet(f"{out}/ingest_topic").count() == spark.read.parquet(f"{out}/topic_messages").distinct().count()


def test_cli_publishes(spark, small_dir, monkeypatch):
    sent = []
    monkeypatch.setitem(cli.TO_STORE, "export_key_values", lambda rows, store: sent.append((rows.count(), store())))
    monkeypatch.setattr(cli, "redis_client_factory", lambda host: lambda: host)
    cli.main(["publish", "export_key_values", "--input", small_dir, "--redis", "store"])
    monkeypatch.setattr(cli, "write_topic", lambda rows, *to, headers: sent.append((rows.count(), *to)))
    cli.main(["publish", "publish_orders", "--input", small_dir, "--kafka", "broker:9092", "--topic", "clean"])
    orders = cli.JOBS["publish_orders"](spark, small_dir).count()
    assert sent == [(cli.JOBS["export_key_values"](spark, small_dir).count(), "store"), (orders, "broker:9092", "clean")]
    with pytest.raises(ValueError):
        cli.publish(spark, "publish_orders", small_dir, store=dict)
