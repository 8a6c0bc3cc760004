"""Continuous ingest: raw behaviour lines into the typed table plus quarantine, and topic
messages into a landed table.

Each micro-batch is written to its outputs under its batch id, so a replay replaces rather than
repeats.  A line is identified by its file and number, a message by (topic, partition, offset).  The keys
of all rows so far are kept in the query's state store, without a watermark: a copy is recognised
and a late row accepted after any length of time, and a batch looks up only its own keys, so it takes no longer
the longer the stream has run.  On RocksDB, which ``build_session`` sets, that state lies on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.sinks.tables import write_batch
from eventlens.sources.behavior_lines import parse_lines, rejected_lines, valid_behaviors
from eventlens.sources.files import number_lines, stream_line_files
from eventlens.sources.orders import MESSAGE_KEY
from eventlens.streaming.runner import start_batches

TYPED_SCHEMA = ("file_name string, line_no bigint, user_id bigint, item_id bigint, category_id int, "
                "behavior string, ts bigint")
REJECTS_SCHEMA = "file_name string, line_no bigint, value string, reason string"
LINE_KEY = ["file_name", "line_no"]
MESSAGES_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, value string"


def _ingest_batch(lines: DataFrame, batch_id: int, typed_out: str, rejects_out: str) -> None:
    parsed = parse_lines(lines).persist()
    write_batch(valid_behaviors(parsed), typed_out, batch_id)
    write_batch(rejected_lines(parsed), rejects_out, batch_id)
    parsed.unpersist()


def ingest_behaviors_stream(lines: DataFrame, typed_out: str, rejects_out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving ``(file_name, line_no, value)`` rows into ``typed_out`` and ``rejects_out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch, batch_id, typed_out, rejects_out)

    return start_batches(lines.dropDuplicates(LINE_KEY), handle, checkpoint, trigger=trigger)


def ingest_behavior_files_stream(spark: SparkSession, landing: str, typed_out: str, rejects_out: str,
                                 checkpoint: str, max_files_per_trigger: int | None = None,
                                 trigger: dict | None = None) -> StreamingQuery:
    """The same ingest straight from raw CSV files arriving under ``landing``; lines are
    numbered per file inside each micro-batch (a file always arrives whole, and once)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(number_lines(batch, landing), batch_id, typed_out, rejects_out)

    return start_batches(stream_line_files(spark, landing, max_files_per_trigger), handle, checkpoint,
                         trigger=trigger)


def ingest_topic(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every distinct message unchanged (read them with ``read_batches``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*MESSAGE_KEY, "msg_time", "value"), output, batch_id)

    return start_batches(messages.dropDuplicates(MESSAGE_KEY), handle, checkpoint, trigger=trigger or {"processingTime": "5 seconds"})
