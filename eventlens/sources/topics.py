"""Message topics: a Kafka reader shaped like the landed topic dump.

Rows carry ``topic, msg_partition, msg_offset, msg_time, value`` with the value
decoded as UTF-8, the same columns as the ``topic_messages`` table, so every job
runs unchanged on a live topic or on a dump.  The Kafka connector package must be
on the classpath (``spark.jars.packages``); it is not needed for anything else.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2


def starting_offsets_json(offsets: Mapping[str, Mapping[int, int]]) -> str:
    """``{"orders": {"0": 100, ...}}``; ``-2`` means the earliest offset of a partition."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                   starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest",
                   group_id_prefix: str | None = None, streaming: bool = True,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``topics`` from ``starting_offsets`` (``earliest`` or per-partition offsets)."""
    reader = spark.readStream if streaming else spark.read
    start = (starting_offsets if isinstance(starting_offsets, str)
             else starting_offsets_json(starting_offsets))
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"),
                      F.col("value").cast("string").alias("value"))
