"""Publishing rows to a Kafka topic.

Messages are unkeyed UTF-8 strings unless a key column is given; extra columns
travel as message headers (Kafka's sink takes no record timestamp column, so an
event time is carried as a header).  Kafka delivery from Spark is at least once:
a retried task can write a message twice, always with the same value and
headers, so readers de-duplicate on their own identifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_kafka_records(df: DataFrame, value: str, key: str | None = None,
                     headers: Sequence[str] = ()) -> DataFrame:
    """Rows shaped for Kafka's sink: ``value`` (and ``key``) as strings, ``headers`` as
    ``array<struct<key string, value binary>>`` holding each header column as text."""
    cols: list[Column] = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    if headers:
        cols.append(F.array(*[F.struct(F.lit(h).alias("key"),
                                       F.col(h).cast("string").cast("binary").alias("value"))
                              for h in headers]).alias("headers"))
    return df.select(*cols)


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, value: str = "value",
                key: str | None = None, headers: Sequence[str] = ()) -> None:
    """Batch-publish ``df`` to ``topic``."""
    (as_kafka_records(df, value, key, headers).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .option("includeHeaders", "true").save())


def start_topic_stream(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                       value: str = "value", key: str | None = None, headers: Sequence[str] = (),
                       trigger: dict | None = None):
    """Continuously publish a streaming DataFrame to ``topic``."""
    writer = (as_kafka_records(stream, value, key, headers).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("includeHeaders", "true").option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
