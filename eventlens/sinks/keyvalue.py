"""Key-value store sinks (Redis-style ``SET`` and ``HSET``).

Rows are written from the executors with ``foreachPartition``: each task opens
one client, sends its rows in pipelined chunks, and closes it, so nothing passes
through the Spark driver.  Writes are idempotent (``SET`` and ``HSET`` replace
values), so a retried task or a replayed micro-batch leaves the store as it was.
For last-write-wins semantics, reduce to one row per key before writing.

``client_factory`` is any zero-argument callable returning an object with a
``pipeline()`` whose ``set``, ``hset``, ``expire`` and ``execute`` behave like
redis-py's; ``redis_client_factory`` builds one for a real server.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partition writers run in Python workers; pickling this module by value means
# the workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 500


def redis_client_factory(host: str, port: int = 6379, db: int = 0, **kwargs) -> Callable[[], object]:
    """Factory for a redis-py client; the library is imported on the executors only."""
    def make():
        import redis
        return redis.Redis(host=host, port=port, db=db, **kwargs)
    return make


def _send(rows, client_factory, command):
    client = client_factory()
    pipe = client.pipeline()
    pending = 0
    for row in rows:
        command(pipe, row)
        pending += 1
        if pending >= CHUNK:
            pipe.execute()
            pending = 0
    if pending:
        pipe.execute()
    close = getattr(client, "close", None)
    if close:
        close()


def last_write_wins(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """One ``(key, value)`` row per key: the value of the row that comes last by ``order``.

    Reducing before writing makes the outcome independent of the order in which
    tasks reach the store; the partial aggregate keeps a hot key to one row per task.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return df.groupBy(key).agg(latest.getField("_v").alias(value)).select(key, value)


def write_key_values(df: DataFrame, client_factory: Callable[[], object], key: str = "key",
                     value: str = "value") -> None:
    """``SET key value`` for every row."""
    def command(pipe, row):
        pipe.set(row[key], row[value])
    df.select(key, value).foreachPartition(lambda rows: _send(rows, client_factory, command))


def write_hash_entries(df: DataFrame, client_factory: Callable[[], object], hash_key: str = "hash_key",
                       field: str = "field", value: str = "value", ttl_s: int | None = None) -> None:
    """``HSET hash_key field value`` for every row, with an optional expiry per hash."""
    def command(pipe, row):
        pipe.hset(row[hash_key], row[field], row[value])
        if ttl_s:
            pipe.expire(row[hash_key], ttl_s)
    df.select(hash_key, field, value).foreachPartition(lambda rows: _send(rows, client_factory, command))
