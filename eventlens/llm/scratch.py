"""Intermediate tables, written where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import scratch_path


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as a table in the session's shared checkpoint folder: it cuts the lineage and, unlike
    an executor's cache, survives the loss of executors.  ``options`` are those of the Parquet writer."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
