"""Typed access to the landed Parquet tables.

A base folder holds one ``<name>.parquet`` per table.  Reads use the declared
schema from ``eventlens.schemas``; Catalyst then prunes columns and pushes filters
into the Parquet scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``.

    Files are taken in arrival (modification time) order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
