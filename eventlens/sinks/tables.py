"""Table sinks that make streaming output exactly-once.

``foreachBatch`` hands each micro-batch over with its batch id; after a failure
Spark replays the same id with the same data.  Writing a batch into its own
``batch_id=<id>`` folder with overwrite semantics therefore replaces a partial
or earlier attempt instead of appending a second copy, and the Hadoop output
committer only publishes complete files.  Readers see a single table whose
``batch_id`` column records when each row was produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Batch write of a job's result as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(df: DataFrame, column: str, path: str, order_by: Sequence[str] = ()) -> None:
    """Write one string column as text files, one value per line (e.g. printable reports)."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(column).write.mode("overwrite").text(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (empty if nothing was written)."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], full)
    return df if keep_batch else df.drop(BATCH_COLUMN)
