"""Batch-keyed output folders that make ``foreachBatch`` sinks exactly-once.

Every micro-batch writes its outputs to ``<root>/<name>/batch=<id>``, replacing that
folder. Structured Streaming re-runs a batch with the same id after a failure, so a
re-run overwrites its own earlier, possibly partial, output instead of adding to it.
State a batch needs from the past is read from the folders of earlier batch ids only,
so a re-run sees exactly what the first run saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.session import path_exists


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id:010d}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def read_all(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame | None:
    """All batches of one output with their ``batch`` id, or None before the first."""
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema + ", batch bigint")
    return reader.parquet(path)


def read_before(
    spark: SparkSession, root: str, name: str, batch_id: int, schema: str | None = None
) -> DataFrame | None:
    """Rows written by batches with a smaller id than ``batch_id``."""
    df = read_all(spark, root, name, schema)
    return None if df is None else df.where(F.col("batch") < F.lit(batch_id)).drop("batch")
