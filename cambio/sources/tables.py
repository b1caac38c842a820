"""Reading the pipeline's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cambio.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``NAME.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, with its declared schema when one is known.

    Declaring the schema skips inference and keeps types stable when a folder holds files
    written by different producers.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
