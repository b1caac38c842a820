"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import settings


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, ledgers and stream checkpoints below it, so
    they survive the loss of any executor. When the setting is absent in a local session, a
    fresh temporary folder is created and registered as the checkpoint folder. On a
    cluster that is an error, since each machine would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="cambio-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one run of one job."""
    return os.path.join(work_root(spark), "cambio", f"{purpose}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def small_side(df: DataFrame, max_rows: int = settings.BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension table only after checking its row count.

    Beyond ``max_rows`` the table is returned unhinted, so the join shuffles both sides
    and adaptive execution still picks a broadcast if the runtime size allows it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the input only once
    (a reliable RDD checkpoint of an unpersisted plan computes it twice) and the table
    read back gets column pruning and filter pushdown. The folder survives the loss of
    any executor, and later reads of the result never re-run its plan.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
