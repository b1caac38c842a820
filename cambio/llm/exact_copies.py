"""Exact copies, found by sorting the contents.

Sampled splitters range-partition the normalised texts by how they begin, an external sort puts equal texts
next to each other, and neighbours are compared in full. To keep a text with very many copies
from filling one task, its rows are dealt over a few runs by the hash of their key. Each run
then reports its smallest key and its size, and runs of the same text, named by its digest,
are added up. All of it is built-in DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.session import materialize
from cambio.sources.tables import read_table


#: Characters of a text that splitters have; the sort and the comparison take whole texts.
LEAD = 64


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are equal when their texts are, apart from runs of white space. Of equal rows the
    one with the smallest key is kept, and where that key repeats, one of its rows. A null
    key comes after all others.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(key), one_spaced(F.col(text)).alias("content"), F.pmod(F.xxhash64(key), F.lit(runs)).alias("run")
    ).withColumn("lead", F.substring("content", 1, LEAD))
    equal = Window.partitionBy("lead", "run", "content")
    compared = rows.repartitionByRange("lead", "run").select(
        key,
        "run",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(F.asc_nulls_last(key))).alias("place"),
        F.count("*").over(equal).alias("run_size"),
    )
    compared = materialize(compared, "copies")
    same = Window.partitionBy("text_sha256")  # a row for each run
    groups = compared.where("place = 1").select(
        "text_sha256", "run", F.min(key).over(same).alias("keep_id"), F.sum("run_size").over(same).alias("group_size")
    )
    kept = (F.col("place") == 1) & F.col(key).eqNullSafe(F.col("keep_id"))
    joined = compared.join(groups, ["text_sha256", "run"])
    return joined.select(key, "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to."""
    return copy_groups(read_table(spark, tables_dir, "documents"))
