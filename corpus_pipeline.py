"""From raw documents to packed training sequences, in stages that each read the last one's table.

Documents that the quality classifier rejects go first. Then one document of each group of
exact copies stays, and one of each group of near copies. Passages that still occur in more
than one place are cut out, and what is left is packed into sequences of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm import exact_copies, near_copies, packing, quality, repeated_text
from cambio.session import materialize, small_side
from cambio.sources.tables import read_table

#: The shortest repeated passage that is cut out, in bytes.
PASSAGE_BYTES = 200


#: Documents that Spark hands to a Python worker at once. Its own default, ten times as many, takes
#: hundreds of megabytes of an executor where texts are long.
ROWS_AT_ONCE = 1000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Words in each half of a Python worker's memory while it encodes. Executors still hold what earlier
#: stages took, so these are fewer than where packing is the only job.
WORDS = 150_000
#: Marks the column that tells rows apart, whatever its name.
ROW_ID = {"corpus_row_id": True}


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that is unique even where ``doc_id`` repeats or is null, and its name.

    Numbers are written once, so that they stay the same. Rows that got theirs in an earlier
    stage keep them. A column ``row_id`` of the table's own is left alone. The session's setting
    for rows in a batch is lowered to ``ROWS_AT_ONCE`` from here on.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(ROWS_SETTING)) <= ROWS_AT_ONCE:
        conf.set(ROWS_SETTING, str(ROWS_AT_ONCE))
    for field in docs.schema:
        if field.metadata == ROW_ID:
            return docs, field.name
    name = "row_id"
    while name in docs.columns:
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=ROW_ID)), "numbered"), name


def only(docs: DataFrame, decisions: DataFrame, row_id: str) -> DataFrame:
    """The rows of ``docs`` that are ``kept``."""
    kept = materialize(decisions.where("kept").select(row_id), "kept")
    return docs.join(small_side(kept), row_id, "left_semi").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A label holds for all rows with its ``doc_id``.

    Null and empty texts are judged by their page data. Without labels all documents stay.
    """
    docs, row_id = numbered(docs)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality", "toxic")
    labels = labels.join(docs.select("doc_id", row_id), "doc_id").drop("doc_id")
    return only(docs, quality.score_documents(docs, labels, key=row_id), row_id)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of equal texts, null being the largest.

    Null and empty texts are equal to each other, so one of them stays.
    """
    docs, row_id = numbered(docs)
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row_id)
    copies = exact_copies.copy_groups(docs.select(first.alias("first"), "text"), key="first")
    return only(docs, copies.select(F.col(f"first.{row_id}"), "kept"), row_id)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its runs of five words.

    Documents without words are in no group and stay.
    """
    docs, row_id = numbered(docs)
    return only(docs, near_copies.near_copy_groups(docs, key=row_id), row_id)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that also occur elsewhere; those that had nothing else go.

    Documents that were empty before stay.
    """
    docs, row_id = numbered(docs)
    cut = repeated_text.cut_repeats(docs, PASSAGE_BYTES, key=row_id)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.withColumn(row_id, F.col(row_id).alias(row_id, metadata=ROW_ID))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens.

    A null or empty text is a piece with nothing but the id that ends a document.
    """
    docs, row_id = numbered(docs)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, keys=("doc_id", row_id), words=WORDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
