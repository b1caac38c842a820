"""Token files: ids in a byte-aligned coding of variable length, in order of the documents.

An id is stored as its rank by frequency, in as few bytes as the rank needs, so the 256 most
frequent ids take one byte. How many bytes each rank has stands apart, two bits each, in
control bytes. A reader therefore looks up four lengths for a control byte in a table and
gathers all ranks of many documents at once.

The files are a Parquet table, written by Spark's own commit protocol so that lost executors
leave no half files. Each file has a range of documents, in ascending order, and the names of
the files are in the order of the ranges. A row is a block of documents: ``part`` (number of
the file), ``first`` (ids before the block in its file), the ``keys`` and ``counts`` of its
documents, its ``codebook`` (ids by rank), ``control`` and ``data``. Ranks hold for one block,
which bounds the memory of writers and readers and follows changes in the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size
from cambio.llm.byte_bpe import SPLIT_PATTERN
from cambio.llm.token_ids import text_encoder
from cambio.session import fresh_dir
from cambio.sources.tables import read_table

#: Ids after which a block ends, and bytes of text that are encoded in one go.
BLOCK_IDS, BLOCK_TEXT = 2_000_000, 1 << 20
#: The lengths, less one, of the four ranks of each control byte, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3


def joined(column: pa.Array) -> bytes:
    """All values of a binary column in a row."""
    return b"".join(column.to_pylist())


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The codebook, control bytes and data bytes of ids."""
    counts = np.bincount(ids)
    codebook = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), "<u4")
    ranks[codebook] = np.arange(len(codebook))
    ranks = ranks[ids]
    lengths = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    slots = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    slots[: len(ranks)] = lengths
    control = (slots.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= lengths[:, None]]
    return codebook.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(codebook: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """So many ids from what ``encode_ids`` has made."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths + 1) - lengths - 1
    content = np.frombuffer(data, np.uint8)
    ranks = content[starts].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths >= i)
        ranks[longer] |= content[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(codebook, "<u4")[ranks]


@dataclass
class TokenFiles:
    """A written table of token files: where they are."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, docs: DataFrame, key: str, text: str, encode: Callable[[list[str | None]], list[bytes]], path: str) -> TokenFiles:
        """Writes the ids that ``encode`` gives for each text, in ascending order of ``key``.

        Null keys come first. Rows that repeat a key follow each other. ``encode`` runs in tasks
        and gives little-endian unsigned 32-bit integers. Texts are encoded a few at a time, so
        only one very long text, or the ids of one block, have to fit in a worker's memory.
        """

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, before = 0, 0
            keys: list[pa.Array] = []
            ids: list[bytes] = []

            def block() -> pa.RecordBatch:
                counts = [len(x) // 4 for x in ids]
                book, control, data = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
                own = pa.concat_arrays(keys)
                return pa.record_batch({
                    "part": pa.array([part], pa.int32()), "first": pa.array([before], pa.int64()),
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                    "counts": pa.array([counts], pa.list_(pa.int64())), "codebook": pa.array([book], pa.binary()),
                    "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary()),
                })

            size = 0
            for batch in by_text_size(batches, text, BLOCK_TEXT):
                part = batch["part"][0].as_py()
                found = encode(batch[text].to_pylist())
                ids += found
                keys.append(batch[key])
                size += sum(map(len, found)) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, keys, ids = before + size, 0, [], []
            if ids:
                yield block()

        ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
        parts = ordered.select(F.spark_partition_id().alias("part"), key, text)
        kind = docs.schema[key].dataType.simpleString()
        schema = f"part int, first long, keys array<{kind}>, counts array<long>, codebook binary, control binary, data binary"
        parts.mapInArrow(blocks, schema).write.parquet(path)
        return cls(docs.sparkSession, path)

    def read(self, key: str) -> DataFrame:
        """Each document's ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
        files = self.spark.read.parquet(self.path)
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
        totals = files.groupBy("part").agg(F.sum(F.expr("aggregate(counts, 0L, (x, y) -> x + y)")).alias("n"))
        ahead = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
        kind = files.schema["keys"].dataType.elementType.simpleString()

        def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    counts = np.asarray(batch["counts"][i].values)
                    ids = decode_ids(*(batch[x][i].as_py() for x in ("codebook", "control", "data")), int(counts.sum()))
                    ends, content = np.cumsum(counts), ids.tobytes()
                    parts = [content[4 * (end - count) : 4 * end] for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]
                    yield pa.record_batch({
                        "part": pa.array([batch["part"][i].as_py()] * len(parts), pa.int32()), key: batch["keys"][i].values,
                        "start": batch["first"][i].as_py() + ends - counts, "n_tokens": counts, "ids": pa.array(parts, pa.binary()),
                    })

        found = files.mapInArrow(documents, f"part int, `{key}` {kind}, start long, n_tokens long, ids binary")
        return found.join(F.broadcast(ahead), "part").select(key, (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns where each stands, read from the files."""
    encode = text_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, SPLIT_PATTERN)
    docs = read_table(spark, tables_dir, "documents")
    files = TokenFiles.write(docs, "doc_id", "text", encode, fresh_dir(spark, "token-files"))
    return files.read("doc_id").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
