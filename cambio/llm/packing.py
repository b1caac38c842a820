"""Packing documents into sequences of bounded length, with few sequences and no gaps.

Best fit in bulk-synchronous steps. Documents are sorted by length over the cluster and
dealt in turn to lanes, so that each lane has the same mix of lengths. In a step, all lanes
sweep at the same time: each goes through its documents by rank, longest first, and moves
each to the successor of its length among the gaps, which is the smallest gap that holds it.
Where several documents want one gap, rank decides, and the others take the next gap.

1. The first step has only as many sequences as the tokens need at least.
2. What found no gap there is dealt anew, together with the gaps that are left anywhere.
   This step repeats as long as it places a good part of the documents.
3. The few documents that remain open sequences of their own, again by best fit.

A lane holds a fixed number of rows, so more documents mean more lanes.
"""

from __future__ import annotations

import os
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cambio.llm.token_ids import WORDS, tokenizer_column
from cambio.session import materialize
from cambio.sources.tables import read_table

#: Rows that a lane sweeps in one task.
LANE_ROWS = 50_000
#: Deal the leftover documents again while a step places at least this share of them.
WORTHWHILE = 0.2


class Gaps:
    """Open sequences by what they still hold, with a bitmap to find the successor of a length."""

    def __init__(self) -> None:
        self.bits = 0
        self.by_size: dict[int, list[int]] = {}

    def add(self, size: int, sequence: int) -> None:
        if size:
            self.by_size.setdefault(size, []).append(sequence)
            self.bits |= 1 << size

    def take(self, length: int) -> tuple[int, int] | None:
        """The smallest gap of at least ``length`` and its sequence, or None."""
        above = self.bits >> length
        if not above:
            return None
        size = length + (above & -above).bit_length() - 1
        sequences = self.by_size[size]
        sequence = sequences.pop()
        if not sequences:
            self.bits ^= 1 << size
        return size, sequence


def sweep(rows: pa.Table, gaps: Gaps, capacity: int, fresh: int | None = None, step: int = 1) -> pa.Table:
    """``rows`` with ``sequence_id`` (-1 where no gap holds them) and ``offset``.

    ``fresh``, if given, is the first id of sequences to open where no gap is left.
    """
    lengths = rows["length"].to_pylist()
    sequences, offsets = [-1] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = gaps.take(lengths[i])
        if found is None:
            if fresh is None:
                continue
            found = capacity, fresh
            fresh += step
        size, sequences[i] = found
        offsets[i] = capacity - size
        gaps.add(size - lengths[i], sequences[i])
    for name, values in (("sequence_id", sequences), ("offset", offsets)):
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows.drop_columns(["lane"])


def _dealt(df: DataFrame, lanes: int, *order: str) -> DataFrame:
    """``df`` with a ``lane``: sorted over the cluster and dealt in turn."""
    if lanes == 1:
        return df.withColumn("lane", F.lit(0).cast("long"))
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("lane", F.monotonically_increasing_id() % lanes)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for each row's ``length``.

    Lengths are from 1 to ``capacity``. In each sequence the pieces follow each other from
    offset 0 without a gap. The other columns are carried along as they are, so they should
    be keys and digests rather than texts. Columns named ``lane``, ``sequence_id`` or
    ``offset`` are replaced. An empty table stays empty.
    """
    pieces = materialize(pieces.drop("lane", "sequence_id", "offset"), "pieces")
    order = ["length", *[x for x in pieces.columns if x != "length"]]
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    rows = pieces.count()
    lanes = -(-rows // LANE_ROWS) or 1

    def first(lane: pa.Table) -> pa.Table:
        gaps, number = Gaps(), lane["lane"][0].as_py()
        for i in range(-(-sum(lane["length"].to_pylist()) // capacity)):
            gaps.add(capacity, number + lanes * i)
        return sweep(lane, gaps, capacity)

    done = [materialize(_dealt(pieces, lanes, *order).groupBy("lane").applyInArrow(first, schema), "packed")]
    used = lanes * (rows + 1)  # ids from here on are free
    while True:
        placed = reduce(DataFrame.unionByName, done).where("sequence_id >= 0")
        left = done[-1].where("sequence_id < 0").drop("sequence_id", "offset")
        count, least = left.agg(F.count("*"), F.min("length")).first()
        if not count:
            return placed
        gaps = placed.groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("gap"))
        gaps = materialize(gaps.where(F.col("gap") >= least), "gaps")
        lanes = -(-(count + gaps.count()) // LANE_ROWS)

        def again(lane: pa.Table, open_gaps: pa.Table) -> pa.Table:
            gaps = Gaps()
            for size, sequence in zip(open_gaps["gap"].to_pylist(), open_gaps["sequence_id"].to_pylist(), strict=True):
                gaps.add(size, sequence)
            return sweep(lane, gaps, capacity)

        both = _dealt(left, lanes, *order).groupBy("lane").cogroup(_dealt(gaps, lanes, "gap", "sequence_id").groupBy("lane"))
        done.append(materialize(both.applyInArrow(again, schema), "packed"))
        still = done[-1].where("sequence_id < 0")
        remaining = still.count()
        if remaining > (1 - WORTHWHILE) * count:
            break

    lanes = -(-remaining // LANE_ROWS)

    def last(lane: pa.Table) -> pa.Table:
        return sweep(lane, Gaps(), capacity, fresh=used + lane["lane"][0].as_py(), step=lanes)

    ends = _dealt(still.drop("sequence_id", "offset"), lanes, *order).groupBy("lane").applyInArrow(last, schema)
    return reduce(DataFrame.unionByName, [*done, materialize(ends, "packed")]).where("sequence_id >= 0")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keys: tuple[str, ...] = ("doc_id",), text: str = "text",
    words: int = WORDS,
) -> DataFrame:
    """The token ids of every text and an end id, cut where they exceed ``capacity``.

    A row for each piece: the keys, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` as binary of little-endian unsigned 32-bit integers. A null or empty text is
    a piece of the end id alone. ``words`` bounds what a Python worker remembers of them.
    """
    ids = docs.select(*keys, tokenizer_column(docs.sparkSession, tokenizer_path, end_id, words)(F.col(text)).alias("ids"))
    cuts = F.sequence(F.lit(0), (F.octet_length("ids") / 4 - 1).cast("int"), F.lit(capacity))
    cut = ids.select(*keys, "ids", F.posexplode(cuts).alias("piece", "start"))
    cut = cut.withColumn("ids", F.substring("ids", F.col("start") * 4 + 1, F.lit(capacity * 4)))
    length = (F.octet_length("ids") / 4).cast("long")
    return cut.select(*keys, "piece", F.col("start").cast("long"), length.alias("length"), "ids")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096, keys: tuple[str, ...] = ("doc_id",),
    words: int = WORDS,
) -> DataFrame:
    """The place of every piece of every document, with its keys and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, keys, words=words)
    narrow = pieces.select(*keys, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(narrow, capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
