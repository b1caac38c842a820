"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

A bit of a fingerprint is set if it is set in more than half of the hashes of a text's word
shingles. All fingerprints are compared, exactly. Equal ones are one from the start. The rest
are sorted by how many bits are set and cut into tiles of bounded size. Two fingerprints differ
in at least as many bits as their counts of set bits do, so most pairs of tiles are skipped by
the counts of their quarters alone. The others are compared with numpy: exclusive or, then a
count of the bits left.

A large group of near copies has links between almost any two members. A pair of tiles only
reports those that join something new, which keeps every group whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size, contents
from cambio.llm.components import connected
from cambio.session import materialize, small_side
from cambio.sources.tables import read_table

#: Seed of the shingle hashes.
SEED = 42
#: Fingerprints in a tile, and rows of a tile compared at once.
TILE, ROWS = 8192, 16
#: Shingles whose bits are counted at once.
SHINGLES = 1 << 16


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """The fingerprint of each text, zero for one without words.

    Words are runs without ASCII white space, with A-Z as a-z. A shingle is so many words with
    a space between each two, or all of them if there are fewer; repeated ones count each time.
    """
    content = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    space = (content == 32) | ((content >= 9) & (content <= 13))
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    owners = np.searchsorted(text_ends, first, "right")
    kept = ~space
    kept[1:] |= ~space[:-1]  # one white-space byte after each word
    places = np.cumsum(kept) - 1
    starts = places[first]
    joined = np.where(space, np.uint8(32), content)[kept].tobytes()
    ends = np.append(starts[1:], len(joined)) - 1
    counts = np.bincount(owners, minlength=len(texts))
    last = np.cumsum(counts)[owners] - 1  # the last word of each word's text
    at = np.arange(len(starts))
    used = np.flatnonzero((at + words - 1 <= last) | ((counts[owners] < words) & (at == last - counts[owners] + 1)))
    owners, begins, ends = owners[used], starts[used], ends[np.minimum(used + words - 1, last[used])]
    ones, digest = np.zeros((len(texts), 64), np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(used), SHINGLES):
        part = slice(i, i + SHINGLES)
        spans = zip(begins[part].tolist(), ends[part].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        found, cuts = np.unique(owners[part], return_index=True)
        ones[found] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    total = np.bincount(owners, minlength=len(texts))
    return np.packbits(2 * ones > total[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


def with_fingerprints(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """For each row: its ``key`` and ``fingerprint``, as a signed integer."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints(contents(batch), words).view(np.int64)})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, f"key {docs.schema[key].dataType.simpleString()}, fingerprint long")


def joining(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius`` bits that join all that any such pairs join.

    Pairs have one side in each array, or both in ``left`` if there is no other.
    """
    both = left if right is None else np.concatenate([left, right])
    offset = 0 if right is None else len(left)
    others, group = both[offset:], np.arange(len(both))
    found: list[tuple[int, int]] = []
    for i in range(0, len(left), ROWS):
        near = np.bitwise_count(left[i : i + ROWS, None] ^ others) <= radius
        if right is None:
            near[:, : i + 1] = False  # met before, or the fingerprint itself
        for row in np.flatnonzero(near.any(axis=1)).tolist():
            matches = np.flatnonzero(near[row]) + offset
            own = group[i + row]
            matches = matches[group[matches] != own]
            if len(matches):
                joined, first = np.unique(group[matches], return_index=True)
                found += [(i + row, j) for j in matches[first].tolist()]
                group[np.isin(group, joined)] = own
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return both[pairs[:, 0]], both[pairs[:, 1]]


def set_bits(values: Column) -> list[Column]:
    """How many bits are set in each quarter of 64-bit integers."""
    return [F.bit_count(F.shiftrightunsigned(values, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]


def tiles_of(values: DataFrame) -> DataFrame:
    """Distinct fingerprints in rows of up to ``TILE``, sorted by their set bits.

    ``tile`` names a row by its first fingerprint. ``low`` and ``high`` bound the set bits of the
    whole fingerprints, ``lows`` and ``highs`` those of each quarter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate([rest, np.asarray(batch["fingerprint"]).view(np.uint64)])
            while len(rest) >= TILE or (batch is None and len(rest)):
                tile, rest = rest[:TILE], rest[TILE:]
                counts = np.bitwise_count(tile)
                quarters = np.bitwise_count(tile.view(np.uint16).reshape(-1, 4)).astype(np.int32)
                yield pa.record_batch({
                    "tile": tile[:1].view(np.int64), "low": pa.array([int(counts.min())], pa.int32()),
                    "high": pa.array([int(counts.max())], pa.int32()), "lows": pa.array([quarters.min(axis=0)], pa.list_(pa.int32())),
                    "highs": pa.array([quarters.max(axis=0)], pa.list_(pa.int32())), "fingerprints": pa.array([tile.tobytes()], pa.binary()),
                })

    quarters = set_bits(F.col("fingerprint"))
    order = values.select("fingerprint", F.bit_count("fingerprint").alias("ones"), *[x.alias(f"q{i}") for i, x in enumerate(quarters)])
    by = ["ones", "q0", "q1", "q2", "q3", "fingerprint"]
    ordered = order.repartitionByRange(*by).sortWithinPartitions(*by).select("fingerprint")
    schema = "tile long, low int, high int, lows array<int>, highs array<int>, fingerprints binary"
    return ordered.mapInArrow(cut, schema)


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Each two tiles, or one with itself, whose set bits allow fingerprints within ``radius`` bits."""
    bounds = tiles.drop("fingerprints")
    left = bounds.withColumn("at", F.explode(F.sequence("low", F.col("high") + radius))).alias("l")
    right = bounds.withColumn("at", F.col("low")).alias("r")
    once = F.expr("r.low > l.low or r.tile >= l.tile")  # as r.low is never less
    apart = F.expr("""aggregate(zip_with(
        zip_with(l.lows, r.highs, (x, y) -> x - y), zip_with(r.lows, l.highs, (x, y) -> x - y),
        (x, y) -> greatest(x, y, 0)), 0, (x, y) -> x + y)""")
    return left.join(right, "at").where(once & (apart <= radius)).select(F.col("l.tile").alias("left"), F.col("r.tile").alias("right"))


def close_pairs(values: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all within ``radius`` bits of each other."""
    tiles = materialize(tiles_of(values), "tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (np.frombuffer(batch[x][row].as_buffer(), np.uint64) for x in ("lefts", "rights"))
                same = batch["left"][row] == batch["right"][row]
                a, b = joining(left, None if same else right, radius)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    pairs = tile_pairs(tiles, radius)
    pairs = pairs.join(tiles.select(F.col("tile").alias("left"), F.col("fingerprints").alias("lefts")), "left")
    pairs = pairs.join(tiles.select(F.col("tile").alias("right"), F.col("fingerprints").alias("rights")), "right")
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows, but each takes long
    return pairs.repartition(tasks, "left", "right").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 5, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked, and the smallest key that
    links lead to names a component. Texts without words (null, empty or blank) have the
    fingerprint zero and are linked like others. Rows that repeat a key or a text keep a row
    each; a component that has only null keys has a null id. Texts of any length are read whole,
    and other columns are ignored. An empty table gives an empty one.
    """
    rows = materialize(with_fingerprints(docs, words, key, text), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = materialize(close_pairs(distinct.select("fingerprint"), radius), "links")
    joined = connected(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(named.join(ids, "component").select("fingerprint", "component_id"), "components")
    return rows.join(small_side(named), "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_simhashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the fingerprint of their runs of three words and their component."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), words=3)
