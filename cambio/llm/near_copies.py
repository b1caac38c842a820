"""Near copies: documents whose sets of word shingles overlap by a given share.

1. Every set gets a MinHash signature. Documents with the same set are one from here on.
2. Signatures are cut into bands, and sets that agree in a band meet in a bucket.
3. In a bucket, signatures are compared in batches. After each batch, the posterior of the
   similarity given the matches so far (from a uniform prior) tells how likely the pair still
   reaches the threshold; pairs below the chosen miss probability go.
4. Survivors are confirmed on the full sets of shingles.

A family of copies would make a pair for each two of them, though a link between any two
groups is enough to join them. So the first pass takes from each bucket only the most similar
pairs that would connect it, and confirms those. The last pass sends the full sets to the
buckets whose documents are still apart. There all survivors are confirmed in place, the most
similar first, and only links that join something leave the task. It misses no such link, and
documents just below the threshold make no table of pairs. Buckets with very many sets are
split into blocks, and each two blocks are compared by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.components import connected
from cambio.llm.word_hashes import mixed, shingles
from cambio.session import materialize, small_side
from cambio.sources.tables import read_table

#: Bands of a signature and hashes in each. At a similarity of 0.8, two sets miss each other in
#: all bands once in 20,000 times, at 0.85 once in two million.
BANDS, BAND_HASHES = 25, 5
HASHES = BANDS * BAND_HASHES
#: Hashes compared before the next look at the posterior, and the probability of reaching the
#: threshold below which a pair is dropped.
BATCH, MISS = 25, 1e-5
#: Sets of a bucket that are compared with each other in one go.
BLOCK_SETS = 512
#: Texts hashed in one go.
AT_ONCE = 500

_random = np.random.default_rng(20240607)
_MASKS = _random.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(owners: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """The MinHash signature of each text's shingles, zeros where there are none."""
    found = np.zeros((texts, HASHES), np.uint32)
    used, starts = np.unique(owners, return_index=True)
    if len(used):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(HASHES):
            found[used, i] = np.minimum.reduceat((short ^ _MASKS[i]) * _FACTORS[i], starts)
    return found


def needed_matches(threshold: float) -> list[int]:
    """After each batch, the fewest matches with which a pair stays.

    With m of n hashes equal, the similarity reaches the threshold with the probability that
    at most m of n + 1 draws at the threshold succeed.
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m, below = -1, 0.0
        while below < MISS:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def shingle_sets(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """For each row: ``id``, ``n_shingles``, a digest of the set, its signature and its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, AT_ONCE):
                rows = batch.slice(i, AT_ONCE)
                owners, hashes = shingles(rows["text"].to_pylist(), words)
                counts = np.bincount(owners, minlength=rows.num_rows)
                found = signatures(owners, hashes, rows.num_rows)
                digests = np.zeros((rows.num_rows, 2), np.uint64)
                np.add.at(digests, owners, np.stack([hashes, mixed(hashes)], axis=1))
                parts = found.reshape(rows.num_rows, BANDS, BAND_HASHES).astype(np.uint64)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
                for j in range(BAND_HASHES):
                    bands = mixed(bands + parts[:, :, j])
                yield pa.record_batch({
                    "id": rows["id"],
                    "n_shingles": counts,
                    "digest": pa.array([x.tobytes() for x in digests], pa.binary()),
                    "signature": pa.array([x.tobytes() for x in found], pa.binary()),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                })

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, digest binary, signature binary, bands array<long>")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches, each as one table."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        codes = np.stack([np.asarray(batch[key]) for key in keys])
        cuts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = table.slice(start, end - start)
            if kept and start == 0 and any(kept[0][key][0] != part[key][0] for key in keys):
                yield pa.concat_tables(kept)
                kept = []
            elif kept and start:
                yield pa.concat_tables(kept)
                kept = []
            kept.append(part)
    if kept:
        yield pa.concat_tables(kept)


def surviving_pairs(sets: pa.Table, needed: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows in different components that stay through all batches, with their matches."""
    count = sets.num_rows
    found = np.frombuffer(b"".join(sets["signature"].to_pylist()), np.uint32).reshape(count, HASHES)
    component, size, side = (np.asarray(sets[x]) for x in ("component", "n_shingles", "side"))
    one_block = sets["left"][0].as_py() == sets["right"][0].as_py()
    lefts, rights, matches = [], [], []
    for i in range(count):
        if not one_block and side[i]:
            continue
        others = np.arange(i + 1, count) if one_block else np.flatnonzero(side)
        fits = np.minimum(size[others], size[i]) >= threshold * np.maximum(size[others], size[i]) - 1e-9
        others = others[(component[others] != component[i]) & fits]
        equal = np.zeros(len(others), np.int64)
        for batch, least in enumerate(needed):
            if not len(others):
                break
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            equal = equal + (found[others, part] == found[i, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        lefts.append(np.full(len(others), i))
        rights.append(others)
        matches.append(equal)
    return np.concatenate([[], *lefts]).astype(int), np.concatenate([[], *rights]).astype(int), np.concatenate([[], *matches])


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets share so many percent of their union."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def meeting_here(sets: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of the pairs, those that share no earlier band, so that each pair counts in one bucket."""
    found = np.frombuffer(b"".join(sets["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, BAND_HASHES)
    here, band = np.ones(len(left), bool), sets["band"][0].as_py()
    for earlier in range(band):
        here &= (found[left, earlier] != found[right, earlier]).any(axis=1)
    return here


def connecting(
    left: np.ndarray, right: np.ndarray, matches: np.ndarray, component: np.ndarray, holds: Callable[[int], bool] = lambda i: True
) -> list[int]:
    """Of the pairs that hold, the most similar ones that join all components that any of them join."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = x = parent.get(parent[x], parent[x])
        return x

    kept = []
    for i in np.argsort(-matches, kind="stable").tolist():
        a, b = root(int(component[left[i]])), root(int(component[right[i]]))
        if a != b and holds(i):
            parent[a] = b
            kept.append(i)
    return kept


def connecting_pairs(members: DataFrame, threshold: float, full: DataFrame | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share a bucket and would connect its components.

    ``members`` has a row for each set and bucket. Pairs may reach the threshold; with the
    ``full`` sets (``id`` and sorted ``hashes``) they do, and none that joins anything is missing.
    """
    needed, percent, exact = needed_matches(threshold), round(100 * threshold), full is not None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in groups_of(batches, ["bucket", "left", "right"]):
            left, right, matches = surviving_pairs(sets, needed, threshold)
            component = np.asarray(sets["component"])
            if exact:
                here = meeting_here(sets, left, right)
                left, right, matches = left[here], right[here], matches[here]
                hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets["hashes"]]
                kept = connecting(left, right, matches, component, lambda i: similar(hashes[left[i]], hashes[right[i]], percent))
            else:
                kept = connecting(left, right, matches, component)
            left, right = left[kept], right[kept]
            if len(left):
                ids = np.asarray(sets["id"])
                yield pa.record_batch({"a": np.minimum(ids[left], ids[right]), "b": np.maximum(ids[left], ids[right])})

    # A bucket of several blocks has a group for each two of them, and for each by itself. To
    # connect most of them, it is enough to compare each block with itself and the first.
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), (F.min("component") != F.max("component")).alias("apart")
    )
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes.where("apart"), "bucket").withColumn("blocks", blocks).withColumn("own", own)
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not exact:
        others = F.when(F.col("own") == 0, others).otherwise(F.array(F.lit(0), F.col("own")))
    else:
        dealt = dealt.join(full, "id")
    dealt = dealt.withColumn("other", F.explode(others)).select(
        "bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
        (F.col("own") > F.col("other")).alias("side"), "band", "id", "component", "n_shingles", "signature",
        *(["hashes"] if exact else []),
    )
    keys = ["bucket", "left", "right"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(compare, "a long, b long").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold. ``sets``: ``id`` and sorted ``hashes``."""
    percent = round(100 * threshold)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                keep.append(similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def full_sets(docs: DataFrame, ids: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """The sorted shingle hashes of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, AT_ONCE):
                rows = batch.slice(i, AT_ONCE)
                owners, hashes = shingles(rows["text"].to_pylist(), words)
                parts = np.split(hashes, np.searchsorted(owners, np.arange(1, rows.num_rows)))
                yield pa.record_batch({"id": rows["id"], "hashes": pa.array([x.tobytes() for x in parts], pa.binary())})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = rows.join(small_side(ids), "id", "left_semi").mapInArrow(collect, "id long, hashes binary")
    return found.dropDuplicates(["id"])


def near_copy_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each row: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without ASCII white space, with A-Z as a-z, and a set has the distinct runs
    of ``words`` words, or all words if there are fewer. Documents are linked if the shared
    part of their sets is at least ``threshold`` (in whole percent) of the union. A component
    is named by its smallest key, whose document is kept. Documents without words (null,
    empty or blank) are linked with nothing. Rows that repeat a key have the same result.
    """
    all_sets = materialize(shingle_sets(docs, words, key, text), "shingle-sets")
    filled = all_sets.where("n_shingles > 0")
    groups = materialize(filled.groupBy("digest").agg(F.min("id").alias("id")), "set-groups")
    distinct = filled.join(groups.select("id"), "id", "left_semi").dropDuplicates(["id"])
    banded = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(shared.select("bucket"), "bucket"), "buckets")
    ids = materialize(members.select("id").distinct(), "candidates")
    sketches = materialize(distinct.select("id", "n_shingles", "signature").join(ids, "id"), "sketches")
    sets = materialize(full_sets(docs, ids, words, key, text), "full-sets")

    component = ids.select("id", F.col("id").alias("component"))
    links = None
    for last in (False, True):
        known = members.join(sketches.join(component, "id"), "id")
        pairs = materialize(connecting_pairs(known, threshold, sets if last else None), "pairs")
        found = pairs if last else confirmed(pairs, sets, threshold)
        links = found if links is None else links.unionByName(found)
        links = materialize(links, "links")
        joined = connected(links).withColumnRenamed("node", "id")
        component = materialize(
            ids.join(joined, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "components"
        )
    named = groups.join(component, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    result = all_sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    result = result.join(named, "digest", "left").withColumn("component_id", F.coalesce("component", "id"))
    return result.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their component at 85 percent of shared runs of three words."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), words=3, threshold=0.85)
