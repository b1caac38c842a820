"""Fingerprints of documents that tell how much two versions share.

A text is a set of passages: its paragraphs, cut further after words that their own hash
picks, so that an edit changes only the passages it touches. The fingerprint is an invertible
Bloom lookup table: every passage adds its digest to three cells. Subtracting the cells of
two texts cancels what they share, and peeling cells that hold a single digest recovers the
passages in which they differ. If cells remain that can't be peeled, the subtraction is
repeated with twice the cells. The likeness of two texts is twice the shared passages over
all passages of both.

A fingerprint has enough cells to recover all passages of its own text. It can therefore be
compared with any other fingerprint later, of whatever size, without the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size
from cambio.llm.word_hashes import mixed, run_hashes, word_hashes
from cambio.sources.tables import read_table

#: A passage ends after one word in so many.
PASSAGE_WORDS = 6
#: Bytes of a cell: its number of digests, their sum and the sum of their check values.
COUNT, TOTAL, CHECK = 2, 6, 4
DIGEST_BITS, CHECK_BITS = np.uint64(2 ** (8 * TOTAL) - 1), np.uint64(2 ** (8 * CHECK) - 1)
#: Documents compared in one go.
AT_ONCE = 256


class Passages:
    """The distinct passages of some texts: the text's position and the digest, sorted."""

    def __init__(self, texts: Sequence[str | None]):
        hashes, owners, lines = word_hashes(texts)
        last = np.ones(len(hashes), bool)
        last[:-1] = (owners[1:] != owners[:-1]) | (lines[1:] != lines[:-1])
        last |= hashes % np.uint64(PASSAGE_WORDS) == 0
        ends = np.flatnonzero(last) + 1
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        digests, owners = run_hashes(hashes, starts, ends) & DIGEST_BITS, owners[starts]
        order = np.lexsort((digests, owners))
        digests, owners = digests[order], owners[order]
        first = np.ones(len(digests), bool)
        first[1:] = (owners[1:] != owners[:-1]) | (digests[1:] != digests[:-1])
        self.digests, self.owners = digests[first], owners[first]
        self.counts = np.bincount(self.owners, minlength=len(texts))


def rounded(widths: np.ndarray) -> np.ndarray:
    """The widths, rounded up to a few steps so that versions of a text mostly have the same."""
    steps = 1 << np.maximum(np.log2(np.maximum(widths, 1)).astype(np.int64) - 2, 0)
    return -(-widths // steps) * steps


class Cells:
    """Lookup tables of many texts in a row, each of three parts of its own width.

    A cell has the number of its digests, their sum and the sum of their check values.
    """

    def __init__(self, widths: np.ndarray):
        self.widths = np.asarray(widths, np.int64)
        self.starts = np.cumsum(3 * self.widths) - 3 * self.widths
        self.owners = np.repeat(np.arange(len(self.widths)), 3 * self.widths)
        self.count = np.zeros(len(self.owners), np.int64)
        self.total = np.zeros(len(self.owners), np.uint64)
        self.check = np.zeros(len(self.owners), np.uint64)

    @classmethod
    def of(cls, passages: Passages) -> Cells:
        """Tables from which all passages of each text can be recovered."""
        cells = cls(rounded(3 + (passages.counts * 9 + 19) // 20))
        cells.add(passages.owners, passages.digests, 1)
        while not (whole := cells.peeled()[3]).all():
            cells = cls(np.where(whole, cells.widths, rounded(cells.widths + cells.widths // 4 + 1)))
            cells.add(passages.owners, passages.digests, 1)
        return cells

    @classmethod
    def parse(cls, fingerprints: Sequence[str]) -> Cells:
        """The tables of stored fingerprints."""
        contents = [base64.b64decode(x) for x in fingerprints]
        size = COUNT + TOTAL + CHECK
        cells = cls(np.array([len(x) // (3 * size) for x in contents], np.int64))
        rows = np.frombuffer(b"".join(contents), np.uint8).reshape(-1, size)
        wide = np.zeros((len(rows), 24), np.uint8)
        wide[:, :COUNT], wide[:, 8 : 8 + TOTAL], wide[:, 16 : 16 + CHECK] = np.split(rows, [COUNT, COUNT + TOTAL], axis=1)
        count, cells.total, cells.check = wide.view("<u8").T.copy()
        cells.count = count.astype(np.int64)
        return cells

    def fingerprints(self) -> list[str]:
        """The cells of each text, in base64."""
        wide = np.stack([self.count.astype(np.uint64), self.total, self.check], axis=1).astype("<u8").view(np.uint8)
        rows = np.concatenate([wide[:, :COUNT], wide[:, 8 : 8 + TOTAL], wide[:, 16 : 16 + CHECK]], axis=1)
        ends = self.starts + 3 * self.widths
        return [base64.b64encode(rows[a:b].tobytes()).decode() for a, b in zip(self.starts, ends, strict=True)]

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray | int) -> np.ndarray:
        """Adds digests to three cells each, or takes them out; returns the cells."""
        places, widths = mixed(digests ^ np.uint64(0xA5A5A5A5A5A5A5A5)), self.widths[owners]
        cells = np.concatenate([
            self.starts[owners] + i * widths + ((places >> np.uint64(20 * i)) & np.uint64(0xFFFFF)).astype(np.int64) % widths
            for i in range(3)
        ])
        signs = np.broadcast_to(np.asarray(signs, np.int64), digests.shape)
        factor = signs.astype(np.uint64)  # -1 is 2**64 - 1, which negates
        np.add.at(self.count, cells, np.tile(signs, 3))
        np.add.at(self.total, cells, np.tile(digests * factor, 3))
        np.add.at(self.check, cells, np.tile(mixed(digests) * factor, 3))
        return cells

    def take(self, texts: np.ndarray) -> Cells:
        """The tables of the texts at the given ascending positions."""
        taken = Cells(self.widths[texts])
        own = np.zeros(len(self.widths), bool)
        own[texts] = True
        own = own[self.owners]
        taken.count, taken.total, taken.check = self.count[own], self.total[own], self.check[own]
        return taken

    def minus(self, other: Cells) -> Cells:
        """What is left of these tables without those of the same widths."""
        left = Cells(self.widths)
        left.count, left.total, left.check = self.count - other.count, self.total - other.total, self.check - other.check
        return left

    def peeled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The digests that can be recovered: their texts, themselves and signs; which texts have no others."""
        rest = self.minus(Cells(self.widths))
        found, look = [], np.flatnonzero(rest.count)
        while len(look):
            look = look[np.abs(rest.count[look]) == 1]
            signs = rest.count[look]
            factor = signs.astype(np.uint64)
            digests = (rest.total[look] * factor) & DIGEST_BITS
            pure = ((mixed(digests) * factor) ^ rest.check[look]) & CHECK_BITS == 0
            owners, digests, signs = rest.owners[look[pure]], digests[pure], signs[pure]
            _, once = np.unique(digests + mixed(owners.astype(np.uint64)), return_index=True)
            if not len(once) or len(found) > 1000:  # a false digest could come and go for ever
                break
            found.append((owners[once], digests[once], signs[once]))
            look = np.unique(rest.add(owners[once], digests[once], -signs[once]))
        full = (rest.count != 0) | (rest.total & DIGEST_BITS != 0) | (rest.check & CHECK_BITS != 0)
        whole = np.bincount(rest.owners[full], minlength=len(self.widths)) == 0
        none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        owners, digests, signs = (np.concatenate(x) for x in zip(none, *found, strict=True))
        return owners, digests, signs, whole

    def resized(self, widths: np.ndarray) -> Cells:
        """Tables of other widths with the same digests, recovered where the width changes."""
        changed = self.widths != widths
        new, kept = Cells(widths), ~changed
        cells, own = kept[new.owners], kept[self.owners]
        new.count[cells], new.total[cells], new.check[cells] = self.count[own], self.total[own], self.check[own]
        texts = np.flatnonzero(changed)
        if len(texts):
            owners, digests, signs, _ = self.take(texts).peeled()
            new.add(texts[owners], digests, signs)
        return new


def differences(left: Cells, right: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages that only one of two texts has: the pair's position, digest, and 1 (left) or -1.

    ``left`` and ``right`` have a text of each pair at its position.
    """
    texts, widths, found = np.arange(len(left.widths)), np.maximum(left.widths, right.widths), []
    while len(texts):
        left, right = left.resized(widths), right.resized(widths)
        owners, digests, signs, whole = left.minus(right).peeled()
        own = whole[owners]
        found.append((texts[owners[own]], digests[own], signs[own]))
        again = np.flatnonzero(~whole)
        texts, left, right, widths = texts[again], left.take(again), right.take(again), 2 * widths[again]
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    owners, digests, signs = (np.concatenate(x) for x in zip(none, *found, strict=True))
    return owners, digests, signs


def likeness(left: Cells, right: Cells) -> np.ndarray:
    """The likeness of the two texts at each position, from 0 to 1; 1 for two without words."""
    texts = len(left.widths)
    both = sum(np.bincount(x.owners, x.count, minlength=texts) for x in (left, right)) / 3
    differ = np.bincount(differences(left, right)[0], minlength=texts)
    return np.where(both == 0, 1.0, (both - differ) / np.maximum(both, 1))


def compare_fingerprints(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """The likeness of the texts of stored fingerprints, pair by pair."""
    return likeness(Cells.parse(left), Cells.parse(right))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare(texts: list[str]) -> dict[str, pa.Array]:
    """The columns of ``SCHEMA`` for all texts but the last, each with the one after it."""
    new = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    cells, changed = Cells.of(Passages(texts)), Cells.of(Passages(new))
    here, after = cells.take(np.arange(len(new))), cells.take(np.arange(1, len(texts)))
    return {
        "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in new], pa.string()),
        "fingerprint": pa.array(here.fingerprints(), pa.string()),
        "edited_fingerprint": pa.array(changed.fingerprints(), pa.string()),
        "near_edited": pa.array(likeness(here, changed)),
        "near_next": pa.array(likeness(here, after)),
    }


def with_followers(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text`` in runs of descending order, each ended by the first text of the next run.

    That last row of a run (``part``) is marked ``extra``. Rows that repeat a key are in
    descending order of their texts. Runs are cut at quantiles of the key, so only a number for
    each run goes through the driver, and lost tasks find the same runs again.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(rows.agg(F.percentile_approx("key", shares)).first()[0] or []))
    above = F.size(F.filter(F.lit(bounds) if bounds else F.array(F.lit(0)), lambda x: x >= F.col("key")))
    part = F.when(F.col("key").isNull(), len(bounds)).otherwise(above)
    rows = rows.withColumn("part", part)

    # The first row of each run: its greatest key, and of rows that repeat it the greatest text.
    tops = rows.groupBy("part").agg(F.max("key").alias("top"))
    at_top = rows.join(F.broadcast(tops.withColumnRenamed("part", "run")), (F.col("part") == F.col("run")) & F.col("key").eqNullSafe(F.col("top")))
    firsts = at_top.groupBy("part").agg(F.max("text").alias("text"))
    order = Window.orderBy("part")  # a row for each run
    ahead = tops.select("part", F.lag("part").over(order).alias("before"), F.max("part").over(Window.partitionBy()).alias("end"))
    ends = firsts.join(F.broadcast(ahead), "part").select(
        F.lit(None).cast(rows.schema["key"].dataType).alias("key"), "text", F.coalesce("before", "end").alias("part"), F.lit(True).alias("extra")
    )
    every = rows.withColumn("extra", F.lit(False)).unionByName(ends)
    return every.repartitionById(parts + 1, F.col("part")).sortWithinPartitions("part", "extra", F.desc("key"), F.desc("text"))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text against its edited version and against the next document's text.

    The next document has the next lower key (a number), and the last one is followed by the
    first. The edited version ends in the start of the next document. A null text counts as
    empty, null keys come last, and rows that repeat a key follow each other. Returns the key and
    the columns of ``SCHEMA``; no rows for an empty table. A very long text has to fit in a
    worker's memory a few times over, with its neighbour.
    """
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for whole in by_text_size(batches):
            for i in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(i, AT_ONCE)
                if kept is not None:
                    batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
                kept = batch.slice(batch.num_rows - 1)
                if batch.num_rows > 1:
                    found = pa.record_batch({key: batch["key"].slice(0, batch.num_rows - 1), **compare(batch["text"].to_pylist())})
                    yield found.filter(pa.array([not x for x in batch["extra"].to_pylist()[:-1]]))

    return with_followers(docs, key, text).mapInArrow(sketch, f"`{key}` {kind}, {SCHEMA}")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, and how alike they are."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
