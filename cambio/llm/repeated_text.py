"""Passages that occur more than once in a corpus, found with suffix arrays, and their removal.

A string of ``length`` bytes is repeated if it also starts anywhere else. Suffixes are taken
at sampled positions only, picked by content: the position in each window of ``length`` bytes
whose next ``HEAD`` bytes have the smallest hash. Equal windows pick the same position, so
two copies of a long string always share a sampled suffix, at about one in eighty positions.

1. Documents arrive in batches. A batch gets a suffix array: the places of its sampled suffixes
   in order of the hash of their first bytes. Arrays form levels of doubling size. A new batch is
   merged with the levels of its own size into the next one and scanned on the way: neighbours
   with the same beginning are matches. With larger levels it is scanned without changing them.
2. Around matching suffixes, all windows that picked them are compared in full
   length. These windows overlap each other, so the first and the last repeated one say which
   bytes they cover together. A task compares all surroundings of one beginning; where there
   are too many for that, their windows become rows that are counted over the cluster.
3. Covered bytes are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio import settings
from cambio.llm.near_copies import groups_of
from cambio.llm.word_hashes import mixed, run_hashes
from cambio.session import materialize, small_side
from cambio.sources.tables import read_table

#: Bytes of a suffix that its place in the array depends on.
HEAD = 32
#: Batches that a corpus is indexed in when it comes as one table.
BATCHES = 2
#: Bytes sampled in one go. Longer texts are cut into overlapping pieces.
PIECE_BITS = 18
#: Different surroundings of one beginning that a task compares; windows of more are counted as rows.
SURROUNDINGS = 20_000
#: Surroundings whose windows are held at once, apart from those that the last beginning has beyond.
COMPARED = 1000

#: Where a suffix is: its text, the hash of its first bytes, and the first and last window around it.
PLACE = ("id", "head", "low", "high")
PLACE_TYPES = "id long, head long, low int, high int"

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def pieces(contents: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: the bytes, where each text's part begins, its text and offset."""
    size, parts, total = 1 << PIECE_BITS, [], 0
    for i, content in enumerate(contents):
        for start in range(0, max(len(content) - length + 1, 0), size - length + 1):
            part = content[start : start + size]
            if parts and total + len(part) > size:
                yield _block(parts)
                parts, total = [], 0
            parts.append((part, i, start))
            total += len(part)
    if parts:
        yield _block(parts)


def _block(parts: list[tuple[bytes, int, int]]) -> tuple[bytes, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *[len(part) for part, _, _ in parts]])
    return b"".join(part for part, _, _ in parts), starts, np.array([(i, start) for _, i, start in parts])


def sampled_suffixes(contents: list[bytes], length: int) -> Iterator[dict[str, np.ndarray]]:
    """Sampled suffixes: the text, the hash of the first bytes (``head``), and the first and last
    start (``low``, ``high``) of the windows that picked it."""
    span = length - HEAD + 1
    low_bits = np.uint64(PIECE_BITS + 1)
    for content, starts, texts in pieces(contents, length):
        values = _BYTES[np.frombuffer(content, np.uint8)]
        at = np.arange(len(values) - HEAD + 1)
        heads = run_hashes(values, at, at + HEAD)
        least = (heads >> low_bits << low_bits) | at.astype(np.uint64)  # of equals, the leftmost
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        owner = np.searchsorted(starts, np.arange(len(least)), "right") - 1
        whole = np.flatnonzero(np.arange(len(least)) + length <= starts[owner + 1])
        picked = (least[whole] & np.uint64((1 << (PIECE_BITS + 1)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
        last = np.concatenate([first[1:], [len(picked)]]) - 1
        owner = owner[whole[first]]
        move = texts[owner, 1] - starts[owner]
        yield {
            "text": texts[owner, 0], "head": heads[picked[first]].view(np.int64),
            "low": (whole[first] + move).astype(np.int32), "high": (whole[last] + move).astype(np.int32),
        }


def flag_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes, with ``again`` where a neighbour in the same task has the same ``head``.

    ``border`` marks one suffix of the first and one of the last ``head``, whose neighbours may be
    in another task.
    """

    def flagged(batch: pa.RecordBatch, before: int | None, after: int | None) -> pa.RecordBatch:
        heads = np.asarray(batch["head"])
        same = np.concatenate([[heads[0] == before], heads[1:] == heads[:-1], [heads[-1] == after]])
        border = np.zeros(len(heads), bool)
        border[0] = before is None
        border[-1] |= after is None and heads[-1] != first
        return pa.record_batch({**{x: batch[x] for x in PLACE}, "again": same[1:] | same[:-1], "border": border})

    held, before, first = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is None:
            first = batch["head"][0].as_py()
        else:
            yield flagged(held, before, batch["head"][0].as_py())
            before = held["head"][-1].as_py()
        held = batch
    if held is not None:
        yield flagged(held, before, None)


class SuffixLevels:
    """Suffix arrays of doubling size: per level the number of batches it holds and its table.

    An array is sorted over the whole cluster by ``head`` and then by place, so a beginning that
    very many suffixes have is spread over tasks.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.older: list[DataFrame] = []

    @staticmethod
    def _scanned(tables: list[DataFrame]) -> DataFrame:
        both = tables[0].select(*PLACE)
        for table in tables[1:]:
            both = both.unionByName(table.select(*PLACE))
        order = ["head", "id", "low"]
        both = both.repartitionByRange(*order).sortWithinPartitions(*order)
        return materialize(both.mapInArrow(flag_neighbours, f"{PLACE_TYPES}, again boolean, border boolean"), "suffix-level")

    @staticmethod
    def _matches(array: DataFrame) -> DataFrame:
        """The suffixes of a scanned array that share their beginning with another one."""
        borders = array.where("border").groupBy("head").agg(F.count("*").alias("n")).where("n > 1")
        apart = array.where("border and not again").join(borders, "head", "left_semi")
        return array.where("again").unionByName(apart).select(*PLACE)

    def add(self, suffixes: DataFrame) -> None:
        """Indexes a batch: merges levels while two have the same size, and scans the larger ones."""
        arrays, size = [suffixes], 1
        while self.levels and self.levels[-1][0] == size:
            arrays.append(self.levels.pop()[1])
            size *= 2
        if self.levels:
            self.older.append(self._scanned([suffixes, *[table for _, table in self.levels]]))
        self.levels.append((size, self._scanned(arrays)))

    def matches(self) -> DataFrame:
        """All suffixes so far whose beginning another suffix has, each once."""
        found = [self._matches(array) for array in (*self.older, *[table for _, table in self.levels])]
        together = found[0]
        for more in found[1:]:
            together = together.unionByName(more)
        return together.distinct() if len(found) > 1 else together


def windows(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes: their hashes, the position of the content, and their starts in it."""
    sizes = np.array([len(x) for x in contents])
    counts = sizes - length + 1
    values = _BYTES[np.frombuffer(b"".join(contents), np.uint8)]
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = place + (np.cumsum(sizes) - sizes)[row]
    return run_hashes(values, starts, starts + length), row, place


def repeated_windows(groups: Iterator[pa.Table], length: int) -> Iterator[pa.RecordBatch]:
    """For each surrounding, its first and last repeated window, counted from its start.

    A group has the different surroundings of one beginning; ``copies`` says how often each
    occurs.
    """

    def found(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables)
        hashes, row, place = windows(table["around"].to_pylist(), length)
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        again |= np.asarray(table["copies"])[row] > 1
        row, place = row[again], place[again]
        rows, first = np.unique(row, return_index=True)
        last = np.concatenate([first[1:], [len(row)]]).astype(int) - 1
        keys = np.asarray(table["around_hash"])[rows]
        return pa.record_batch({"around_hash": keys, "first": place[first], "last": place[last] if len(rows) else place[:0]})

    kept, rows = [], 0
    for group in groups:
        kept.append(group)
        rows += group.num_rows
        if rows >= COMPARED:
            yield found(kept)
            kept, rows = [], 0
    if kept:
        yield found(kept)


def counted_windows(surroundings: DataFrame, length: int) -> DataFrame:
    """What ``repeated_windows`` finds, for any number of surroundings of one beginning.

    Each window is one row, and rows are counted by beginning and hash over the cluster.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                hashes, row, place = windows(part["around"].to_pylist(), length)
                own = {x: part[x].take(pa.array(row)) for x in ("head", "around_hash", "copies")}
                yield pa.record_batch({**own, "window": hashes.view(np.int64), "place": place})

    rows = surroundings.mapInArrow(hashed, "head long, around_hash long, copies long, window long, place long")
    rows = materialize(rows, "windows")
    again = rows.groupBy("head", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("head", "window")
    found = rows.join(small_side(materialize(again, "repeated-windows")), ["head", "window"])
    return found.groupBy("around_hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))


def repeated_spans(docs: DataFrame, length: int, batches: int = BATCHES) -> DataFrame:
    """For each ``id`` with repeated strings: ``spans``, the starts and ends of covered bytes.

    ``docs`` has ``id`` and ``content`` (binary). Spans that touch are one. The number of
    ``batches`` has no effect on the result.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for found in sampled_suffixes(batch["content"].to_pylist(), length):
                yield pa.record_batch({"id": ids.take(pa.array(found.pop("text"))), **found})

    suffixes = materialize(docs.mapInArrow(sample, PLACE_TYPES), "suffixes")
    index = SuffixLevels()
    for batch in range(batches):
        index.add(suffixes.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    places = index.matches().groupBy("id").agg(F.collect_list(F.struct("head", "low", "high")).alias("places"))

    around = F.expr(f"transform(places, x -> struct(x.head, x.low, substring(content, x.low + 1, x.high - x.low + {length}) AS around))")
    members = docs.join(places, "id").select("id", F.explode(around).alias("x")).select("id", "x.*")
    members = materialize(members.withColumn("around_hash", F.xxhash64("head", "around")), "surroundings")
    distinct = members.groupBy("head", "around_hash", "around").agg(F.count("*").alias("copies"))
    many = members.groupBy("head").agg(F.approx_count_distinct("around_hash").alias("n")).where(F.col("n") > SURROUNDINGS)
    many = small_side(materialize(many.select("head"), "frequent"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from repeated_windows(groups_of(batches, ["head"]), length)

    sorted_groups = distinct.join(many, "head", "left_anti").repartition("head").sortWithinPartitions("head")
    found = sorted_groups.mapInArrow(compare, "around_hash long, first long, last long")
    if not many.isEmpty():
        found = found.unionByName(counted_windows(distinct.join(many, "head", "left_semi"), length))
    start, end = (F.col("low") + F.col("first")).alias("start"), (F.col("low") + F.col("last") + length).alias("end")
    spans = members.select("id", "low", "around_hash").join(found, "around_hash").select("id", start, end)
    rows = Window.partitionBy("id").orderBy("start").rowsBetween
    before = F.max("end").over(rows(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.when(F.col("start") <= before, 0).otherwise(1))
    spans = spans.withColumn("run", F.sum("apart").over(rows(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return materialize(spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def without_repeats(
    docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", as_text: bool = False
) -> DataFrame:
    """For each row: its key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary) and ``rest``.

    Every byte that lies in a string of ``length`` bytes which also starts elsewhere, in the
    same text or another, is removed, the first occurrence too. What remains may cut a
    character in two; ``as_text`` makes ``kept`` a string without such parts. ``rest`` has the other columns of ``docs``. A null text counts as empty.
    Rows that repeat a key should have the same text, and rows without a key are left whole.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    others = F.struct(*[F.col(f"`{x}`") for x in docs.columns if x not in (key, text)] or [F.lit(0).alias("none")])
    rows = docs.select(F.col(key).cast("long").alias("id"), content.alias("content"), others.alias("rest"))
    spans = repeated_spans(rows.drop("rest"), length)
    if (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= settings.BROADCAST_MAX_ROWS:
        spans = F.broadcast(spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for content, spans in zip(batch["content"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                end, gone, parts = 0, 0, []
                for span in sorted(spans or [], key=lambda x: x["start"]):
                    parts.append(content[end : span["start"]])
                    end = span["end"]
                    gone += end - span["start"]
                left = b"".join([*parts, content[end:]])
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                removed.append(gone)
                runs.append(len(parts))
            yield pa.record_batch({
                key: batch["id"], "n_bytes": pa.array([len(x) for x in batch["content"].to_pylist()], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                "rest": batch["rest"],
            })

    joined = rows.join(spans, "id", "left")
    rest = rows.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}, rest {rest}")


def cut_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only what ``without_repeats`` keeps as text; rows that keep nothing go.

    Rows that were empty before stay. Texts are decoded in the task that cuts them: a second
    Python step there would start another Python worker for each core, which then stays.
    """
    cut = without_repeats(docs, length, key, text, as_text=True).where("n_bytes = 0 or n_removed < n_bytes")
    own = {key: F.col(key), text: F.col("kept")}
    return cut.select([own.get(x, F.col(f"rest.`{x}`")).alias(x) for x in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
