"""Phrases whose words come together far more often than apart, for each language.

Every word starts one window: itself and the words after it in the same piece of text, up to
the longest phrase, padded where the piece ends. Windows alone are counted. A phrase of fewer
words is a prefix of the windows that start with it, so one ROLLUP over the window's columns
gives the counts of all lengths, and of all words of a language at its top.

A window whose first two words are rare together can't hold a phrase that is frequent. A first
pass counts hashed pairs, and windows end where a pair is too rare, so that nearly all of the
long tail is counted as single words. The frequent pairs go to the workers as a bit array of
bounded size; a pair let through by mistake only makes a window longer, and no count depends
on it. Words are 64-bit hashes until the best phrases are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size, contents
from cambio.llm.word_hashes import BLOCK, mixed, run_hashes
from cambio.session import materialize, small_side
from cambio.sources.tables import read_table

#: Words in the longest phrase, how often a phrase must occur, and phrases listed by language.
LONGEST, LEAST, LISTED = 4, 30, 2000
#: A phrase is part of a longer one that has at least so many percent of its occurrences.
COVERED = 80
#: A score of one, for words that never come apart.
SCALE = 1_000_000
#: Language of documents without one.
UNKNOWN = "und"
#: The bit array has this many bits for each frequent pair, up to 2**27 in all (16 MB).
BITS_EACH, MOST_BITS = 16, 1 << 27
#: Parts of a language that are ranked by themselves before the language is.
RANKED_APART = 64

_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
#: Bytes by kind: part of a word, white space inside a piece, end of a piece.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = 1
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Words:
    """The words of several texts in a row: their hashes, pieces and texts."""

    def __init__(self, texts: list[bytes]):
        self.content = b"\n".join([*texts, b""]).lower()
        array = np.frombuffer(self.content, np.uint8)
        kinds = _KINDS[array]
        inside = np.concatenate([[False], kinds == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.texts = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), self.starts, "right")
        found, i = [np.zeros(0, np.uint64)], 0
        while i < len(self.starts):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + BLOCK, "right")))
            found.append(run_hashes(_VALUES[array[at : self.ends[j - 1]]], self.starts[i:j] - at, self.ends[i:j] - at))
            i = j
        self.hashes = np.maximum(np.concatenate(found), 1)  # zero is the padding

    def pairs(self, langs: np.ndarray) -> np.ndarray:
        """A hash of each word's language, itself and the next word; zero at the end of a piece."""
        found = np.zeros(len(self.hashes), np.uint64)
        if len(found):
            joined = mixed(self.hashes[:-1] ^ langs[self.texts[:-1]]) + self.hashes[1:]
            found[:-1] = np.where(self.pieces[1:] == self.pieces[:-1], mixed(joined), 0)
        return found


def languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The language of each text, and a number for each of them that is the same everywhere."""
    names = [UNKNOWN if x is None else x for x in batch["lang"].to_pylist()]
    found = Words([x.encode().hex().encode() or b"-" for x in names]).hashes
    return names, found


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for the hash of each pair of words that is frequent in a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            pairs = Words(contents(batch)).pairs(languages(batch)[1])
            found, counts = np.unique(pairs[pairs != 0], return_counts=True)
            yield pa.record_batch({"pair": found.view(np.int64), "n": counts})

    counted = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = materialize(counted.where(F.col("n") >= least).select("pair"), "frequent-pairs")
    size = 64
    while size < min(MOST_BITS, BITS_EACH * pairs.count()):
        size *= 2
    slot = F.col("pair").bitwiseAND(size - 1)
    words = pairs.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, int(pair & {size - 1} & 63)))").alias("bits"))
    rows, found = words.toArrow(), np.zeros(size // 64, np.int64)
    found[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return found.view(np.uint64)


def counted_windows(docs: DataFrame, least: int) -> DataFrame:
    """How often each padded window occurs: ``lang``, a column for each word, ``n``."""
    bits = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            names, langs = languages(batch)
            words = Words(contents(batch))
            pairs = words.pairs(langs)
            slots = pairs & np.uint64(64 * len(bits.value) - 1)
            goes_on = (pairs != 0) & ((bits.value[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1)
            lead, open_ = [words.hashes], np.ones(len(pairs), bool)
            for i in range(1, LONGEST):
                open_ = open_ & np.append(goes_on[i - 1 :], np.zeros(i - 1, bool))[: len(pairs)]
                lead.append(np.where(open_, np.append(words.hashes[i:], np.zeros(i, np.uint64))[: len(pairs)], 0))
            whole = langs[words.texts]
            for column in lead:
                whole = mixed(whole + column)
            _, first, counts = np.unique(whole, return_index=True, return_counts=True)
            columns = {name: column[first].view(np.int64) for name, column in zip(_COLUMNS, lead, strict=True)}
            owners = pa.array(words.texts[first])
            yield pa.record_batch({"lang": pa.array(names, pa.string()).take(owners), **columns, "n": counts})

    return docs.mapInArrow(count, f"lang string, {', '.join(f'{x} long' for x in _COLUMNS)}, n long")


def spelled(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``word`` that each hash ``w1`` stands for."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            found = Words(contents(batch))
            distinct, first = np.unique(found.hashes, return_index=True)
            spans = zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)
            texts = pa.array([found.content[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            yield pa.record_batch({"w1": distinct.view(np.int64), "word": texts})

    return docs.mapInArrow(words, "w1 long, word string").join(small_side(hashes), "w1", "left_semi").dropDuplicates(["w1"])


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """The frequent phrases of each ``lang``: ``words`` (hashes) and ``f``; no words for all words."""
    rolled = windows.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    size = LONGEST - F.bit_count("left_out")  # the columns left out are the last ones
    phrases = rolled.where(f"left_out < {2 ** (LONGEST + 1) - 1}").withColumn("size", size.cast("int"))
    padded = F.expr(f"size > 0 and element_at(array({', '.join(_COLUMNS)}), greatest(size, 1)) = 0")
    enough = (F.col("size") == 0) | (F.col("f") >= least)
    return phrases.where(enough & ~padded).select("lang", F.slice(F.array(*_COLUMNS), 1, F.col("size")).alias("words"), "size", "f")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words at the cut that scores lowest: ``a``, ``l``, ``r``, ``score``."""
    whole = phrases.where("size > 1").select("lang", "words", "size", F.col("f").alias("a"))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size - k)"))
    parts = phrases.where(f"size between 1 and {LONGEST - 1}")
    cuts = cuts.join(parts.select("lang", F.col("words").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("words").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr(f"cast(a as decimal(20,0)) * {2 * SCALE} div (cast(l as decimal(20,0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "size", "a").agg(worst).select("lang", "words", "size", "a", "cut.l", "cut.r", "cut.score")


def uncovered(phrases: DataFrame, scores: DataFrame, covered: int) -> DataFrame:
    """The scored phrases that are no part of a longer phrase with nearly as many occurrences."""
    longer = phrases.where("size > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("at", F.explode(F.expr("sequence(1, size - n + 1)")))
    most = longer.groupBy("lang", F.expr("slice(words, at, n)").alias("words")).agg(F.max("f").alias("longer"))
    inside = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {covered}")
    return scores.join(most, ["lang", "words"], "left").where(~F.coalesce(inside, F.lit(False))).drop("longer")


def best(phrases: DataFrame, docs: DataFrame, listed: int) -> DataFrame:
    """The first phrases of each language by score, occurrences and text.

    A language may have very many, so parts of it are ranked first and only their best go on.
    """
    order = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKED_APART))
    for groups in (["lang", part], ["lang"]):  # ties stay until the words are known
        ranked = phrases.withColumn("rank", F.rank().over(Window.partitionBy(*groups).orderBy(*order)))
        phrases = ranked.where(F.col("rank") <= listed).drop("rank")
    phrases = materialize(phrases, "best-phrases")
    parts = phrases.select("lang", "words", F.posexplode("words").alias("at", "w1"))
    hashes = materialize(parts.select("w1").distinct(), "phrase-words")
    parts = parts.join(materialize(spelled(docs, hashes), "spelled-words"), "w1")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    phrases = phrases.join(parts.groupBy("lang", "words").agg(text.alias("phrase")), ["lang", "words"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return phrases.withColumn("rank", rank.cast("long")).where(F.col("rank") <= listed)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, listed: int = LISTED, covered: int = COVERED
) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Words have A-Z as a-z and are parted by spaces and tabs; phrases don't reach over line
    breaks or any of ``.,;:!?``. A phrase that occurs at least ``least`` times is cut in two where that makes it
    weakest: ``a`` is how often it occurs, ``l`` and ``r`` how often its parts do, and ``score``
    is a million times ``2 * a / (l + r)``, rounded down. Phrases inside a longer one with
    ``covered`` percent of their occurrences are left out. ``n`` counts all words of the language.

    Null texts are empty, a null language is ``und``, and repeated rows count each time. Texts of
    any length are read whole; a stretch of text without line break or punctuation has to fit in
    a worker's memory. An empty table gives an empty one, and other columns are ignored.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    phrases = materialize(phrase_counts(counted_windows(texts, least), least), "phrases")
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    found = uncovered(phrases, scored(phrases), covered)
    return best(found, texts, listed).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents table."""
    return collocations(read_table(spark, tables_dir, "documents"))
