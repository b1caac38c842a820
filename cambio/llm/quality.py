"""A quality classifier from few labels, by co-training on two views of a document.

One classifier sees the words of a text, the other its page data: source, language, length and
layout. Both start from the same labelled documents. In each round, both judge all documents.
Where one of them is sure, its judgement is a label for the other, which counts how often each
of its features occurs in good and in bad documents. At the end the two scores are calibrated
together on labelled documents that neither has learned from, and every document gets the
resulting probability of being good: fit to read and free of abuse.

Weights are fitted on at most ``LABELLED`` labelled documents, those with the smallest hashes
of their keys. Judging and counting cover all documents and run on Spark, so that the driver
only sees the features of the labelled ones and counts of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size
from cambio.llm.word_hashes import mixed, word_hashes
from cambio.sources.tables import read_table

#: Labelled documents to learn from; one in five is held out for calibration.
LABELLED = 12_000
#: Rounds of co-training. A view is sure of a document if at least this share of the held-out
#: documents with as clear a score, and no fewer than so many, are what it takes them for. A
#: view that can't see what makes a document bad is therefore never sure of good ones.
ROUNDS, RIGHT, LEAST_RIGHT = 2, 0.99, 10
#: Features of each view, as a power of two, and documents that must have a feature.
FEATURE_BITS, LEAST_DOCUMENTS = 18, 6
#: Log odds of one view count up to this.
LIMIT = 10.0
#: Bytes of text looked at in one go.
TEXT_BYTES = 1 << 20

Features = tuple[np.ndarray, np.ndarray]  # positions of documents, and a feature that each has


def _distinct(rows: np.ndarray, codes: np.ndarray) -> Features:
    slots = (codes & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)
    both = np.unique(rows.astype(np.int64) << FEATURE_BITS | slots)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _graded(columns: list[np.ndarray]) -> Features:
    """A feature for each number's column and grade."""
    rows = np.tile(np.arange(len(columns[0])), len(columns))
    codes = [mixed((np.asarray(x).astype(np.int64) + (i << 32)).astype(np.uint64)) for i, x in enumerate(columns)]
    return rows, np.concatenate(codes)


def word_view(texts: list[str | None]) -> Features:
    """The words of each text, and how often words are new or repeat the one before."""
    hashes, owners, _ = word_hashes(texts, fold_case=True)
    counts = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
    again = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    repeats = np.bincount(owners[1:][again], minlength=len(texts)) / counts
    rows, codes = _graded([np.ceil(repeats * 10), np.log2(counts)])
    return _distinct(np.concatenate([owners, rows]), np.concatenate([hashes, codes]))


def page_view(texts: list[str | None], names: list[list[str | None]]) -> Features:
    """The named properties (such as source and language), length and layout of each text."""
    shapes = []
    for text in texts:
        content = np.frombuffer((text or "").encode(), np.uint8)
        kinds = np.bincount(_KINDS[content], minlength=5) / max(1, len(content))
        shapes.append([np.log2(len(content) + 1), *np.ceil(np.sqrt(kinds) * 12)])
    rows, codes = _graded(list(np.array(shapes).reshape(len(texts), 6).T))
    for i, column in enumerate(names):
        found, _, _ = word_hashes([f"{i}={value}".replace(" ", "_") for value in column])
        rows, codes = np.concatenate([rows, np.arange(len(texts))]), np.concatenate([codes, found[: len(texts)]])
    return _distinct(rows, codes)


#: Bytes by kind: letters and others, capitals, digits, symbols, line breaks.
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[48:58], _KINDS[10] = 1, 2, 4
_KINDS[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in ".,'-"]] = 3


def scores(features: Features, weights: np.ndarray, count: int) -> np.ndarray:
    """The log odds of each document: the weights of its features and the bias at the end."""
    rows, slots = features
    return np.bincount(rows, weights[slots], minlength=count) + weights[-1]


def fit(features: Features, labels: np.ndarray, seen: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression over labelled documents, by adaptive gradient steps.

    Features count by the log ratio of their shares among good and bad documents, so that a
    rare word which only bad documents have weighs more than a frequent one. ``seen`` adds the
    counts of documents that the other view was sure of: good and bad ones for each feature, and
    all of them at the end. Each kind weighs as much as the labelled ones of its kind at most,
    or else words that few of the bad documents have would no longer stand out.
    They only speak for features on which the labels are silent, with the usual weight of others.
    """
    places, slots = features
    most = np.array([labels.sum(), (1 - labels).sum()])
    seen = seen * np.minimum(1.0, most / np.maximum(1.0, seen[:, -1]))[:, None]
    own = [np.bincount(slots, x[places], minlength=1 << FEATURE_BITS) for x in (labels, 1 - labels)]
    taught = own[0] + own[1] >= LEAST_DOCUMENTS
    counts = [np.where(taught, x, x + extra) for x, extra in zip(own, seen[:, :-1], strict=True)]
    shares = [np.log((x + 1) / (np.where(taught, n, n + extra) + 1)) for x, n, extra in zip(counts, most, seen[:, -1], strict=True)]
    every = np.where(counts[0] + counts[1] >= LEAST_DOCUMENTS, shares[0] - shares[1], 0)
    places, slots = places[taught[slots]], slots[taught[slots]]
    used, slots = np.unique(slots, return_inverse=True)
    ratio = every[used]
    weights = np.zeros(len(used) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(places, (weights[:-1] * ratio)[slots], minlength=len(labels)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        slope = np.append(np.bincount(slots, error[places], minlength=len(used)) * ratio, error.sum()) / max(1, len(labels))
        slope[:-1] += 1e-5 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    usual = float((weights[:-1] * ratio**2).sum() / max(1e-9, (ratio**2).sum()))  # of features that tell something
    found = np.append(every * max(0.0, usual), weights[-1])
    found[used] = weights[:-1] * ratio
    return found


@dataclass
class QualityModel:
    """Weights of both views, and how their scores combine: a factor for each and a constant."""

    words: np.ndarray
    pages: np.ndarray
    combined: np.ndarray

    def good(self, seen: tuple[Features, Features], count: int) -> np.ndarray:
        """The probability that each of so many documents is good."""
        odds = np.stack([scores(seen[0], self.words, count), scores(seen[1], self.pages, count), np.ones(count)])
        return 1 / (1 + np.exp(-self.combined @ np.clip(odds, -LIMIT, LIMIT)))


def sure_from(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The log odds from which on a view is sure that a document is good, and bad."""
    limits = []
    for side, right in ((odds, labels), (-odds, 1 - labels)):
        order = np.argsort(-side, kind="stable")
        count = np.arange(1, len(order) + 1)
        enough = np.flatnonzero((np.cumsum(right[order]) >= RIGHT * count) & (count >= LEAST_RIGHT))
        limits.append(float(side[order[enough[-1]]]) if len(enough) else np.inf)
    return limits[0], -limits[1]


def calibrated(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How the log odds of both views combine best: a factor for each and a constant."""
    odds = np.clip(np.stack([*odds, np.ones(len(labels))]), -LIMIT, LIMIT)
    combined = np.zeros(3)
    for _ in range(40):  # half of Newton's steps towards the best combination, which can't overshoot
        chance = 1 / (1 + np.exp(-combined @ odds))
        curve = (odds * (chance * (1 - chance))) @ odds.T + np.eye(3)
        combined = combined - np.linalg.solve(curve, odds @ (chance - labels) + combined) / 2
    return combined


def views(batch: pa.RecordBatch, names: list[str]) -> tuple[Features, Features]:
    """Both views of a batch of documents."""
    texts = batch["text"].to_pylist()
    return word_view(texts), page_view(texts, [batch[x].to_pylist() for x in names])


def labelled_views(docs: DataFrame, labels: DataFrame, key: str, names: list[str]) -> tuple[list[Features], np.ndarray]:
    """Both views of a bounded sample of labelled documents, and whether each is good."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good")
    known = labels.where("quality is not null").select(key, good).join(docs.select(key).distinct(), key)
    known = known.orderBy(F.xxhash64(key), "good").limit(LABELLED).dropDuplicates([key])

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, most=TEXT_BYTES):
            columns = {"good": batch["good"]}
            for name, (rows, slots) in zip(("words", "pages"), views(batch, names), strict=True):
                parts = np.split(slots.astype(np.int32), np.searchsorted(rows, np.arange(1, batch.num_rows)))
                columns[name] = pa.array([x.tobytes() for x in parts], pa.binary())
            yield pa.record_batch(columns)

    sample = docs.join(F.broadcast(known), key).select("text", "good", *names)  # of bounded size
    rows = sample.mapInArrow(see, "good int, words binary, pages binary").toArrow()
    found = []
    for name in ("words", "pages"):
        slots = [np.frombuffer(x, np.int32) for x in rows[name].to_pylist()]
        found.append((np.repeat(np.arange(len(slots)), [len(x) for x in slots]), np.concatenate([np.zeros(0, np.int32), *slots]).astype(np.int64)))
    return found, np.asarray(rows["good"]).astype(float)


def sure_counts(docs: DataFrame, weights: list[np.ndarray], sure: list[tuple[float, float]], names: list[str]) -> np.ndarray:
    """For each view, how often its features occur in documents of which the other view is sure.

    ``sure`` has what ``sure_from`` gives for each view. The counts are for good and bad documents,
    with the number of documents at the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    size = (1 << FEATURE_BITS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, size), np.int64)
        for batch in by_text_size(batches, most=TEXT_BYTES):
            seen = views(batch, names)
            odds = [scores(view, own, batch.num_rows) for view, own in zip(seen, shared.value, strict=True)]
            for view, (rows, slots) in enumerate(seen):
                other, (good, bad) = odds[1 - view], sure[1 - view]
                for side, clear in enumerate((other >= good, other <= bad)):
                    totals[view, side, :-1] += np.bincount(slots[clear[rows]], minlength=size - 1)
                    totals[view, side, -1] += clear.sum()
        places = np.flatnonzero(totals)
        yield pa.record_batch({"place": places, "n": totals.reshape(-1)[places]})

    counted = docs.select("text", *names).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(4 * size)
    found[np.asarray(counted["place"])] = np.asarray(counted["n"])
    return found.reshape(2, 2, size)


def train(docs: DataFrame, labels: DataFrame, key: str, names: list[str], rounds: int = ROUNDS) -> QualityModel:
    """A model from a sample of the labelled documents and all documents.

    ``labels`` has the key, ``quality`` and ``toxic``: good documents have 1 and 0. Without
    labels every document is good.
    """
    known, good = labelled_views(docs, labels, key, names)
    if not len(good):
        empty = np.zeros((1 << FEATURE_BITS) + 1)
        return QualityModel(empty, empty, np.array([0.0, 0.0, 10.0]))
    held = np.arange(len(good)) % 5 == 0
    place = np.cumsum(~held) - 1
    taught = [(place[rows[~held[rows]]], slots[~held[rows]]) for rows, slots in known]
    seen = np.zeros((2, 2, (1 << FEATURE_BITS) + 1))
    for turn in range(rounds + 1):
        weights = [fit(view, good[~held], own) for view, own in zip(taught, seen, strict=True)]
        odds = np.stack([scores(view, own, len(good))[held] for view, own in zip(known, weights, strict=True)])
        if turn < rounds:
            seen = sure_counts(docs, weights, [sure_from(x, good[held]) for x in odds], names)
    return QualityModel(*weights, calibrated(odds, good[held]))


def score_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", names: tuple[str, ...] = ("source", "lang")
) -> DataFrame:
    """For each row: its key, ``good`` (a probability) and ``kept`` (at least one half).

    Null texts count as empty and null properties as a value of their own. Repeated rows are
    judged each, texts of any length are read whole, and an empty table gives an empty one.
    """
    columns = [x for x in names if x in docs.columns]
    rows = docs.select(F.col(key), F.col(text).alias("text"), *columns)
    model = docs.sparkSession.sparkContext.broadcast(train(rows, labels, key, columns))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, most=TEXT_BYTES):
            good = model.value.good(views(batch, columns), batch.num_rows)
            yield pa.record_batch({key: batch[key], "good": good, "kept": good >= 0.5})

    return rows.mapInArrow(score, f"`{key}` {kind}, good double, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of being good, learned from the labels table."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
