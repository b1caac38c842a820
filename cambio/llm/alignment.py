"""Two tokenizers side by side: which runs of tokens cover the same bytes of a text.

Where tokens of both tokenizers end at the same byte, one group of tokens ends and the next
begins. The ends of all tokens are two sorted lists, and finding the groups means merging them.
The merge is cut along its path: a binary search on every so-many-th diagonal finds how many
ends of each list come before it. The pieces between the diagonals hold equal work and need
nothing from each other, so a text of any length is merged in bounded memory. A piece reports
the ends that both lists share. A group that is open at the end of a piece is closed by the
next shared end, in whichever piece that is.

The last tokens of a group end together and are linked. One of them is always a suffix of the
other, so there are no more different links than the tokens of both vocabularies have bytes.
Their counts over a whole corpus are therefore small enough for every worker.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size
from cambio.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from cambio.llm.word_memory import WordMemory
from cambio.session import materialize
from cambio.sources.tables import read_table

#: Ends of both lists in a piece of the merge.
PIECE = 1 << 16
#: Bytes of text whose tokens are aligned in one go.
TEXT_BYTES = 1 << 20
#: Stands after the ids of a text whose tokens don't spell it.
MISSPELLED = 0xFFFFFFFF
#: Spaces and what follows them. No token of the piece vocabulary has a space after another letter.
SPACED_PATTERN = " +[^ ]*"


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each sorted list are among so many smallest of both.

    A value that both lists have is never parted: the second one comes along.
    """
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        earlier = np.zeros(len(low), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    i, j = low, diagonals - low
    if len(a) and len(b):
        j = j + ((i > 0) & (j < len(b)) & (a[i - 1] == b[np.minimum(j, len(b) - 1)]))
    return i, j


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in each of two strictly rising lists of the values that both have."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    i, j = crossings(a, b, cuts)
    found = []
    for k in range(len(cuts) - 1):
        left, right = a[i[k] : i[k + 1]], b[j[k] : j[k + 1]]
        if len(left) and len(right):
            at = np.minimum(np.searchsorted(right, left), len(right) - 1)
            same = np.flatnonzero(right[at] == left)
            found.append((same + i[k], at[same] + j[k]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


class ByteTokens:
    """A byte-level vocabulary from a file of merge ranks."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.ids = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return array("I", self.ids(text)).tobytes()


class PieceTokens:
    """A vocabulary of the ``sentencepiece`` library, which puts a space before each text."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.spelled = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.spelled.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.lengths = np.array([len(x) for x in self.spelled])
        self.known = WordMemory(self.of_word)
        self.words = re.compile(SPACED_PATTERN).findall

    def of_word(self, word: str) -> bytes:
        """The ids of a word with the spaces before it."""
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id("▁")]
        if b"".join([self.spelled[i] for i in ids]) != word.encode():
            ids.append(MISSPELLED)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text that starts with a space, which the tokenizer doesn't add again."""
        return b"".join(map(self.known.__getitem__, self.words(text)))


@functools.lru_cache(maxsize=2)
def byte_tokens(content: bytes) -> ByteTokens:
    """The worker's copy of a byte-level vocabulary, kept from task to task."""
    return ByteTokens(content)


@functools.lru_cache(maxsize=2)
def piece_tokens(content: bytes) -> PieceTokens:
    """The worker's copy of a piece vocabulary, kept from task to task."""
    return PieceTokens(content)


@dataclass
class Aligned:
    """Tokens of several texts in a row, with the number of tokens up to the end of each group."""

    a: np.ndarray
    b: np.ndarray
    a_texts: np.ndarray  # tokens up to the end of each text
    b_texts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """Groups up to the end of each text."""
        return np.searchsorted(self.a_groups, self.a_texts, "right")


def align(texts: list[str | None], left: ByteTokens, right: PieceTokens) -> Aligned:
    """The tokens and groups of texts, none where a text is empty or its tokens don't spell it."""
    a, b = [], []
    for text in texts:
        spaced = " " + text if text else ""
        ids = [np.frombuffer(x.encode(spaced), "<u4") for x in (left, right)]
        if (ids[1] == MISSPELLED).any():
            ids = [ids[0][:0], ids[1][:0]]
        a.append(ids[0])
        b.append(ids[1])
    tokens = [np.concatenate([np.zeros(0, "<u4"), *x]) for x in (a, b)]
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip((left.lengths, right.lengths), tokens, strict=True)]
    a_groups, b_groups = shared_ends(*ends)
    return Aligned(*tokens, *(np.cumsum([len(x) for x in side]) for side in (a, b)), a_groups + 1, b_groups + 1)


def parts_of(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values up to each end as one binary value each."""
    content, size = values.tobytes(), values.itemsize
    ends = ends.tolist()
    return pa.array([content[size * a : size * b] for a, b in zip([0, *ends], ends, strict=False)], pa.binary())


def readers(spark: SparkSession, byte_path: str, piece_path: str):
    """A function for tasks that gives both vocabularies."""
    shared = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as file:
            shared.append(spark.sparkContext.broadcast(file.read()))
    return lambda: (byte_tokens(shared[0].value), piece_tokens(shared[1].value))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its key and both tokenizers' tokens of a space and the text, cut into groups.

    ``a`` and ``b`` hold token ids, ``a_groups`` and ``b_groups`` the number of tokens up to the
    end of each group, all as little-endian unsigned 32-bit integers. Null and empty texts have
    no tokens, and neither have texts that the piece vocabulary doesn't spell as they are. Every
    row stays a row, repeated ones too; other columns are left out. Texts may have any length.
    """
    vocabularies = readers(docs.sparkSession, byte_path, piece_path)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, most=TEXT_BYTES):
            found = align(batch["text"].to_pylist(), *vocabularies())
            groups = found.texts
            before = np.append(0, groups[:-1])
            sides = {}
            for name, ids, texts, cuts in (("a", found.a, found.a_texts, found.a_groups), ("b", found.b, found.b_texts, found.b_groups)):
                own = cuts - np.repeat(np.append(0, texts[:-1]), groups - before)
                sides |= {name: parts_of(ids, texts), f"{name}_groups": parts_of(own.astype("<u4"), groups)}
            yield pa.record_batch({"key": batch["key"], **sides})

    schema = f"key {docs.schema[key].dataType.simpleString()}, a binary, a_groups binary, b binary, b_groups binary"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(tokens, schema).withColumnRenamed("key", key)


@functools.lru_cache(maxsize=4)
def digits(largest: int) -> np.ndarray:
    """Each number up to ``largest`` in decimal letters, after zeros and before a comma."""
    numbers, width = np.arange(largest + 1), len(str(largest))
    letters = np.full((largest + 1, width + 1), ord(","), np.uint8)
    for i in range(width):
        power = 10 ** (width - 1 - i)
        letters[:, i] = np.where((numbers >= power) | (power == 1), numbers // power % 10 + ord("0"), 0)
    return letters


def written_groups(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ASCII text, and the bytes up to the end of each text.

    Ids are decimal numbers with commas between them, a bar parts the two sides of a group, and
    a semicolon ends it.
    """
    a_sizes, b_sizes = np.diff(found.a_groups, prepend=0), np.diff(found.b_groups, prepend=0)
    a_places = np.arange(len(found.a)) + np.repeat(found.b_groups - b_sizes, a_sizes)
    b_places = np.arange(len(found.b)) + np.repeat(found.a_groups, b_sizes)
    ids = np.zeros(len(found.a) + len(found.b), np.uint32)
    ids[a_places], ids[b_places] = found.a, found.b
    numbers = digits(int(ids.max(initial=0)))
    width = numbers.shape[1] - 1
    letters = numbers[ids]
    letters[a_places[found.a_groups - 1], width] = ord("|")
    letters[b_places[found.b_groups - 1], width] = ord(";")
    used = letters.reshape(-1)
    used = used[used > 0]
    stops = np.flatnonzero((used < ord("0")) | (used > ord("9"))) + 1  # one after each id
    return used, np.append(0, stops)[found.a_texts + found.b_texts]


def link_table(docs: DataFrame, byte_path: str, piece_path: str, key: str, text: str) -> DataFrame:
    """For each row: counts of tokens and groups, the digest of the groups, and its links.

    A link is the number ``a * size + b`` of the two ids, with the size of the second vocabulary.
    """
    vocabularies = readers(docs.sparkSession, byte_path, piece_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, most=TEXT_BYTES):
            left, right = vocabularies()
            found = align(batch["text"].to_pylist(), left, right)
            letters, ends = written_groups(found)
            starts = np.append(0, ends[:-1]).tolist()
            digests = [hashlib.sha256(letters[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(starts, ends.tolist(), strict=True)]
            links = found.a[found.a_groups - 1].astype("<u8") * len(right.lengths) + found.b[found.b_groups - 1]
            if len(left.lengths) * len(right.lengths) <= 1 << 32:
                links = links.astype("<u4")
            yield pa.record_batch({
                "key": batch["key"], "n_a": np.diff(found.a_texts, prepend=0), "n_b": np.diff(found.b_texts, prepend=0),
                "n_groups": np.diff(found.texts, prepend=0), "groups_sha256": digests, "width": np.full(batch.num_rows, links.itemsize, np.int32),
                "size": np.full(batch.num_rows, len(right.lengths), np.int32), "links": parts_of(links, found.texts),
            })

    schema = f"key {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, width int, size int, links binary"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(digest, schema)


def links_of(batch: pa.RecordBatch) -> np.ndarray:
    """The links of all rows in a row."""
    width = batch["width"][0].as_py() if batch.num_rows else 4
    return np.frombuffer(b"".join(batch["links"].to_pylist()), f"<u{width}").astype(np.int64)


def link_counts(table: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "links"):
            found, counts = np.unique(links_of(batch), return_counts=True)
            yield pa.record_batch({"link": found, "n": counts})

    return table.select("width", "links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def alignment_summary(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row, how the tokens of two tokenizers fit, as in ``align_documents``.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, and ``n_links`` pairs of tokens
    that end together. ``n_best`` of these are the most frequent ones of their second token in
    all documents, and ``count_sum`` adds up how often each link occurs in all documents.
    ``groups_sha256`` digests the groups as ``written_groups`` has them. Texts without tokens
    have zeros and an empty digest.
    """
    table = materialize(link_table(docs, byte_path, piece_path, key, text), "alignments")
    counted = link_counts(table).toArrow()  # at most one for each byte of the vocabularies' tokens
    link, count = (np.asarray(counted[x]).astype(np.int64) for x in ("link", "n"))
    order = np.argsort(link)
    shared = docs.sparkSession.sparkContext.broadcast((link[order], count[order]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        best = None
        for batch in by_text_size(batches, "links"):
            size = batch["size"][0].as_py()
            if best is None:
                most = np.zeros(size, np.int64)
                np.maximum.at(most, known % size, counts)
                best = counts == most[known % size]
            at = np.searchsorted(known, links_of(batch))
            ends = np.cumsum(np.asarray(batch["n_groups"]))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64))[np.append(0, ends)] for x in (best, counts)]
            yield pa.record_batch({
                **{x: batch[x] for x in ("key", "n_a", "n_b", "n_groups")}, "n_links": batch["n_groups"],
                "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]), "groups_sha256": batch["groups_sha256"],
            })

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return table.mapInArrow(weigh, schema).withColumnRenamed("key", key)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary fit on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment_summary(read_table(spark, tables_dir, "documents"), *paths)
