"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A text is cut by a split pattern, and the bytes of each piece are merged pair by pair,
lowest rank first and leftmost among equals. Pending merges wait in a hierarchical bitmap
queue: one bucket of linked-list positions for each rank, and two levels of bits that say
which buckets hold something. Finding the first set bit gives the next rank at once,
whatever the length of the piece, and positions whose pair has changed since they were
queued are skipped. A piece of a million bytes therefore costs little more per byte than a
word does.

Words repeat, so each Python worker remembers the ids of those it met lately, within a bounded
amount of memory. Texts are encoded and decoded a few megabytes at a time, in one worker a task.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.batches import by_text_size
from cambio.llm.word_memory import PieceMemory
from cambio.sources.tables import read_table

#: Cuts contractions, words, numbers, punctuation and white space apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A word with the white space before it. No piece of SPLIT_PATTERN reaches from one of these
#: into the next, so each is encoded alone. The class lists the pattern's white space.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

#: Ranks that share a leaf of the bitmap, as a power of two.
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The merge ranks of a vocabulary file: a line holds a token in base64 and its rank."""
    lines = map(bytes.split, vocabulary.splitlines())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    after = [*range(1, n + 1), n]  # a token starts at i and ends before after[i]
    before = [*range(-1, n)]
    pair = [rank_of(piece[i : i + 2], -1) for i in range(n)]  # of the token at i and the next
    pair[n - 1] = -1
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    fresh = range(n - 1)
    while True:
        for i in fresh:
            rank = pair[i]
            if rank < 0:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
                continue
            buckets[rank] = [i]
            leaf = rank >> LEAF_BITS
            bit = 1 << (rank & LEAF_MASK)
            if leaf in leaves:
                leaves[leaf] |= bit
            else:
                leaves[leaf] = bit
                top |= 1 << leaf
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = (leaf << LEAF_BITS) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                bits &= bits - 1
                if bits:
                    leaves[leaf] = bits
                else:
                    del leaves[leaf]
                    top &= top - 1
            if pair[i] == rank:
                break
        else:
            break
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        pair[gone] = -1
        pair[i] = rank_of(piece[i : after[end]], -1) if end < n else -1
        left = before[i]
        if left >= 0:
            pair[left] = rank_of(piece[left:end], -1)
            fresh = (left, i)
        else:
            fresh = (i,)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


@functools.lru_cache(maxsize=2)
def text_ids(vocabulary: bytes, pattern: str) -> PieceMemory:
    """The worker's memory of words under one vocabulary, kept from task to task.

    Ids are little-endian unsigned 32-bit integers.
    """
    ranks = parse_ranks(vocabulary)
    return PieceMemory(lambda piece: array("I", merge_bytes(piece.encode(), ranks)).tobytes(), pattern)


@functools.lru_cache(maxsize=2)
def id_bytes(vocabulary: bytes) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {rank: token for token, rank in parse_ranks(vocabulary).items()}


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text but with ``ids``, and ``decoded``, the text's bytes again.

    Ids are little-endian unsigned 32-bit integers. A null or empty text has none. Strings that
    look like special tokens are plain text. Every row stays a row, repeated ones too, and texts
    may have any length. Columns of ``docs`` named ``ids`` or ``decoded`` are replaced.
    """
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = [x for x in docs.columns if x not in (text, "ids", "decoded")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_ids(shared.value, SPLIT_PATTERN).__getitem__
        bytes_of = id_bytes(shared.value).__getitem__
        words = re.compile(WORD_PATTERN).findall
        for batch in by_text_size(batches, text):
            ids = [b"".join(map(ids_of, words(x or ""))) for x in batch[text].to_pylist()]
            decoded = [b"".join(map(bytes_of, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.record_batch({**{x: batch[x] for x in rest}, "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    schema = docs.select(*(F.col(f"`{x}`") for x in rest)).schema.add("ids", "binary").add("decoded", "binary")
    return docs.select(*(F.col(f"`{x}`") for x in [*rest, text])).mapInArrow(code, schema)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every document, and of the bytes that the ids decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
