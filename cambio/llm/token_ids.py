"""Texts to token ids with a tokenizer file, word by word.

Words repeat, so each Python worker asks the tokenizer only for words that it has not met
lately and joins the remembered ids. This needs a tokenizer whose pieces never reach from a
word into the white space after it, as byte-level and word-end vocabularies have them.
"""

from __future__ import annotations

import functools
import gc
import json
import re
import weakref
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cambio.llm.byte_bpe import WORD_PATTERN
from cambio.llm.word_memory import LowerCaseMemory, PieceMemory, WordMemory

#: Words in each half of the memory where pieces can't be remembered by themselves.
WORDS = 330_000

#: The steps before the merges of tokenizers whose words ``LowerCaseMemory`` can cut by itself.
LOWER_CASE = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
)


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible letters of Latin-1 stand for themselves, the other bytes for U+0100 and on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 0x100 + i for i, byte in enumerate(x for x in range(0x100) if x not in visible)}


@functools.lru_cache(maxsize=2)
def word_ids(content: bytes, pattern: str | None, words: int = WORDS) -> WordMemory:
    """The worker's memory of words under one tokenizer, kept from task to task.

    Ids are little-endian unsigned 32-bit integers. ``words`` is how many each half holds where
    there is no ``pattern``.
    """
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are plain text

    def encode(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    # A piece that is cut already can go straight to the vocabulary's merges, in a third of the time.
    merged, letters = tokenizer.model.tokenize, byte_letters()
    space = chr(letters[ord(" ")])

    def encode_piece(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space has another letter
            spelled = piece.replace(" ", space)
        else:
            spelled = piece.encode().decode("latin-1").translate(letters)
        return array("I", [token.id for token in merged(spelled)]).tobytes()

    if pattern:
        return PieceMemory(encode_piece, pattern)
    steps = json.loads(content)
    if (steps["normalizer"], steps["pre_tokenizer"]) == LOWER_CASE:
        return LowerCaseMemory(encode, encode_piece, words)
    return WordMemory(encode, words)


def forget_words() -> None:
    """Frees what this worker remembers."""
    word_ids.cache_clear()
    gc.collect()  # a memory refers to itself


#: Broadcast tokenizers that this worker has words of.
_in_use: weakref.WeakSet[Broadcast] = weakref.WeakSet()


def broadcast_word_ids(tokenizer: Broadcast, pattern: str | None, words: int) -> WordMemory:
    """``word_ids`` of a broadcast tokenizer, for as long as the worker's tasks use that.

    Spark takes a broadcast from a worker with the first task that doesn't need it. Workers
    live on for other jobs, which would have that much less memory.
    """
    if tokenizer not in _in_use:
        _in_use.add(tokenizer)
        weakref.finalize(tokenizer, forget_words)
    return word_ids(tokenizer.value, pattern, words)


def text_encoder(
    spark: SparkSession, path: str, end_id: int | None = None, pattern: str | None = None, words: int = WORDS
) -> Callable[[list[str | None]], list[bytes]]:
    """A function for tasks: texts to ids, as bytes of little-endian unsigned 32-bit integers.

    ``end_id`` follows the ids of every text. A null text counts as empty. ``pattern`` is the one
    by which a byte-level tokenizer cuts words; others may join letters before they cut.
    ``words`` bounds what a worker remembers, as in ``word_ids``.
    """
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else array("I", [end_id]).tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        ids_of, cut = broadcast_word_ids(shared, pattern, words).__getitem__, re.compile(WORD_PATTERN).findall
        return [b"".join(map(ids_of, cut(text or ""))) + end for text in texts]

    return encode


def tokenizer_column(spark: SparkSession, path: str, end_id: int | None = None, words: int = WORDS):
    """``text_encoder`` as a column function with binary results."""
    encode_texts = text_encoder(spark, path, end_id, words=words)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(encode_texts(batch), dtype=object)

    return encode
