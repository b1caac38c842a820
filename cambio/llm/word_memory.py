"""What a Python worker remembers about words, within a bounded amount of memory."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

#: Characters of the longest text that is remembered, and texts in each of the two halves. At
#: about 200 bytes each, both halves take up to 140 MB.
LENGTH, HALF = 48, 350_000


class WordMemory(dict):
    """Texts to what ``make`` gives for them, filled on demand.

    When a half is full it becomes the older one, and what was there and not needed since is
    forgotten. Frequent words therefore stay, however many rare ones pass by.
    """

    def __init__(self, make: Callable[[str], bytes], half: int = HALF):
        self.make, self.half = make, half
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if len(text) <= LENGTH:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


class PieceMemory(WordMemory):
    """A ``WordMemory`` for tokenizers that cut words by a pattern and encode each piece alone.

    Rare words often have common pieces, so ``make`` is only asked for pieces.
    """

    def __init__(self, make: Callable[[str], bytes], pattern: str, half: int = HALF):
        super().__init__(self.of_pieces, half)
        self.of_piece = make
        self.pieces = regex.compile(pattern).findall

    def of_pieces(self, text: str) -> bytes:
        """What all pieces of a text give, in a row."""
        if text.isalpha() or text[:1] == " " and text[1:].isalpha():  # most words; no pattern cuts them
            return self.of_piece(text)
        pieces = self.pieces(text)
        if len(pieces) > 1:
            return b"".join([self[piece] for piece in pieces])
        return self.of_piece(text) if text else b""


#: The pieces of a lower-case Latin-1 text without white space beyond ASCII: contractions, letters,
#: single digits and the rest.
LATIN = re.compile(r"[\0-\x7f\xa1-\xff]*").fullmatch
LATIN_PIECES = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    r"|[^ \t-\ra-z0-9\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xdf-\xf6\xf8-\xff]+"
).findall


class LowerCaseMemory(WordMemory):
    """A ``WordMemory`` for tokenizers that take words in lower case and cut them as ``LATIN_PIECES`` does.

    ``of_piece`` is asked for such pieces, ``make`` for words with other letters.
    """

    def __init__(self, make: Callable[[str], bytes], of_piece: Callable[[str], bytes], half: int = HALF):
        super().__init__(self.of_word, half)
        self.whole, self.of_piece = make, WordMemory(of_piece, half // 2).__getitem__

    def of_word(self, text: str) -> bytes:
        """What a word gives, by way of its pieces where they are known."""
        if LATIN(text):
            return b"".join(map(self.of_piece, LATIN_PIECES(text.lower())))
        return self.whole(text)
