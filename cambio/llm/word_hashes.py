"""Hashes of all words of many texts at once, with numpy over their UTF-8 bytes.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial in random
values of its bytes, modulo 2**64, taken as a difference of running sums.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

#: Bytes hashed in one go; a longer word makes a longer block.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base % 2**64, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd base, modulo 2**64."""
    size = max(BLOCK, 1 << max(0, count - 1).bit_length())
    return _powers(base, size)[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that depends on order but not on place."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    count = len(values)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers(_BASE, count), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), count + 1)[starts])


@functools.cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def word_hashes(texts: Sequence[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, the position of its text, and its line within that text's block.

    ``fold_case`` takes A-Z as a-z. A null text has no words.
    """
    contents = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    content = np.frombuffer(b"\n".join([*contents, b""]), np.uint8)
    text_ends = np.cumsum([len(x) + 1 for x in contents])
    hashes, owners, lines, at, line = [], [], [], 0, 0
    while at < len(content):
        end, size = min(len(content), at + BLOCK), BLOCK
        while end < len(content):  # up to white space, so that no word is cut
            spaces = np.flatnonzero(_is_space(content[at:end])[::-1])
            if len(spaces):
                end -= int(spaces[0])
                break
            size *= 2
            end = min(len(content), at + size)
        block = content[at:end]
        inside = np.concatenate([[False], ~_is_space(block), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(run_hashes(_byte_values(fold_case)[block], starts, ends))
        owners.append(np.searchsorted(text_ends, starts + at, "right"))
        breaks = np.cumsum(block == 10)
        lines.append(breaks[starts] + line if len(starts) else np.zeros(0, np.int64))
        line += int(breaks[-1])
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(lines)


def _is_space(content: np.ndarray) -> np.ndarray:
    return (content == 32) | ((content >= 9) & (content <= 13))


def shingles(texts: Sequence[str | None], words: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of so many words of each text: the text's position and a hash, sorted.

    A text with fewer words is one run of them all; one without words has none.
    """
    hashes, owners, _ = word_hashes(texts, fold_case)
    counts = np.bincount(owners, minlength=len(texts))
    ends = np.cumsum(counts)[owners] if len(owners) else owners
    starts = np.arange(len(hashes))
    whole = starts + words <= ends
    short = (counts[owners] < words) & (starts == ends - counts[owners])
    starts = starts[whole | short]
    owners = owners[starts]
    found = run_hashes(hashes, starts, np.minimum(starts + words, ends[starts]))
    order = np.lexsort((found, owners))
    owners, found = owners[order], found[order]
    first = np.ones(len(found), bool)
    first[1:] = (owners[1:] != owners[:-1]) | (found[1:] != found[:-1])
    return owners[first], found[first]
