"""Hashes of all words or byte windows of a block of texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 19  # bytes of text hashed together, to stay in cache; more only if one text has more
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


class Spans:
    """Hashes any spans of one byte array: equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_OF_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Sequences:
    """Hashes any runs of a sequence of 64-bit numbers, such as the hashes of words."""

    def __init__(self, values: np.ndarray):
        up, self.down = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values) * up[: len(values)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def blocks(texts: Sequence[bytes]) -> Iterator[slice]:
    """Cut a sequence of texts into slices of about ``BLOCK`` bytes."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield slice(start, k)
            start, size = k, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end and hash of every white-space separated word.

    Starts and ends count bytes within the joined texts, one space between two.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return np.searchsorted(firsts, starts, "right") - 1, starts, ends, Spans(data).hash(starts, ends)


def word_windows(text_of: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``n`` words; shorter texts are one run."""
    if not len(hashes):
        return text_of, hashes
    first = np.flatnonzero(np.diff(text_of, prepend=-1))
    sizes = np.diff(np.append(first, len(text_of)))
    left = np.repeat(first + sizes, sizes) - np.arange(len(text_of))  # words to the end of the text
    keep = (left >= n) | (np.arange(len(text_of)) == np.repeat(first, sizes))
    padded = np.append(hashes, np.zeros(n, np.uint64))
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        runs = runs * np.uint64(BASE) + np.where(left > k, padded[k : k + len(hashes)], np.uint64(0))
    return text_of[keep], mix(runs[keep])
