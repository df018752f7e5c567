"""Words of a text as 64-bit hashes, computed with NumPy over the whole text.

A word's hash is a polynomial over its bytes, so one running sum over the text
gives the hashes of all its words. Hashes depend on the words alone and are
the same on every machine.
"""

from __future__ import annotations

import numpy as np

#: Longest stretch of text hashed at once; it bounds the memory.
STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: ASCII characters other than letters and digits.
PUNCTUATION_AND_SPACE = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class WordHasher:
    """Hashes words that are separated by any of ``separators``; A-Z equals a-z."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self._lower = bytes(range(256)).lower()
        self._is_word = np.ones(256, np.int8)
        self._is_word[list(separators)] = 0
        self._values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self._size = 0
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        if size > self._size:
            self._size = size = max(size, min(2 * self._size, STRETCH))
            self._up = _powers(_BASE, size)
            self._down = _powers(pow(_BASE, -1, 1 << 64), size)

    def _stretches(self, raw: bytes):
        """Cut a long text between words."""
        data = np.frombuffer(raw, np.uint8)
        at = 0
        while len(data) - at > STRETCH:
            gaps = np.flatnonzero(self._is_word[data[at:at + STRETCH]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # a single word longer than a stretch
                rest = np.flatnonzero(self._is_word[data[at:]] == 0)
                end = at + int(rest[0]) + 1 if len(rest) else len(data)
            yield data[at:end]
            at = end
        yield data[at:]

    def __call__(self, text: str) -> np.ndarray:
        """The hash of every word of ``text``, in order."""
        found = [self._hash(data) for data in self._stretches(text.encode().translate(self._lower))]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.empty(0, np.uint64)
        self._grow(len(data))
        edges = np.flatnonzero(np.diff(self._is_word[data], prepend=np.int8(0), append=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` words in a row, sorted; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = mix(hashes * np.uint64(_BASE) + words[i:i + count])
    return np.unique(hashes)
