"""Word shingles of texts as hashes, and MinHash band keys over them."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_STEP = 0x9E3779B97F4A7C15
_PLACES = np.array([pow(_STEP, i + 1, 1 << 64) | 1 for i in range(64)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of distinct words."""

    def __init__(self, remembered: int = 500_000):
        super().__init__()
        self._remembered = remembered

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self._remembered:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words between ASCII blanks, with A to Z in lower case, in text order."""
        words = text.encode("utf-8").lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every run of ``size`` words, in text order; of the whole text if it is shorter, of none if empty."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        total += words[place : place + len(total)] * _PLACES[place]
    return mix(total)


def digests(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Signed 64-bit digests of runs of ``length`` shingles; the order within a run does not matter."""
    total = np.concatenate([np.zeros(1, np.uint64), mix(hashes ^ np.uint64(_STEP)).cumsum(dtype=np.uint64)])
    return mix(total[starts + length] - total[starts] + np.uint64(length)).view(np.int64)


class MinHashBands:
    """``bands`` keys of ``rows`` minimum hashes each; similar sets share some key.

    Two sets with Jaccard similarity s share no key with probability
    ``(1 - s ** rows) ** bands``.
    """

    def __init__(self, bands: int, rows: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self._factor = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._shift = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Signed 64-bit band keys of a set that is not empty."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.bands * self.rows, 0xFFFFFFFF, dtype=np.uint32)
        for start in range(0, len(short), 512):
            block = short[start : start + 512, None] * self._factor + self._shift
            np.minimum(least, block.min(axis=0), out=least)
        parts = mix(least.reshape(self.bands, self.rows).astype(np.uint64) + _PLACES[: self.rows])
        total = (parts * _PLACES[: self.rows]).sum(axis=1, dtype=np.uint64)
        return mix(total + np.arange(self.bands, dtype=np.uint64) * np.uint64(_STEP)).view(np.int64)
