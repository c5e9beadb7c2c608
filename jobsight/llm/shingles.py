"""Word shingles and MinHash signatures of texts, as NumPy arrays."""

from __future__ import annotations

from math import ceil, comb, log

import numpy as np
import xxhash

from jobsight.llm.batches import keep_between_tasks

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
# A task's table of word hashes starts afresh at this size.
_MOST_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()
keep_between_tasks(_HASHES.clear)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    A shorter text with any word is one shingle; a text without words has none.
    """
    words = words_of(text)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    if len(_HASHES) > _MOST_WORDS:
        _HASHES.clear()
    hashed = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    runs = hashed[:n].copy()
    for nth in range(1, size):
        runs ^= runs >> _SHIFT
        runs *= _MIX
        runs += hashed[nth:nth + n]
    runs ^= runs >> _SHIFT
    runs *= _MIX
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


class MinHash:
    """Signatures whose bands meet for texts at least ``similarity`` alike.

    Among signatures of at most ``most_bands`` bands, the one with the longest
    bands is chosen that misses such a pair with probability below ``miss``.
    """

    def __init__(self, similarity: float, miss: float, most_bands: int = 40):
        self.similarity, self.miss = similarity, miss
        bands = {rows: ceil(log(miss) / log(1 - similarity ** rows)) for rows in range(1, 17)}
        self.rows = max(rows for rows, n in bands.items() if n <= most_bands or rows == 1)
        self.bands = bands[self.rows]
        random = np.random.default_rng(20)
        self._factors = random.integers(0, 2**31, self.bands * self.rows, np.uint32) * 2 + 1
        self._join = random.integers(0, 2**62, self.rows, np.uint64) * 2 + 1
        self._salt = random.integers(0, 2**63, self.bands, np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The least of each seeded hash over a non-empty shingle set."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(values), 512):
            seeded = np.multiply.outer(self._factors, values[start:start + 512])
            np.minimum(least, seeded.min(axis=1), out=least)
        return least

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """A 64-bit key for each band; alike texts share one of them.

        Keys also hold the set's size class, since alike sets differ little in
        size.  A set near the end of its class has the next one's keys too.
        """
        bands = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = (bands * self._join).sum(axis=1, dtype=np.uint64) + self._salt
        width = -4 * log(self.similarity)
        classes = {int(log(size) / width + 1e-9)
                   for size in (len(shingles), len(shingles) / self.similarity + 1e-6)}
        found = [(keys ^ (keys >> _SHIFT) ^ np.uint64(c)) * _MIX for c in classes]
        return np.concatenate(found).view(np.int64)

    def least_matches(self, compared: int) -> int:
        """Matches among ``compared`` hashes below which a pair is given up.

        With every similarity equally likely beforehand, m matches leave a
        Beta(m + 1, compared - m + 1) distribution; a pair stays while that
        gives at least ``miss`` to the similarity sought.
        """
        p, n, tail = self.similarity, compared + 1, 0.0
        for matches in range(n):
            tail += comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if tail >= self.miss:
                return matches
        return compared
