"""Polynomial rolling hashes of any span of a sequence, in O(1) per span (Karp and Rabin, 1987)."""

from collections.abc import Sequence
from typing import Self

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class RollingHasher:
    """Maps equal spans to equal signed 64-bit hashes, regardless of position or source sequence."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._prefixes = np.zeros(self._size + 1, np.uint64)
        (symbols * self._powers(_BASE)).cumsum(out=self._prefixes[1:])
        self._shifts = self._powers(_INVERSE)

    @classmethod
    def of_words(cls, words: Sequence[bytes]) -> Self:
        return cls(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )

    @classmethod
    def of_characters(cls, text: str) -> Self:
        return cls(np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span ``[start, end)``. Spans must be non-empty."""
        sums = self._prefixes[ends] - self._prefixes[starts]
        return (sums * self._shifts[starts]).view(np.int64)

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` symbols, from left to right."""
        n_windows = max(self._size - width + 1, 0)
        return self.between(slice(0, n_windows), slice(width, width + n_windows))

    def whole(self) -> np.ndarray:
        """Return the hash of the full sequence, comparable with the hashes from ``deletions``."""
        return self._prefixes[-1:].view(np.int64)

    def deletions(self) -> np.ndarray:
        """Return the hash of each single-symbol deletion variant, ordered by deleted position."""
        suffixes = (self._prefixes[-1] - self._prefixes[1:]) * np.uint64(_INVERSE)
        return (self._prefixes[:-1] + suffixes).view(np.int64)

    def _powers(self, base: int) -> np.ndarray:
        return np.full(self._size, base, np.uint64).cumprod()
