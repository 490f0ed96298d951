"""Hashed n-gram counts of texts, as dense rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from riskline.llm.hashing import SpanHash
from riskline.llm.work import joined_bytes


class Windows:
    """The n-grams of several texts that stand one after the other in ``data``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self._spans = SpanHash(data)
        self._bounds = bounds
        self._owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self._left = bounds[1:][self._owner] - np.arange(len(data))

    def hashes(self, length: int) -> np.ndarray:
        return self._spans.windows(length)

    def counts(self, length: int, bins: int) -> np.ndarray:
        """How often each text's n-grams of ``length`` bytes fall into each of ``bins`` (a power of two)."""
        n = len(self._bounds) - 1
        cells = (self.hashes(length) & np.uint64(bins - 1)).astype(np.int64)
        cells += self._owner[: len(cells)] * bins
        return np.bincount(cells[self._left[: len(cells)] >= length], minlength=n * bins).reshape(n, bins)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def letter_ngrams(texts: Sequence[str], bins: int) -> np.ndarray:
    """Language features: square roots of the counts of two and three bytes of lower-cased text."""
    data, bounds = joined_bytes([t.lower() for t in texts])
    windows = Windows(data, bounds)
    counts = [windows.counts(length, bins // 2) for length in (2, 3)]
    return unit_rows(np.sqrt(np.concatenate(counts, axis=1, dtype=np.float32)))


# Byte classes for the look of a text: lower case and bytes of non-ASCII letters, upper case,
# digits, blanks; every other byte is a class of its own.
_LOOK = np.arange(256, dtype=np.uint8)
_LOOK[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_LOOK[ord("A") : ord("Z") + 1] = ord("A")
_LOOK[ord("0") : ord("9") + 1] = ord("0")
_VARIETY_BINS = 16


def style_terms(texts: Sequence[str], bins: int) -> np.ndarray:
    """Quality features: counts of words' letters and of the text's look, and how varied it is.

    The last columns mark how many different runs of eight bytes the text has for its length.
    """
    data, bounds = joined_bytes(texts)
    n = len(texts)
    half = (bins - _VARIETY_BINS) // 2
    part = 1 << (half.bit_length() - 1)
    windows = Windows(data, bounds)
    content = windows.counts(3, part)
    look = Windows(_LOOK[data], bounds).counts(5, part)
    runs = windows.hashes(8)
    variety = np.zeros((n, _VARIETY_BINS))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a > 8:
            own = runs[a : b - 7]
            variety[i, min(int(len(np.unique(own)) / len(own) * _VARIETY_BINS), _VARIETY_BINS - 1)] = len(own)
    return np.concatenate([content, look, variety], axis=1)
