"""Constant-time hashes of any span of a text, for whole blocks of texts at once."""

from __future__ import annotations

import numpy as np

from riskline.llm.work import ragged

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_weights = np.zeros(0, np.uint64)


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _values(codes: np.ndarray) -> np.ndarray:
    return _VALUES[codes] if codes.dtype == np.uint8 else mix(codes.astype(np.uint64) + np.uint64(1))


def hash_pieces(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``codes[start:end]`` for ascending bounds of pieces that don't overlap.

    Every place in a piece has a random weight of its own, so that no structure of a long
    piece makes it collide, as can happen with ``SpanHash``.
    """
    global _weights
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if (longest := int(lengths.max())) > len(_weights):
        _weights = mix(np.arange(1, 1 + (1 << longest.bit_length()), dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    sums = np.zeros(int(lengths.sum()) + 1, np.uint64)
    terms = _values(codes[ragged(starts, lengths)])
    terms *= _weights[ragged(np.zeros(len(starts), np.int64), lengths)]
    np.cumsum(terms, out=sums[1:])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return mix(np.diff(sums[bounds]))


class SpanHash:
    """Polynomial hash modulo 2**64 over prefix sums, for spans of up to some hundred codes.

    ``SpanHash(codes)(starts, ends)`` hashes ``codes[start:end]`` for arrays of bounds;
    equal contents have equal hashes wherever they stand.  Two texts of over a thousand
    codes can be built to collide (Thue-Morse words); use ``hash_pieces`` for long spans.
    """

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers_up_to(len(codes) + 1)
        terms = _values(codes)
        terms *= up[: len(codes)]
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])
