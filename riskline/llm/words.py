"""Words of texts as hashes, whole blocks of texts at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from riskline.llm.hashing import hash_pieces, mix
from riskline.llm.work import blocks, joined_bytes

# Space, tab, line feed, vertical tab, form feed, carriage return.
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0x9FB21C651E98DF25)


class Words:
    """Words of some texts: ``data[starts:ends]``, of each text ``counts``.  With ``lower``, A-Z
    are in lower case."""

    def __init__(self, texts: Sequence[str], lower: bool = True):
        data, bounds = joined_bytes([t + " " for t in texts])
        self.data, self.bounds = _LOWER[data] if lower else data, bounds
        self.spaces = _SPACES[data]
        edges = np.flatnonzero(np.diff(self.spaces, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, bounds))
        self.hashes = hash_pieces(self.data, self.starts, self.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbours in ``hashes``, by start."""
    n = max(len(hashes) - size + 1, 0)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += hashes[k : n + k]
    return mix(total)


def shingle_sets(texts: Sequence[str], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    sets = []
    for a, b in blocks(texts):
        words = Words(texts[a:b])
        counts = words.counts
        # Every text is followed by size - 1 zeros, so that short ones fill a window too.
        ends = np.cumsum(counts + size - 1)
        flat = np.zeros(int(ends[-1]), np.uint64)
        flat[np.arange(len(words.hashes)) + np.repeat(np.arange(len(counts)) * (size - 1), counts)] = words.hashes
        total = windows(flat, size)
        firsts = ends - counts - (size - 1)
        sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        sets += [np.unique(total[i : i + n]) for i, n in zip(firsts.tolist(), sizes.tolist(), strict=True)]
    return sets
