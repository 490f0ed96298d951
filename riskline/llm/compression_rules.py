"""Reject repetitive and incompressible texts by how well Zstandard compresses them.

Prose shrinks to a share of its size that depends on its length and little on its language.
Boilerplate, loops and padding shrink to much less, and encoded data, keys or noise to hardly
less than before.  A band of accepted shares for each length tells them apart.  The whole text
is judged, and so is each chunk of it, which finds a bad stretch in a good text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from riskline.llm.hashing import mix
from riskline.llm.words import Words, windows
from riskline.llm.work import blocks

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_ASCII_SPACE = " \t\n\v\f\r"
_WINDOW = 8


@dataclass(frozen=True)
class CompressionRules:
    """``bands``: from which number of bytes on which shares of the size (compressed to
    original, smallest and largest) are accepted.  Shorter texts than the first are too short
    to be judged by compression."""

    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.35, 1.00),
        (512, 0.30, 0.90),
        (1024, 0.25, 0.78),
        (4096, 0.20, 0.70),
        (16384, 0.17, 0.65),
    )
    chunk_bytes: int = 4096
    # Largest share of chunks outside their band.
    bad_chunks: float = 0.2
    level: int = 3
    # Rules that need no compression.
    least_words: int = 20
    repeated_percent: int = 30

    def accepts(self, size: int, compressed: int) -> bool:
        band = next((b for b in reversed(self.bands) if size >= b[0]), None)
        return band is None or band[1] * size <= compressed <= band[2] * size


def _judge(data: bytes, rules: CompressionRules, compressor: zstandard.ZstdCompressor) -> tuple[float | None, int, int, bool]:
    """Compressed share of the whole text, its chunks, how many of these are bad, and the verdict."""
    if not data:
        return None, 0, 0, True
    packed = len(compressor.compress(data))
    chunks = max(len(data) // rules.chunk_bytes, 1)  # the last one takes what remains
    ok = rules.accepts(len(data), packed)
    bad = int(not ok)
    if chunks > 1:
        cuts = [k * rules.chunk_bytes for k in range(chunks)] + [len(data)]
        bad = sum(not rules.accepts(b - a, len(compressor.compress(data[a:b]))) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    return packed / len(data), chunks, bad, ok and bad <= rules.bad_chunks * chunks


def _repeated_words(words: Words) -> np.ndarray:
    """Of each text, the words in a run of eight that occurs at least twice in it."""
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    ends = np.cumsum(words.counts)
    runs = windows(words.hashes + mix(owners.astype(np.uint64) + np.uint64(1)), _WINDOW)
    at = np.flatnonzero(np.arange(len(runs)) + _WINDOW <= ends[owners[: len(runs)]])
    _, place, times = np.unique(runs[at], return_inverse=True, return_counts=True)
    at = at[times[place] > 1]
    edges = np.bincount(at, minlength=len(owners) + 1) - np.bincount(at + _WINDOW, minlength=len(owners) + 1)
    return np.bincount(owners[np.cumsum(edges)[:-1] > 0], minlength=len(words.counts))


def _described(texts: Sequence[str]) -> pd.DataFrame:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    words = Words(texts, lower=False)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[words.bounds])

    lines = [[line for line in text.split("\n") if line.strip(_ASCII_SPACE)] for text in texts]
    return pd.DataFrame(
        {
            "n_words": words.counts,
            # All bytes of words but those that continue a character.
            "word_chars": per_text(~words.spaces & (words.data & 0xC0 != 0x80)),
            "n_symbols": per_text(_SYMBOLS[words.data]),
            "n_dup_lines": [len(own) - len(set(own)) for own in lines],
            "n_repeat_words": _repeated_words(words),
        }
    )


def apply_compression_rules(documents: DataFrame, rules: CompressionRules = CompressionRules()) -> DataFrame:
    """Judge every text.

    Returns ``doc_id``; ``n_words`` (runs of anything but ASCII white space), ``word_chars``
    (their characters), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in a run of eight that the text has
    twice or more); ``base_failed`` (too few words or too many repeated ones); ``kept``;
    ``compressed_share``, ``n_chunks`` and ``n_bad_chunks``.

    ``kept`` is false where ``base_failed`` is true, else it is the verdict by compression.
    Null and empty texts have no words, fail and have no ``compressed_share``.  Texts of any
    length are judged as a whole, one at a time.  Rows with equal texts get equal results.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts):
                found = _described(texts[a:b])
                failed = (found["n_words"] < rules.least_words) | (100 * found["n_repeat_words"] > rules.repeated_percent * found["n_words"])
                verdicts = [_judge(t.encode("utf-8", "surrogatepass"), rules, compressor) for t in texts[a:b]]
                share, chunks, bad, ok = zip(*verdicts, strict=True)
                found.insert(0, "doc_id", batch["doc_id"].iloc[a:b].astype("Int64").array)
                yield found.assign(base_failed=failed, kept=~failed & np.array(ok), compressed_share=share, n_chunks=chunks, n_bad_chunks=bad)

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compressed_share double, n_chunks long, n_bad_chunks long"
    )
    return documents.select("doc_id", "text").mapInPandas(judge, schema)
