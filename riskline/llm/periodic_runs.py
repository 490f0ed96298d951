"""Find stretches of a text that repeat themselves, and collapse them to one period.

Two places of a text that agree on as many words as they lie apart, and can agree on no more in
either direction (a maximal pair), bound a periodic run.  So runs are read off the tree of LCP
intervals of the text's suffixes, from the longest common beginnings to the shortest.  Each
interval keeps its places in order, and for each place the class of the word on its left.
Where two intervals meet, their places agree on exactly the words of the larger interval, and
neighbouring places of different class, no further apart than that, are a run.  Nothing has to
be extended or checked against the text.

Only words that belong to a repeated stretch get into the tree: a run of ``least`` words holds
a stretch of half that length twice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskline.llm.hashing import mix
from riskline.llm.words import Words, windows
from riskline.llm.work import blocks

LEAST_WORDS = 12
Run = tuple[int, int, int]  # first word, words, period


class _Suffixes:
    """Suffixes of ``words`` in lexicographic order of word numbers, and what neighbours share."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self._ranks = [np.append(np.unique(words, return_inverse=True)[1] + 1, 0)]
        step = 1
        while step < n:
            rank = self._ranks[-1]
            if int(rank.max()) == n:
                break  # all suffixes differ
            following = np.zeros(n, np.int64)
            following[: n - step] = rank[step:n]
            self._ranks.append(np.append(np.unique(rank[:n] * (n + 1) + following, return_inverse=True)[1] + 1, 0))
            step *= 2
        self.order = np.argsort(self._ranks[-1][:n], kind="stable")

    def shared(self) -> np.ndarray:
        """Words that each suffix in order has in common with the next one."""
        n = len(self.order)
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        total = np.zeros(len(a), np.int64)
        for level in range(len(self._ranks) - 1, -1, -1):
            rank = self._ranks[level]
            same = (rank[a] == rank[b]) & (rank[a] > 0)
            step = same * (1 << level)
            total += step
            a, b = np.minimum(a + step, n), np.minimum(b + step, n)
        return total


def _meetings(places: list[int], shared: list[int], left: dict[int, int], least: int) -> dict[tuple[int, int], int]:
    """Runs as (first word, end) with their period.

    ``places`` are suffixes in order, ``shared`` the words each has in common with the next,
    ``left`` the class of the word before each place of the text.
    """
    runs: dict[tuple[int, int], int] = {}

    def meet(a: int, b: int, common: int) -> None:
        if b - a <= common and left[a] != left[b]:
            # The same stretch repeats at multiples of its period too.
            stretch = a, b + common
            runs[stretch] = min(b - a, runs.get(stretch, b - a))

    def join(small: list[int], large: list[int], common: int) -> list[int]:
        if len(small) > len(large):
            small, large = large, small
        before = -1
        for place in small:
            k = bisect_left(large, place)
            if k and large[k - 1] != before:  # places of one interval have met
                meet(large[k - 1], place, common)
            if k < len(large):
                meet(place, large[k], common)
            large.insert(k, place)
            before = place
        return large

    # Open intervals, the largest at the top: what their suffixes share, and their places.
    intervals: list[tuple[int, list[int]]] = []
    for place, common in zip(places, shared, strict=True):
        inner = [place]
        while intervals and intervals[-1][0] > common:
            depth, own = intervals.pop()
            inner = join(inner, own, depth)
        if common >= least:
            if intervals and intervals[-1][0] == common:
                inner = join(inner, intervals.pop()[1], common)
            intervals.append((common, inner))
    return runs


def find_runs(words: Words, least: int = LEAST_WORDS) -> list[list[Run]]:
    """Of each text all periodic runs of at least ``least`` words and two periods, by start and period."""
    n, half = len(words.hashes), (least + 1) // 2
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    firsts = np.cumsum(words.counts) - words.counts
    own = mix(words.hashes + mix(owners.astype(np.uint64) + np.uint64(1)))  # no word occurs in two texts
    _, place, times = np.unique(windows(own, half), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    found: list[list[Run]] = [[] for _ in range(len(words.counts))]
    if not len(starts):
        return found
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + half, minlength=n + 1)
    repeated = np.cumsum(edges) > 0
    # Repeated stretches in a row, each with an end that is like nothing else.
    at = np.flatnonzero(repeated | np.concatenate([[False], repeated[:-1]]))
    row = np.append(own, np.uint64(0))[at]
    ends = ~repeated[at]
    row[ends] = mix(at[ends].astype(np.uint64) + np.uint64(1 << 40))
    suffixes = _Suffixes(row)
    shared = np.append(suffixes.shared(), 0)
    useful = (shared >= half) | (np.concatenate([[0], shared[:-1]]) >= half)
    # At the start of a text no word is on the left: a class of its own.
    left = np.concatenate([[np.uint64(0)], own])
    left[firsts[words.counts > 0]] = 0
    places = at[suffixes.order[useful]]
    classes = dict(zip(places.tolist(), left[places].tolist(), strict=True))
    runs = _meetings(places.tolist(), shared[useful].tolist(), classes, half)
    for (start, end), period in runs.items():
        if end - start >= least:
            text = int(owners[start])
            found[text].append((start - int(firsts[text]), end - start, period))
    for own_runs in found:
        own_runs.sort(key=lambda run: (run[0], run[2]))
    return found


def _collapsed(text: str, runs: Sequence[Run]) -> str:
    words = text.encode("utf-8", "surrogatepass").split()  # at ASCII white space only
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        dropped = np.cumsum(edges)[:-1] > 0
        words = [words[k] for k in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find all periodic runs of words in every text, and leave one period of each.

    A run is a stretch of at least ``least`` words and two periods in which words one period
    apart are equal, and which no word next to it continues; ``period`` is the smallest such
    distance.  Words are runs of anything but ASCII white space.  Returns ``doc_id``, ``runs``
    (``start`` as a word number from 0, ``length`` and ``period``, by start and period) and
    ``collapsed``: the words that no run holds beyond its first period, joined by a space.

    Null and empty texts have no runs and collapse to an empty text.  A text of any length is
    searched as a whole by one task.  Rows with equal texts get equal results.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts):
                found = find_runs(Words(texts[a:b], lower=False), least)
                rows = {
                    "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found],
                    "collapsed": [_collapsed(t, runs) for t, runs in zip(texts[a:b], found, strict=True)],
                }
                yield pd.DataFrame(rows)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInPandas(collapse, schema)
