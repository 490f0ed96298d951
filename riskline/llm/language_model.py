"""Score texts with a smoothed n-gram model that is walked as a weighted backoff automaton.

The tokens of a text are its words and an end.  A state of the automaton is a sequence of up
to ``context`` tokens that was learnt; the first token of a text follows an end.  A state has an
arc for each token seen after it, and a failure arc to the state that forgets its oldest token.
The state without tokens has an arc for every known token and one that all unknown words share.
The walk goes on from the longest learnt sequence that ends at a token: it takes the next token's
arc, or failure arcs until a state has one, and adds up the logarithms of the weights.

An arc mixes how often its token followed the state with the weight of the same token one state
further down.  The failure arc weighs as much as tokens that were seen once after states of
about the same count, for so often something new is to be expected there.

The counts come from all documents that may be learnt from.  They stay distributed: each block
of documents asks for the counts of what it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.hashing import mix
from riskline.llm.lookup import REQUESTS, answer, answers_of, deal_into_blocks, forward, materialized, requests, runs, unpacked
from riskline.llm.words import Words
from riskline.llm.work import blocks
from riskline.session import work_root

# Added to each count of a single token by the base score.
ADDED = 0.1
_END = np.uint64(0x5851F42D4C957F2D)
# How often a sequence was learnt, whether several blocks hold it, and the size class of the
# state that its last token follows (in answers: only in one of all answers on a sequence).
_COUNT = np.dtype([("count", "<i8"), ("shared", "u1"), ("state", "u1")])
_CLASSES = 64
_SUMS = ["learnt", "kinds", "once", "twice"]


def _size_class(counts: np.ndarray) -> np.ndarray:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


@dataclass
class _Sequences:
    """All sequences of one length in a block: those that end at the tokens ``at`` (as
    ``places`` in the distinct ones, ``keys``), and what is known about the distinct ones."""

    hashes: np.ndarray
    at: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    known: np.ndarray
    asked: np.ndarray
    # Sizes of the states before the last tokens, and places of the sequences without their first.
    states: np.ndarray
    shorter: np.ndarray


class _Block:
    """The tokens of a block's texts in a row, and their sequences from single tokens upwards."""

    def __init__(self, rows: pd.DataFrame):
        texts = rows["text"].tolist()
        parts = [Words(texts[a:b]) for a, b in blocks(texts)]
        self.counts = np.concatenate([p.counts for p in parts]) + 1
        ends = np.cumsum(self.counts)
        self._row = np.full(int(ends[-1]), _END, np.uint64)
        word = np.ones(len(self._row), bool)
        word[ends - 1] = False
        self._row[word] = np.concatenate([p.hashes for p in parts])
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._before = np.arange(len(self._row)) - np.repeat(ends - self.counts, self.counts)
        self._learnt = rows["learn"].to_numpy(bool)[self.owners]
        self.levels: list[_Sequences] = []

    def lengthen(self) -> _Sequences:
        """Add the sequences that are longer by one token, with the counts of this block.

        A sequence can occur in another block only if both its beginning and its end do;
        all others need not be asked about.
        """
        size = len(self.levels)
        if not size:
            hashes, at = self._row, np.arange(len(self._row))
        else:
            # The last token of a block is an end, so the first one follows an end too.
            hashes = mix(np.roll(self.levels[-1].hashes, 1) * np.uint64(3) + self._row)
            at = np.flatnonzero(self._before >= size - 1)
        own = hashes[at] if size > 1 else hashes
        # Any occurrence of a sequence will do as its example, so the order of equal hashes doesn't matter.
        order = np.argsort(own)
        own = own[order]
        first, run = runs(own)
        keys, ends = own[first], at[order]
        example = ends[first]
        places = np.zeros(len(hashes), np.int32)
        places[ends] = run
        known = np.zeros(len(keys), _COUNT)
        known["count"] = np.add.reduceat(self._learnt[ends], first, dtype=np.int64) if len(first) else 0
        known["state"], asked = 1, np.ones(len(keys), bool)
        states = shorter = np.zeros(0, np.int64)
        if size:
            lower = self.levels[-1]
            shorter = lower.places[example]
            before = lower.places[example - 1]
            states = lower.known["count"][before]
            known["state"] = _size_class(states)
            shared = lower.known["shared"] > 0
            asked = shared[before] & shared[shorter]
        self.levels.append(_Sequences(hashes, at, places, keys, known, asked, states, shorter))
        return self.levels[-1]

    def learn(self, answers: pd.DataFrame) -> None:
        """Add longer sequences for each level of ``answers``, with the counts of the whole corpus."""
        for _, found in answers.groupby("level"):
            level = self.lengthen()
            level.known[level.asked] = answers_of(found[found["shard"] >= 0], _COUNT)

    def walk(self, single: np.ndarray, failing: list[np.ndarray]) -> np.ndarray:
        """Logarithm of each token's weight, given the weights of single tokens and, for each
        length of states, those of failure arcs by size class."""
        total = np.zeros(len(self._row))
        arcs, fails = [single], [np.zeros(0)]
        for level, weights in zip(self.levels[1:], failing, strict=True):
            fail = weights[_size_class(level.states)]
            seen = level.known["count"] / np.maximum(level.states, 1)
            arcs.append((1 - fail) * seen + fail * arcs[-1][level.shorter])
            fails.append(fail)
        waiting = np.ones(len(total), bool)
        for size in range(len(self.levels) - 1, 0, -1):
            level = self.levels[size]
            has_arc = level.known["count"] > 0
            weights = np.log10(np.where(has_arc, arcs[size], fails[size]))
            at = level.at if waiting.all() else level.at[waiting[level.at]]
            place = level.places[at]
            total[at] += weights[place]
            waiting[at] = ~has_arc[place]
        total[waiting] += np.log10(single)[self.levels[0].places[waiting]]
        return total


def _count(keys: np.ndarray, notes: np.ndarray, _: np.ndarray) -> np.ndarray:
    first, _ = runs(keys)
    times = np.diff(first, append=len(keys))
    each = np.zeros(len(first), _COUNT)
    each["count"] = np.add.reduceat(notes["count"], first)
    each["shared"] = times > 1
    found = np.repeat(each, times)
    found["state"][first] = notes["state"][first]
    return found


def _sums(known: np.ndarray) -> np.ndarray:
    """By size class of states: tokens learnt after them, and how many arcs these make, seen
    at all, once and twice."""
    known = known[(known["state"] > 0) & (known["count"] > 0)]
    counts = known["count"]
    parts = [counts, counts > 0, counts == 1, counts == 2]
    return np.stack([np.bincount(known["state"], p, _CLASSES).astype(np.int64) for p in parts], axis=1)


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((_CLASSES, len(_SUMS)), np.int64)
    for rows in batches:
        for shard, data in zip(rows["shard"], rows["answers"], strict=True):
            total += unpacked(data, np.int64).reshape(total.shape) if shard < 0 else _sums(unpacked(data, _COUNT))
    yield pd.DataFrame(total, columns=_SUMS).assign(state=np.arange(_CLASSES))


def _sums_of(answers: DataFrame) -> np.ndarray:
    """``_sums`` of the whole corpus: one row for each size class."""
    schema = ", ".join(f"{c} long" for c in [*_SUMS, "state"])
    by_class = answers.select("shard", "answers").mapInPandas(_add_up, schema).groupBy("state").agg(*[F.sum(c).alias(c) for c in _SUMS])
    total = np.zeros((_CLASSES, len(_SUMS)), np.int64)
    for row in by_class.collect():
        total[row["state"]] = [row[c] for c in _SUMS]
    return total


def score_texts(documents: DataFrame, learn_from: Column, context: int = 2) -> DataFrame:
    """Score every text by a model of the rows where ``learn_from`` holds (null: not).

    Returns ``doc_id``, ``held_out`` (not learnt from), ``n_tokens`` (words and one end),
    ``n_known`` (tokens that were learnt), ``train_tokens``, ``base_score`` (log10 probability
    by single tokens, 0.1 added to each count) and ``score`` (log10 probability by the model,
    which looks at ``context`` tokens before each one).  Both count all unknown words as one
    token.  Null and empty texts are an end alone; texts of any length are scored as a whole.
    Rows that repeat an id or a text are scored, and learnt, each for itself.  With nothing to
    learn from, every score is 0.
    """
    work_root(documents.sparkSession)
    learn = F.coalesce(learn_from, F.lit(False)).alias("learn")
    texts, shards = deal_into_blocks(documents.select("doc_id", "text", learn), "learn")
    by_block = texts.groupBy("block")

    def ask(rows: pd.DataFrame, answers: pd.DataFrame | None = None) -> pd.DataFrame:
        block = _Block(rows)
        if answers is not None:
            block.learn(answers)
        level, number = block.lengthen(), int(rows["block"].iloc[0])
        own = forward(number, _sums(level.known[~level.asked]).ravel())
        return pd.concat([own, requests(number, level.keys[level.asked], shards, level.known[level.asked])])

    levels: list[DataFrame] = []
    for size in range(context + 1):
        if not levels:
            asked = by_block.applyInPandas(lambda rows: ask(rows), REQUESTS)
        else:
            asked = by_block.cogroup(_together(levels).groupBy("block")).applyInPandas(ask, REQUESTS)
        levels.append(materialized(answer(asked, _count, _COUNT).withColumn("level", F.lit(size))))
    singles, *longer = [_sums_of(level) for level in levels]
    n, v, once, twice = singles[1].tolist()
    # The share of counts that known tokens leave to unknown ones, by how many were seen once and twice.
    discount = min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.05
    failing = [(sums[:, 2] + 0.5) / (sums[:, 0] + 1) for sums in longer]
    for weights in failing:
        weights[0] = 1  # a state that was never learnt has no other arc

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows)
        block.learn(answers)
        known = block.levels[0].known["count"]
        places = block.levels[0].places
        base = np.log10((known + ADDED) / (n + ADDED * (v + 1)))
        single = np.where(known > 0, known - discount, discount * v) / n if n else np.ones(len(known))

        def add(weights: np.ndarray) -> np.ndarray:
            return np.bincount(block.owners, weights, len(rows))

        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].astype("Int64"),
                "held_out": ~rows["learn"].to_numpy(bool),
                "n_tokens": block.counts,
                "n_known": add((known > 0)[places]).astype(np.int64),
                "train_tokens": n,
                "base_score": add(base[places]),
                "score": add(block.walk(single, failing)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_block.cogroup(_together(levels).groupBy("block")).applyInPandas(score, schema)


def _together(levels: list[DataFrame]) -> DataFrame:
    first, *others = levels
    for level in others:
        first = first.unionAll(level)
    return first
