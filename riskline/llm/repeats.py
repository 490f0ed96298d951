"""Find and remove passages that occur before, with prefix-free parsing.

Rolling-hash triggers cut the texts into phrases.  A trigger is the smallest hash of a window,
so every string of the wanted length holds one, and equal strings hold it at the same place:
the string is a suffix of one phrase, followed by the start of the next ones.  The parse
orders these suffixes first by their trigger, then by the phrase with what follows it.  Only
where one trigger has several surroundings are the suffixes of the dictionary, which keeps
one of equal phrases, ordered one by one.  Neighbours in that order that share the wanted
length are repeats.  The order is by hash, not by letter: all that counts is that equal
strings are neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskline.llm.hashing import SpanHash, mix
from riskline.llm.lookup import REQUESTS, answer, answers_of, deal_into_blocks, forward, requests, runs
from riskline.llm.work import blocks, joined_bytes, ragged

TRIGGER_BYTES = 32
FIRST, LATER, MIXED = range(3)
_NOTE = np.dtype([("surroundings", "<u8"), ("doc", "<i8")])
_NO_ID = -(1 << 63)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash (the last of equal ones) in each window of ``width``."""
    n = len(hashes)
    # Forward and backward minima of chunks of ``width`` give every window's minimum.
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    places = np.arange(len(padded), dtype=np.uint64)
    padded[:n] = (hashes & ~np.uint64(0xFFFFFFFF)) | (~places[:n] & np.uint64(0xFFFFFFFF))
    chunks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(chunks, axis=1).ravel()
    behind = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (~least & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Parse:
    """The phrases of some texts for repeats of ``length`` bytes.

    ``first`` and ``last`` are the starts of the strings that have their trigger at
    ``trigger``; ``keys`` identify triggers, ``surroundings`` the whole phrase with what follows.
    """

    def __init__(self, texts: list[str], length: int):
        data, self.bounds = joined_bytes(texts)
        window = min(TRIGGER_BYTES, length)
        width = length - window + 1
        spans = SpanHash(data)
        self._data, self._length = data, length
        hashes = spans.windows(window)
        empty = np.zeros(0, np.int64)
        if len(data) < length:
            self.first = self.last = self.trigger = self.owner = empty
        else:
            at = _smallest(hashes, width)
            owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))[: len(at)]
            whole = np.arange(len(at)) + length <= self.bounds[1:][owner]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
            self.first = np.flatnonzero(new & whole)
            ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
            self.last, self.trigger, self.owner = ends, at[self.first], owner[self.first]
        # Triggers are minima and so lie close to zero: mixed again, they spread evenly over the shards.
        self.keys = mix(hashes[self.trigger]) if len(self.trigger) else np.zeros(0, np.uint64)
        self.surroundings = mix(spans(self.first, self.last + length) + (self.trigger - self.first).astype(np.uint64))

    def starts(self, which: np.ndarray) -> np.ndarray:
        """Where the strings of the phrases ``which`` start."""
        return ragged(self.first[which], self.last[which] - self.first[which] + 1)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings at ``starts``.  The sums behind them take eight times the
        texts' size, so they are made anew instead of kept for a whole block."""
        return SpanHash(self._data)(starts, starts + self._length) if len(starts) else np.zeros(0, np.uint64)


class _Block:
    """All phrases of a block in the order of its documents."""

    def __init__(self, rows: pd.DataFrame, length: int):
        rows = rows.assign(order=rows["doc_id"].fillna(_NO_ID).astype(np.int64)).sort_values(["order", "text"], kind="stable")
        self.rows, self.texts = rows, rows["text"].tolist()
        self.docs = rows["order"].to_numpy()
        self.length = length
        self.parses = [(a, Parse(self.texts[a:b], length)) for a, b in blocks(self.texts)]
        self.keys = np.concatenate([p.keys for _, p in self.parses])
        self.surroundings = np.concatenate([p.surroundings for _, p in self.parses])
        self.owner = np.concatenate([p.owner + a for a, p in self.parses])
        # Phrases that an earlier place of this block has with the same surroundings.
        _, kept = np.unique(self.surroundings, return_index=True)
        self.repeated = np.ones(len(self.keys), bool)
        self.repeated[kept] = False
        self.distinct, self._example, self.at = np.unique(self.keys, return_index=True, return_inverse=True)

    def triggers(self) -> np.ndarray:
        """Notes on each distinct trigger: its surroundings (0: several) and first document."""
        notes = np.zeros(len(self.distinct), _NOTE)
        short = self.surroundings | np.uint64(1)
        notes["surroundings"] = short[self._example]
        notes["surroundings"][self.at[short != notes["surroundings"][self.at]]] = 0
        notes["doc"] = self.docs[self.owner[self._example]]
        return notes

    def split(self, codes: np.ndarray) -> list[tuple[int, Parse, np.ndarray, np.ndarray]]:
        """For each parse: which phrases repeat as a whole, and which must be looked at string by string."""
        code = codes[self.at]
        repeated, mixed = self.repeated | (code == LATER), ~self.repeated & (code == MIXED)
        cuts = np.cumsum([0, *(len(p.keys) for _, p in self.parses)]).tolist()
        return [(a, p, repeated[i:j], mixed[i:j]) for (a, p), i, j in zip(self.parses, cuts[:-1], cuts[1:], strict=True)]

    def strings(self, codes: np.ndarray) -> np.ndarray:
        """Hashes of the strings of all mixed phrases, in order."""
        return np.concatenate([p.hashes(p.starts(np.flatnonzero(mixed))) for _, p, _, mixed in self.split(codes)])

    def documents_of_strings(self, codes: np.ndarray) -> np.ndarray:
        """The documents of the same strings; apart, as the two together take much memory."""
        sizes = [(a + p.owner[mixed], (p.last - p.first + 1)[mixed]) for a, p, _, mixed in self.split(codes)]
        return np.concatenate([np.repeat(self.docs[rows], n) for rows, n in sizes])

    def repeats(self, codes: np.ndarray, later: np.ndarray) -> list[list[tuple[int, int]]]:
        """Byte ranges of each text that are covered by repeats."""
        hashes = self.strings(codes)
        first, size = np.unique(hashes, return_index=True)[1], len(hashes)
        del hashes
        again = np.ones(size, bool)
        again[first] = later != FIRST
        spans: list[list[tuple[int, int]]] = []
        done = 0
        for _, parse, repeated, mixed in self.split(codes):
            edges = np.zeros(int(parse.bounds[-1]) + 1, np.int32)
            np.add.at(edges, parse.first[repeated], 1)
            np.add.at(edges, parse.last[repeated] + self.length, -1)
            starts = parse.starts(np.flatnonzero(mixed))
            starts, done = starts[again[done : done + len(starts)]], done + len(starts)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + self.length, -1)
            covered = np.cumsum(edges) > 0
            # Ranges end where a text does.
            change = np.flatnonzero(np.diff(covered, prepend=False))
            cuts = parse.bounds[1:-1][covered[parse.bounds[1:-1]] & covered[np.maximum(parse.bounds[1:-1] - 1, 0)]]
            cuts = np.unique(cuts[(cuts > 0)])
            marks = np.sort(np.concatenate([change, cuts, cuts]))
            begins, ends = marks[::2], marks[1::2]
            real = ends > begins
            begins, ends = begins[real], ends[real]
            owner = np.searchsorted(parse.bounds, begins, "right") - 1
            own: list[list[tuple[int, int]]] = [[] for _ in range(len(parse.bounds) - 1)]
            for o, a, b in zip(owner.tolist(), (begins - parse.bounds[owner]).tolist(), (ends - parse.bounds[owner]).tolist(), strict=True):
                own[o].append((a, b))
            spans += own
        return spans


def _judge_triggers(keys: np.ndarray, notes: np.ndarray, blocks_of: np.ndarray) -> np.ndarray:
    first, run = runs(keys)
    most = np.maximum.reduceat(notes["surroundings"], first)
    mixed = np.minimum.reduceat(notes["surroundings"], first) != most
    codes = _judge_strings(keys, notes["doc"], blocks_of)
    codes[(mixed | (most == 0))[run]] = MIXED
    return codes


def _judge_strings(keys: np.ndarray, docs: np.ndarray, blocks_of: np.ndarray) -> np.ndarray:
    """FIRST for the block whose document comes first (the smaller block, if an id is in two)."""
    order = np.lexsort((blocks_of, docs, keys))
    codes = np.full(len(keys), LATER, np.uint8)
    codes[order[runs(keys)[0]]] = FIRST
    return codes


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id (null: the smallest) or before in the same
    text; strings do not cross documents, may overlap, and are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed byte ranges, none
    touching), ``kept`` (binary: what is left), ``rest`` (that as text, without characters that
    a cut has split) and ``row_key``.  Null and empty texts have no bytes.  Of
    rows with one id, an arbitrary but fixed one comes first.
    """
    texts, shards = deal_into_blocks(documents)

    def ask_triggers(rows: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows, length)
        return requests(int(rows["block"].iloc[0]), block.distinct, shards, block.triggers())

    def ask_strings(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        codes, number = answers_of(replies, np.uint8), int(rows["block"].iloc[0])
        block = _Block(rows, length)
        distinct, first = np.unique(block.strings(codes), return_index=True)
        return pd.concat([forward(number, codes), requests(number, distinct, shards, block.documents_of_strings(codes)[first])])

    def remove(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows, length)
        of_triggers, of_strings = (answers_of(replies[(replies["shard"] >= 0) == k], np.uint8) for k in (False, True))
        out = []
        for text, spans in zip(block.texts, block.repeats(of_triggers, of_strings), strict=True):
            data = text.encode("utf-8", "surrogatepass")
            cuts = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
            out.append((len(data), len(data) - len(kept), [list(s) for s in spans], kept, kept.decode("utf-8", "ignore")))
        found = pd.DataFrame(out, columns=["n_bytes", "n_removed", "spans", "kept", "rest"])
        found.insert(0, "doc_id", block.rows["doc_id"].astype("Int64").array)
        return found.assign(row_key=block.rows["row_key"].array)

    by_block = texts.groupBy("block")
    of_triggers = answer(by_block.applyInPandas(ask_triggers, REQUESTS), _judge_triggers, _NOTE)
    of_strings = answer(by_block.cogroup(of_triggers.groupBy("block")).applyInPandas(ask_strings, REQUESTS), _judge_strings, "<i8")
    schema = "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary, rest string, row_key long"
    return by_block.cogroup(of_strings.groupBy("block")).applyInPandas(remove, schema)
