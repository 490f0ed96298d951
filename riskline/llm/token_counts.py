"""Count the tokens of texts without building them, with a compiled tokenizer.

The merge rules of a BPE vocabulary are compiled into a deterministic transducer over bytes.
A state knows, for every place where the next token may still begin, the last token before
it; each transition carries the number of tokens it adds.  States are made when a text first
reaches them.  A piece of text always starts in the start state, so the state map of a run
of pieces is constant apart from its count, and maps compose by adding counts: one prefix
sum over the pieces of a block gives the counts of all its texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskline.llm.byte_bpe import _byte_letters
from riskline.llm.pieces import Pieces
from riskline.llm.work import blocks

_NEVER = 1 << 60
_LAST = 256  # added to the last byte of a piece, which has letters of its own
_REMEMBERED = 1 << 20
_STATES = 1 << 19


class CountingTransducer:
    """``count(piece)``: the number of tokens of a non-empty piece of text."""

    def __init__(self, vocab: dict[str, int], merges: Sequence[Sequence[str]], suffix: str):
        letters = _byte_letters()
        self._merge = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        halves = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._right_edge, self._left_edge = {}, {}
        for token in sorted(vocab.values(), key=lambda t: halves.get(t, (0, 0, -1))[2]):
            a, b, rank = halves.get(token, (None, None, None))
            for edge, half in ((self._right_edge, b), (self._left_edge, a)):
                edge[token] = [(token, _NEVER)] if half is None else [*edge[half][:-1], (half, rank), (token, _NEVER)]
        # The tree of all tokens: a node is a dict from byte to node, with the token that ends there under None.
        self._tree: dict = {}
        for word, token in vocab.items():
            symbols = [letters[c] for c in word.removesuffix(suffix)] if all(c in letters for c in word.removesuffix(suffix)) else []
            if not symbols:
                continue
            symbols[-1] += _LAST * word.endswith(suffix)
            node = self._tree
            for s in symbols:
                node = node.setdefault(s, {})
            node[None] = token
        self._fits: dict[tuple[int, int], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self._states = [[(self._tree, None, 0)]]
        self._numbers: dict[tuple, int] = {}
        self._arcs: list[dict[int, tuple[int, int]]] = [{}]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether two tokens, each merged from its own bytes, are not merged across their border."""
        if left is None:
            return True
        if (known := self._fits.get((left, right))) is not None:
            return known
        ends, begins = self._right_edge[left], self._left_edge[right]
        i = j = 0
        fits = True
        while True:
            (x, x_until), (y, y_until) = ends[i], begins[j]
            rank = self._merge.get((x, y), _NEVER)
            if rank < x_until and rank <= y_until and rank < _NEVER:
                fits = False
                break
            if x_until == y_until == _NEVER:
                break
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        self._fits[left, right] = fits
        return fits

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The transition from a state: next state (0 after a last byte) and tokens added."""
        places = [(node[symbol], last, count) for node, last, count in self._states[state] if symbol in node]
        token, total = next((n[None], c + 1) for n, last, c in places if None in n and self._stay_apart(last, n[None]))
        if symbol >= _LAST:
            arc = 0, total
        else:
            following = [(n, last, c - total) for n, last, c in places if len(n) > (None in n)] + [(self._tree, token, 0)]
            key = tuple((id(n), last, c) for n, last, c in following)
            number = self._numbers.get(key)
            if number is None:
                number = self._numbers[key] = len(self._states)
                self._states.append(following)
                self._arcs.append({})
            arc = number, total
        self._arcs[state][symbol] = arc
        return arc

    def count(self, piece: bytes) -> int:
        if len(self._states) > _STATES:
            self._restart()
        state = total = 0
        arcs = self._arcs
        for symbol in piece[:-1]:
            state, added = arcs[state].get(symbol) or self._compile(state, symbol)
            total += added
        symbol = piece[-1] + _LAST
        return total + (arcs[state].get(symbol) or self._compile(state, symbol))[1]


class TokenCounter:
    """Counts for whole texts: normalisation, special tokens, pieces, transducer."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        special = [t["content"] for t in spec["added_tokens"]]
        vocab = {t: i for t, i in model["vocab"].items() if t not in special}
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._transducer = CountingTransducer(vocab, merges, model["end_of_word_suffix"] or "")
        self._known: dict[str, int] = {}

    @staticmethod
    def _normal(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower()  # letter by letter: no final sigma

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text; special tokens that occur in a text count as one each."""
        out = np.zeros(len(texts), np.int64)
        for a, b in blocks(texts):
            parts, owners = [], []
            for i, text in enumerate(texts[a:b], a):
                own = self._special.split(text) if self._special and "<|" in text else [text]
                out[i] += len(own) - 1
                parts += map(self._normal, own)
                owners += [i] * len(own)
            pieces = Pieces(parts, spaced=False)
            distinct, inverse = pieces.distinct()
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            for piece in distinct:
                if piece not in self._known:
                    self._known[piece] = self._transducer.count(piece.encode("utf-8", "surrogatepass"))
            counts = np.fromiter((self._known[piece] for piece in distinct), np.int64, len(distinct))[inverse]
            scan = np.concatenate([[0], np.cumsum(counts)])
            ends = np.searchsorted(pieces.owners, np.arange(len(parts)), "right")
            np.add.at(out, owners, np.diff(scan[ends], prepend=0))
        return out


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    with open(path, encoding="utf-8") as file:
        return TokenCounter(json.load(file))


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Tokens of every text under a lower-casing word BPE stored as JSON.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit``
    tokens).  ``tokenizer_file`` must be readable on every executor.  A null or empty text
    has no bytes and no tokens.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = load_counter(tokenizer_file)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            tokens = counter.count(texts)
            sizes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": tokens, "over_limit": tokens > limit})

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
