"""Byte-level BPE encoding and decoding.

A piece of text starts as single bytes.  A segment tree over the byte positions holds, for
every live token, the rank of the pair it forms with its right neighbour; the root is the
leftmost pair of lowest rank.  A merge changes the pairs of two live neighbours only, so it
updates a logarithmic number of nodes.  Many pieces are merged side by side, one tree each.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskline.llm.pieces import Pieces
from riskline.llm.work import blocks, ragged

_NONE = np.int64(1) << 62
# Nodes of all trees that are merged side by side, and pieces that a task remembers.
_TREE_NODES = 1 << 20
_REMEMBERED = 1 << 20
# Characters of text whose ids leave a task at once.
_OUTPUT_CHARS = 1 << 21


class ByteBpe:
    """A vocabulary of byte strings whose ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[k] for k in self._keys.tolist()], np.int64)
        self._byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self._lengths = np.fromiter(map(len, self.bytes_of), np.int64, len(self.bytes_of))
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._start = np.zeros(1024, np.int64)
        self._size = np.zeros(1024, np.int64)
        self._ids = np.zeros(4096, np.int32)
        self._used = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or _NONE."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._merged[at], _NONE)

    def merge(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = np.array([whole], np.int32)
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, which in by_width.items():
            step = max(1, _TREE_NODES // (2 * width))
            for k in range(0, len(which), step):
                part = which[k : k + step]
                for i, ids in zip(part, self._merge_side_by_side([pieces[j] for j in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        place = np.arange(width)
        live = place < sizes[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)
        tokens[:, :width][live] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 2), (n, width + 1)).copy()
        after[np.arange(n), sizes - 1] = width
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        tree = np.full((n, 2 * width), _NONE, np.int64)
        paired = live.copy()
        paired[:, :-1] &= live[:, 1:]
        paired[:, -1] = False
        row, at = np.nonzero(paired)
        rank = self._rank(tokens[row, at], tokens[row, at + 1])
        tree[row, width + at] = np.where(rank == _NONE, _NONE, rank * width + at)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(n, level, 2).min(axis=2)
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            row = row[best < _NONE]
            if not len(row):
                break
            best = best[best < _NONE]
            at, merged = best % width, best // width
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            tokens[row, at], tokens[row, gone] = merged, -1
            after[row, at] = right
            before[row, right] = at
            rank = self._rank(merged, tokens[row, right])
            tree[row, width + gone] = _NONE
            tree[row, width + at] = np.where((right == width) | (rank == _NONE), _NONE, rank * width + at)
            has_left = left >= 0
            rank = self._rank(tokens[row, left], merged)
            side = np.where(has_left, left, at)
            tree[row, width + side] = np.where(has_left, np.where(rank == _NONE, _NONE, rank * width + left), tree[row, width + at])
            nodes = np.stack([at, gone, side]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
        kept = tokens[:, :width] >= 0
        return np.split(tokens[:, :width][kept].astype(np.int32), np.cumsum(kept.sum(axis=1))[:-1])

    def _remember(self, pieces: list[str]) -> None:
        for piece, ids in zip(pieces, self.merge([p.encode("utf-8", "surrogatepass") for p in pieces]), strict=True):
            k = len(self._known)
            if k == len(self._start):
                self._start, self._size = np.resize(self._start, 2 * k), np.resize(self._size, 2 * k)
            while self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * len(self._ids))
            self._known[piece], self._start[k], self._size[k] = k, self._used, len(ids)
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as signed 32-bit integers, without special tokens."""
        for a, b in blocks(texts):
            pieces = Pieces(texts[a:b])
            distinct, inverse = pieces.distinct()
            if len(self._known) > _REMEMBERED:
                self._forget()
            if new := [piece for piece in distinct if piece not in self._known]:
                self._remember(new)
            places = np.fromiter((self._known[piece] for piece in distinct), np.int64, len(distinct))[inverse]
            sizes = self._size[places]
            ids = self._ids[ragged(self._start[places], sizes)]
            per_text = np.bincount(pieces.owners, sizes, b - a).astype(np.int64)
            yield from np.split(ids, np.cumsum(per_text)[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        return self._flat[ragged(self._offsets[ids], self._lengths[ids])].tobytes()


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """A file of lines ``<base64 of the token's bytes> <rank>``."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins for bytes in vocabularies stored as JSON: printable Latin-1
    characters stand for themselves, all other bytes for the characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens of a byte-level BPE's JSON file, and its special tokens, with their ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    return {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded`` (binary: the text's UTF-8 bytes again).  ``ranks_file`` must be readable on
    every executor.  A null or empty text has no ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_ranks(ranks_file)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts, _OUTPUT_CHARS):
                ids = list(bpe.encode(texts[a:b]))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[a:b],
                        "n_tokens": [len(i) for i in ids],
                        "ids": [i.astype("<u4").tobytes() for i in ids],
                        "decoded": [bpe.decode(i) for i in ids],
                    }
                )

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids binary, decoded binary")
