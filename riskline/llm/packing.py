"""Pack documents into training sequences of related texts.

Related documents are brought together first.  BM25 weights from the counts of the whole corpus
tell which tokens are most telling for a document; sorted by these, documents on one subject
stand side by side, whatever file they came from.  The sorted documents are packed in shards of
bounded size, each with an inverted index of its own.  A seed document opens a sequence; the
unused documents that match it best fill the rest.  The last one is cut where the sequence is
full, and what remains of it is the next seed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.byte_bpe import ByteBpe, read_vocabulary
from riskline.llm.lookup import materialized
from riskline.llm.pieces import SPLIT_PATTERN
from riskline.llm.work import blocks, ragged
from riskline.session import work_root

SHARD_TOKENS = 1 << 21
K1, B = 1.2, 0.75
# Telling tokens by which documents are sorted.
SUBJECT_TERMS = 3
# Tokens that are counted or weighed at once.
_BLOCK_TOKENS = 1 << 19
# Documents of a shard up to which all pairs are scored at once for common token ids.
_PRODUCT_DOCUMENTS = 1 << 12


def _terms(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token id that a document holds, and how often: document, id and count, in this order."""
    ids = np.concatenate(documents)
    # Half as wide keys sort twice as fast.
    kind, bits = (np.uint32, 16) if ids.itemsize == 2 and len(documents) <= 1 << 16 else (np.uint64, 32)
    keys = np.repeat(np.arange(len(documents), dtype=kind) << kind(bits), [len(d) for d in documents])
    keys |= ids.astype(kind)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(first, append=len(keys))
    keys = keys[first].astype(np.int64)
    return keys >> bits, keys & (1 << bits) - 1, counts


class TermWeights:
    """BM25 weights of token ids, by how many documents of the corpus hold each."""

    def __init__(self, held_by: np.ndarray, documents: int, mean_size: float):
        self.rarity = np.where(held_by > 0, np.log1p((documents - held_by + 0.5) / (held_by + 0.5)), 0)
        self._mean_size = mean_size
        self._shared = held_by > 1
        self._place = np.empty(len(held_by), np.int64)
        self._place[np.argsort(-held_by, kind="stable")] = np.arange(len(held_by))

    def weigh(self, documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, token id and weight of each token id that a document holds."""
        owners, terms, counts = _terms(documents)
        length = K1 * (1 - B + B * np.fromiter(map(len, documents), np.int64, len(documents)) / self._mean_size)
        return owners, terms, self.rarity[terms] * counts * (K1 + 1) / (counts + length[owners])

    def subjects(self, documents: Sequence[np.ndarray]) -> list[bytes]:
        """Sort keys: the most telling token ids that other documents hold too, the commonest first."""
        owners, terms, weights = self.weigh(documents)
        shared = self._shared[terms]
        owners, terms, weights = owners[shared], terms[shared], weights[shared]
        order = np.argsort(owners - weights / (2 * weights.max(initial=1)))  # by document, the highest weight first
        owners, places = owners[order], self._place[terms[order]]
        telling = np.arange(len(owners)) - np.searchsorted(owners, owners) < SUBJECT_TERMS
        owners, places = owners[telling], places[telling]
        places = (np.sort(owners << 32 | places) & 0xFFFFFFFF).astype(">u4")
        bounds = np.searchsorted(owners, np.arange(len(documents) + 1)).tolist()
        return [places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class ShardIndex:
    """Postings of one shard: for each token id the documents that hold it, with BM25 weights.

    Common token ids have long postings.  Where the shard has few documents, one matrix product
    adds up their weights for all pairs of documents instead.
    """

    def __init__(self, documents: Sequence[np.ndarray], weights: TermWeights):
        n = self.n = len(documents)
        owners, terms, weighed = weights.weigh(documents)
        self._common = None
        if n <= _PRODUCT_DOCUMENTS:
            held_by = np.bincount(terms)
            columns = np.cumsum(held_by * 8 > n) - 1
            common = held_by[terms] * 8 > n
            table = np.zeros((n, int(columns[-1]) + 1), np.float32)
            table[owners[common], columns[terms[common]]] = weighed[common]
            self._common = (table > 0).astype(np.float32) @ table.T
            owners, terms, weighed = owners[~common], terms[~common], weighed[~common]
        self._terms = terms
        self._bounds = np.searchsorted(owners, np.arange(n + 1))
        by_term = np.argsort(terms, kind="stable")
        self._documents, self._weights = owners[by_term], weighed[by_term]
        self._starts = np.searchsorted(terms[by_term], np.arange(len(weights.rarity) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document of the shard matches the seed's terms, all of them."""
        terms = self._terms[self._bounds[seed] : self._bounds[seed + 1]]
        at = ragged(self._starts[terms], self._starts[terms + 1] - self._starts[terms])
        scores = np.bincount(self._documents[at], self._weights[at], self.n)
        return scores if self._common is None else scores + self._common[seed]


def _best_first(scores: np.ndarray) -> Iterator[int]:
    """All documents with a score, sorted only as far as they are asked for."""
    left = np.flatnonzero(scores > 0)
    size = 32
    while len(left):
        order = np.argpartition(-scores[left], size) if len(left) > size else np.arange(len(left))
        best, left = left[order[:size]], left[order[size:]]
        yield from best[np.argsort(-scores[best], kind="stable")].tolist()
        size *= 4


def pack_shard(documents: Sequence[np.ndarray], length: int, weights: TermWeights) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, end); together they hold every id once.

    All sequences but the last are full.  What is left at the end is cut into sequences whose
    lengths are powers of two, so that nothing needs padding.
    """
    index = ShardIndex(documents, weights)
    unused = np.ones(index.n, bool)
    following = 0
    sequence: list[tuple[int, int, int]] = []
    room = length
    related: Iterator[int] = iter(())
    while True:
        document = next((d for d in related if unused[d]), None)
        seeds = document is None
        if document is None:
            while following < index.n and not unused[following]:
                following += 1
            if following == index.n:
                break
            document = following
        unused[document] = False
        start, end = 0, len(documents[document])
        while end - start >= room:
            sequence.append((document, start, start + room))
            start += room
            yield sequence
            sequence, room, seeds, related = [], length, True, iter(())
        if start < end:
            sequence.append((document, start, end))
            room -= end - start
            if seeds:
                related = _best_first(np.where(unused, index.scores(document), 0))
    total = length - room
    while total:
        part = 1 << (total.bit_length() - 1)
        total -= part
        out = []
        while part:
            document, start, end = sequence.pop(0)
            cut = min(end, start + part)
            out.append((document, start, cut))
            part -= cut - start
            if cut < end:
                sequence.insert(0, (document, cut, end))
        yield out


class _Encoder:
    """Ids by a byte-level BPE; special tokens that a text spells out get their own id."""

    def __init__(self, tokenizer_file: str):
        self._ranks, self._special = read_vocabulary(tokenizer_file)
        self._encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens=self._special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern gives up on very long white space
            parts = re.split("(" + "|".join(map(re.escape, self._special)) + ")", text) if self._special else [text]
            special = [np.array([self._special[token]]) for token in parts[1::2]]
            plain = list(self._own.encode(parts[::2]))
            return np.concatenate([plain[0], *(ids for pair in zip(special, plain[1:], strict=True) for ids in pair)])

    @cached_property
    def _own(self) -> ByteBpe:
        return ByteBpe(self._ranks)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _Encoder:
    return _Encoder(tokenizer_file)


def _encoded(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``doc_tokens`` and ``ids`` of every document, two bytes an id where that is enough."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts):
                ids = [np.append(encoder.encode(text), end_id) for text in texts[a:b]]
                data = [x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in ids]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array, "doc_tokens": [len(x) for x in ids], "ids": data})

    return materialized(documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, doc_tokens long, ids binary"))


def _ids(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(data, f"<u{len(data) // n}") for data, n in zip(batch["ids"], batch["doc_tokens"], strict=True)]


def _term_weights(encoded: DataFrame) -> TermWeights:
    """Weights from the counts of all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_by = np.zeros(0, np.int64)
        for batch in batches:
            documents = _ids(batch)
            for a, b in blocks(documents, _BLOCK_TOKENS):
                more = np.bincount(_terms(documents[a:b])[1], minlength=len(held_by))
                more[: len(held_by)] += held_by
                held_by = more
        terms = np.flatnonzero(held_by)
        yield pd.DataFrame({"term": terms, "held_by": held_by[terms]})

    counts = encoded.select("doc_tokens", "ids").mapInPandas(count, "term long, held_by long").groupBy("term").agg(F.sum("held_by").alias("held_by")).toPandas()
    size = encoded.agg(F.count("*").alias("documents"), F.avg("doc_tokens").alias("mean")).first()
    held_by = np.zeros(int(counts["term"].max()) + 1 if len(counts) else 0, np.int64)
    held_by[counts["term"].to_numpy(np.int64)] = counts["held_by"]
    return TermWeights(held_by, size.documents, size.mean or 1)


def _by_subject(encoded: DataFrame, weights: TermWeights) -> DataFrame:
    """The documents in the order of their subjects, over all partitions."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = 0
        for batch in batches:
            documents = _ids(batch)
            keys = [key for a, b in blocks(documents, _BLOCK_TOKENS) for key in weights.subjects(documents[a:b])]
            # The row number lets a subject that many documents share go to several tasks.
            yield batch.assign(subject=[key + (row + k).to_bytes(8, "big") for k, key in enumerate(keys)])
            row += len(batch)

    described = encoded.mapInPandas(describe, "doc_id long, doc_tokens long, ids binary, subject binary")
    return described.repartitionByRange("subject").sortWithinPartitions("subject").drop("subject")


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens (a power of two).

    A document is the ids of its text under the byte-level BPE in ``tokenizer_file`` (JSON,
    readable on every executor), then ``end_id``; a null or empty text is ``end_id`` alone.
    One row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (binary: little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).  A sequence is full or its length
    is a smaller power of two.  The encoded documents are kept under ``spark.checkpoint.dir``
    while they are sorted.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    work_root(documents.sparkSession)
    encoded = _encoded(documents, tokenizer_file, end_id)
    weights = _term_weights(encoded)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        sequence_id = (context.partitionId() if context else 0) << 32
        keys: list = []
        shard: list[np.ndarray] = []
        held = 0

        def rows() -> pd.DataFrame:
            nonlocal sequence_id
            out = []
            for sequence in pack_shard(shard, length, weights):
                offset = 0
                for document, start, end in sequence:
                    ids = shard[document]
                    out.append((keys[document], start, end - start, ids[start:end].astype("<u4").tobytes(), len(ids), sequence_id, offset))
                    offset += end - start
                sequence_id += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for key, ids in zip(batch["doc_id"].astype("Int64").tolist(), _ids(batch), strict=True):
                keys.append(key)
                shard.append(ids)
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield rows()
                    keys, shard, held = [], [], 0
        if shard:
            yield rows()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return _by_subject(encoded, weights).mapInPandas(pack, schema)
