"""Exact duplicates by digest, found with a cuckoo-filter index.

Every task first folds its own copies together, so a text with millions of copies sends one
row per task on.  The rows then meet by digest and are folded again by the same index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.session import work_root

# Live digests a task holds before it hands them on and starts anew.
_TASK_DIGESTS = 1 << 20


class Group(NamedTuple):
    """What is known of the copies of one text; the smallest (-n_chars, doc_id, row) stays."""

    digest: str
    rank: tuple
    size: int


class CuckooIndex:
    """Digests of live texts in buckets of four.

    A digest may stand in one of two buckets; a short fingerprint says which slots are worth
    a look, and a hit counts only if the stored digest is the same.  A full index doubles and
    takes its stored digests in again.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, buckets: int = 1 << 10):
        self._make(buckets)

    def _make(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints: list[list[int]] = [[] for _ in range(buckets)]
        self._groups: list[list[Group]] = [[] for _ in range(buckets)]
        self.size = 0

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16)
        first = int(digest[4:16], 16) & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 + 1) & self._mask)

    def find(self, digest: str) -> Group | None:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if mark in self._prints[bucket]:
                for group in self._groups[bucket]:
                    if group.digest == digest:
                        return group
        return None

    def delete(self, group: Group) -> None:
        _, first, second = self._places(group.digest)
        bucket = first if group in self._groups[first] else second
        at = self._groups[bucket].index(group)
        del self._groups[bucket][at], self._prints[bucket][at]
        self.size -= 1

    def insert(self, group: Group) -> None:
        mark, bucket, second = self._places(group.digest)
        if len(self._prints[second]) < len(self._prints[bucket]):
            bucket = second
        for kick in range(self.KICKS):
            if len(self._prints[bucket]) < self.SLOTS:
                self._prints[bucket].append(mark)
                self._groups[bucket].append(group)
                self.size += 1
                return
            at = kick % self.SLOTS
            mark, self._prints[bucket][at] = self._prints[bucket][at], mark
            group, self._groups[bucket][at] = self._groups[bucket][at], group
            bucket = self._other(bucket, mark)
        stored = [*self.groups(), group]
        self._make(2 * (self._mask + 1))
        for group in stored:
            self.insert(group)

    def add(self, group: Group) -> None:
        """Count copies; the better text's entry replaces the other's."""
        known = self.find(group.digest)
        if known is not None:
            self.delete(known)
            group = Group(group.digest, min(known.rank, group.rank), known.size + group.size)
        self.insert(group)

    def groups(self) -> Iterator[Group]:
        for bucket in self._groups:
            yield from bucket


_GROUP = "digest string, lead long, has_id boolean, keep_id long, keep_row long, group_size long"


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooIndex()

    def rows() -> pd.DataFrame:
        found = [(g.digest, g.rank[0], g.rank[1], g.rank[2], g.rank[3], g.size) for g in index.groups()]
        return pd.DataFrame(found, columns=["digest", "lead", "has_id", "keep_id", "keep_row", "group_size"])

    for batch in batches:
        for digest, *rank, size in batch.itertuples(index=False, name=None):
            index.add(Group(digest, tuple(rank), size))
        if index.size > _TASK_DIGESTS:
            yield rows()
            index = CuckooIndex()
    yield rows()


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """As _fold, but never in parts: all rows of a digest are in this task."""
    index = CuckooIndex()
    for batch in batches:
        for digest, *rank, size in batch.itertuples(index=False, name=None):
            index.add(Group(digest, tuple(rank), size))
    found = [(g.digest, *g.rank, g.size) for g in index.groups()]
    for k in range(0, len(found), 100_000):
        yield pd.DataFrame(found[k : k + 100_000], columns=["digest", "lead", "has_id", "keep_id", "keep_row", "group_size"])


def text_digest() -> Column:
    """SHA-256 of a text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the document of its group that stays.

    Texts are equal when they are identical without the characters space, tab, line feed,
    vertical tab, form feed and carriage return.  Of equal texts the one with the most
    characters stays, then the one with the smallest id, then any one.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256 of the
    normalised text) and ``n_chars``.  Null and empty texts, and texts of white space only, are one group.
    """
    work_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        text_digest().alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    single = rows.select(
        "digest",
        (-F.col("n_chars")).alias("lead"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.lit(1).cast("long").alias("group_size"),
    )
    groups = single.mapInPandas(_fold, _GROUP).repartition("digest").mapInPandas(_merge, _GROUP)
    return rows.join(groups, "digest").select(
        "doc_id",
        F.when(F.col("has_id"), F.col("keep_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "digest",
        "n_chars",
    )
