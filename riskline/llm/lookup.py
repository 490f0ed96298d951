"""Let blocks of documents ask the whole corpus about their keys.

Documents are dealt into blocks of bounded size.  A block sends each of its distinct 64-bit
keys (hashes of words, phrases, signatures) once, packed by key range; the ranges are the
shards.  A shard sees the keys of all blocks, decides something about each and sends the
answers back.  However often a key occurs, a shard gets it at most once from a block, and
blocks and shards grow in number, not in size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# UTF-8 bytes of text in a block.
BLOCK_BYTES = 4 << 20
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

REQUESTS = "shard int, block int, keys binary, notes binary"
ANSWERS = "block int, shard int, answers binary"


def deal_into_blocks(documents: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """All rows as ``block``, ``doc_id``, ``text`` (null: empty), ``row_key`` and ``columns``, and the number of blocks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    text = F.coalesce("text", F.lit("")).alias("text")
    block = F.pmod(row_key(), F.lit(blocks)).cast("int").alias("block")
    return documents.select(block, F.col("doc_id").cast("long"), text, row_key().alias("row_key"), *columns), blocks


def row_key() -> Column:
    """Tells rows apart that repeat an id; those that also repeat the text are one document."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def materialized(rows: DataFrame) -> DataFrame:
    """``rows.checkpoint()``, after which the shuffle files that it took are deleted at once.

    Otherwise they stay until the driver's JVM happens to collect garbage, and a job of many
    steps holds several times its input on disk.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        return rows.select("*").checkpoint()  # a plan keeps the setting that it was made under
    finally:
        conf.set(_CLEAN_UP, before)


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: most of these runs compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""


def unpacked(data: bytes, kind: np.dtype | str) -> np.ndarray:
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def requests(block: int, keys: np.ndarray, shards: int, notes: np.ndarray | None = None) -> pd.DataFrame:
    """Rows that carry sorted distinct ``keys``, with a note for each, to their shards."""
    width = (1 << 64) // shards + 1
    inner = np.array([width * k for k in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, inner).tolist(), len(keys)]
    rows = [
        (shard, block, packed(keys[a:b]), b"" if notes is None else packed(notes[a:b]))
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        if a < b
    ]
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "notes"])


def forward(block: int, answers: np.ndarray) -> pd.DataFrame:
    """A row that brings a block's earlier answers to its next step, as those of shard -1."""
    return pd.DataFrame({"shard": [-1 - block], "block": [block], "keys": [b""], "notes": [packed(answers)]})


def answer(asked: DataFrame, decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], notes: np.dtype | str = "u1") -> DataFrame:
    """``decide(keys, notes, blocks)`` gets all keys of a shard, sorted by key, and gives an answer for each.
    Equal keys come in any order."""

    def decide_shard(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["shard"].iloc[0] < 0:
            return pd.DataFrame({"block": rows["block"], "shard": -1, "answers": rows["notes"]})
        sizes = rows["keys"].map(len).to_numpy() // 8
        keys = np.concatenate([unpacked(k, np.uint64) for k in rows["keys"]])
        noted = np.concatenate([unpacked(n, notes) for n in rows["notes"]])
        order = np.argsort(keys)
        found = decide(keys[order], noted[order] if len(noted) else noted, np.repeat(rows["block"].to_numpy(), sizes)[order])
        answers = np.empty_like(found)
        answers[order] = found
        parts = np.split(answers, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "answers": [packed(p) for p in parts]})

    return asked.groupBy("shard").applyInPandas(decide_shard, ANSWERS)


def answers_of(rows: pd.DataFrame, kind: np.dtype | str) -> np.ndarray:
    """The answers to a block's sorted keys, in their order."""
    return np.concatenate([np.zeros(0, kind), *(unpacked(a, kind) for a in rows.sort_values("shard")["answers"])])


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys starts, and each key's run."""
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return np.flatnonzero(new), np.cumsum(new) - 1

