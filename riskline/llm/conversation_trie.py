"""The tree of conversation beginnings: what many conversations share is stored, and paid for, once.

A node stands for a distinct sequence of first turns.  Subtree totals go from children to
parents by time-forward processing: nodes are sorted by reverse level order, and a finished
node waits in a queue, ordered by parent, until the parent's turn has come.  The queue
spills to disk, so a task holds one batch of nodes however many its part of the tree has.

The tree is cut into shards at one depth; a shard is processed by one task.  The cut is
where no shard holds much of the tree, also if very many conversations begin alike.  What
is above the cut is summed level by level across the shards' roots.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.lookup import materialized
from riskline.session import work_root

# Depths at which the tree may be cut, and the largest share of all nodes that a shard should have.
_CUTS = (1, 2, 4, 8)
_LARGEST_SHARD = 1 / 32
# Finished nodes that wait in memory for their parents, and that are read back from disk at once.
_WAITING = 1 << 20
_READ_BACK = 1 << 14

_NODE = ("key", "key2", "parent", "parent2", "conv_id", "depth", "n_convs", "words")
# What a finished node tells: as above, and its totals.
_DONE = ("parent", "parent2", "key", "key2", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
_DONE_SCHEMA = ", ".join(f"{name} long" for name in (*_DONE, "parent_conv_id"))


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: ``key`` and ``key2`` (together the node), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``.
    ``ends``: ``key``, ``key2`` and ``conv_id`` of the node that each whole conversation is."""

    nodes: DataFrame
    ends: DataFrame


class _SortedRun:
    """Finished nodes ordered by parent, in memory or on disk."""

    def __init__(self, rows: np.ndarray, on_disk: bool):
        self._file = None
        self._rows = rows
        if on_disk:
            self._file = tempfile.TemporaryFile()  # has no name: gone with the task
            rows.tofile(self._file)
            self._file.seek(0)
            self._rows = rows[:0]

    def take(self, key: int, key2: int) -> Iterator[np.ndarray]:
        """All rows whose parent is not after (``key``, ``key2``)."""
        while True:
            end = int(np.searchsorted(self._rows[:, 0], key, "right"))
            while end and self._rows[end - 1, 0] == key and self._rows[end - 1, 1] > key2:
                end -= 1
            if end:
                yield self._rows[:end]
            if end < len(self._rows):
                self._rows = self._rows[end:]
                return
            more = np.fromfile(self._file, np.int64, _READ_BACK * len(_DONE)) if self._file else np.zeros(0, np.int64)
            self._rows = more.reshape(-1, len(_DONE))
            if not len(more):
                return


class ParentQueue:
    """Finished nodes of one level, handed out in the order of their parents."""

    def __init__(self, limit: int = _WAITING):
        self._limit = limit
        self._arriving: list[np.ndarray] = []
        self._size = 0
        self._next: list[_SortedRun] = []
        self._now: list[_SortedRun] = []

    def _sort(self, on_disk: bool) -> None:
        if self._arriving:
            rows = np.concatenate(self._arriving)
            self._next.append(_SortedRun(rows[np.lexsort((rows[:, 1], rows[:, 0]))], on_disk))
        self._arriving, self._size = [], 0

    def push(self, rows: np.ndarray) -> None:
        self._arriving.append(rows)
        self._size += len(rows)
        if self._size >= self._limit:
            self._sort(on_disk=True)

    def next_level(self) -> None:
        """From now on hand out what has been pushed so far."""
        self._sort(on_disk=False)
        self._now, self._next = self._next, []

    def pop(self, key: int, key2: int) -> np.ndarray:
        """The nodes whose parents are not after (``key``, ``key2``)."""
        return np.concatenate([np.zeros((0, len(_DONE)), np.int64), *(rows for run in self._now for rows in run.take(key, key2))])


def _finish(nodes: dict[str, np.ndarray], children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of one level with their totals, and for each child the number of its parent."""
    at = np.searchsorted(nodes["key"], children[:, 0])
    while (other := (nodes["key2"][at] != children[:, 1])).any():  # nodes that share the first half of their key
        at = at + other
    sums = np.zeros((len(nodes["key"]), 3), np.int64)
    np.add.at(sums, at, np.column_stack([np.ones(len(at), np.int64), children[:, -2:]]))
    totals = {
        "n_children": sums[:, 0],
        "n_leaves": np.where(sums[:, 0] == 0, 1, sums[:, 1]),
        "saved_tokens": sums[:, 2] + (nodes["n_convs"] - 1) * nodes["words"],
    }
    return np.column_stack([(nodes | totals)[name] for name in _DONE]), at


def _shard_totals(batches: Iterator[pd.DataFrame], cut: int) -> Iterator[pd.DataFrame]:
    """Totals of shards whose nodes arrive by reverse level order and key.  A node is told with
    its parent's ``conv_id`` when the parent is finished; those at the ``cut`` are told without."""
    queue = ParentQueue()
    level = None
    for batch in batches:
        columns = {name: batch[name].to_numpy(np.int64) for name in _NODE}
        edges = [0, *(np.flatnonzero(np.diff(columns["depth"])) + 1).tolist(), len(batch)]
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            nodes = {name: values[a:b] for name, values in columns.items()}
            if nodes["depth"][0] != level:
                level = nodes["depth"][0]
                queue.next_level()
            children = queue.pop(nodes["key"][-1], nodes["key2"][-1])
            done, at = _finish(nodes, children)
            out.append(pd.DataFrame(children, columns=_DONE).assign(parent_conv_id=nodes["conv_id"][at]))
            if level > cut:
                queue.push(done)
            else:
                out.append(pd.DataFrame(done, columns=_DONE).assign(parent_conv_id=None))
        yield pd.concat(out).astype({"parent_conv_id": "Int64"})


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn, with keys of the sequence of turns up to it and up to the one before.

    The texts stay where they are; only hashes of turns are shuffled and ordered.  A key
    combines hashes of all turns with their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), text, role).alias("h2"), words.alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h", "h2")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hashed.withColumns({"depth": F.row_number().over(order).cast("long"), "ends": F.lead("h").over(order).isNull()})
    rows = rows.withColumns({"h": F.xxhash64("depth", "h"), "h2": F.xxhash64("depth", "h2")})
    rows = rows.withColumns({"key": F.bit_xor("h").over(so_far), "key2": F.bit_xor("h2").over(so_far)})
    cuts = [F.max(F.when(F.col("depth") == cut, F.col("key"))).over(so_far) for cut in _CUTS]
    before = {"parent": F.col("key").bitwiseXOR(F.col("h")), "parent2": F.col("key2").bitwiseXOR(F.col("h2"))}
    return rows.withColumns({**before, "shards": F.array(*cuts)}).drop("h", "h2", "turn")


def _cut(nodes: DataFrame) -> int:
    """Number of the first cut that leaves no large shard, or of the one with the smallest."""
    shards = nodes.select(F.posexplode("shards").alias("cut", "shard")).groupBy("cut", "shard").count()
    shards = shards.groupBy("cut").agg(F.max(F.when(F.col("shard").isNotNull(), F.col("count"))).alias("largest"), F.sum("count").alias("nodes"))
    sizes = [(r["largest"] / r["nodes"], r["cut"]) for r in shards.collect() if r["largest"]]
    return min((cut for size, cut in sizes if size <= _LARGEST_SHARD), default=min(sizes, default=(0, 0))[1])


def _is(key: str, key2: str, other: DataFrame) -> Column:
    return (F.col(key) == other["node"]) & (F.col(key2) == other["node2"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """Build the tree of all beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (not null), ``turn``, ``role`` and ``text``; a conversation is its
    rows by ``turn`` (null first; rows that share a turn are each one, in a fixed order), null
    roles and texts are empty.  ``conversations`` (``conv_id``) may name some without turns.

    ``n_convs`` counts the conversations that begin with a node's turns; ``n_children`` its
    children; ``n_leaves`` the childless nodes of its subtree, itself included; ``saved_tokens``
    sums over the subtree the words of each node's last turn, once for every member but the
    first.  The root has no turns.  Without any conversation there is no node.
    """
    work_root(turns.sparkSession)
    prefixes = materialized(_prefixes(turns))
    every = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        every = conversations.select("conv_id").distinct()
    same = [F.any_value(name).alias(name) for name in ("parent", "parent2", "depth", "words", "shards")]
    nodes = materialized(prefixes.groupBy("key", "key2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same))
    chosen = _cut(nodes)
    cut = _CUTS[chosen]

    shards = nodes.where(F.col("depth") >= cut).withColumn("shard", F.col("shards")[chosen]).drop("shards")
    sorted_ = shards.repartition("shard").sortWithinPartitions(F.desc("depth"), "key", "key2")
    done = materialized(sorted_.select(*_NODE).mapInPandas(lambda batches: _shard_totals(batches, cut), _DONE_SCHEMA))
    roots, finished = done.where(F.col("depth") == cut), [done.where(F.col("depth") > cut)]
    for depth in range(cut - 1, -1, -1):
        told = roots.groupBy(F.col("parent").alias("node"), F.col("parent2").alias("node2")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        if depth:
            level = nodes.where(F.col("depth") == depth)
        else:
            level = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            level = level.withColumns({name: F.lit(0).cast("long") for name in _NODE if name not in ("conv_id", "n_convs")})
        level = level.join(told, _is("key", "key2", told), "left").withColumns({
            "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
            "n_leaves": F.coalesce("leaves", F.lit(1).cast("long")),
            "saved_tokens": F.coalesce("saved", F.lit(0).cast("long")) + (F.col("n_convs") - 1) * F.col("words"),
        })
        level = level.select(*_DONE, F.lit(None).cast("long").alias("parent_conv_id"))
        if depth:
            level = materialized(level)
        parents = level.select(F.col("key").alias("node"), F.col("key2").alias("node2"), F.col("conv_id").alias("above"))
        known = roots.join(parents, _is("parent", "parent2", parents)).withColumn("parent_conv_id", F.col("above"))
        finished.append(known.select(done.columns))
        roots = level
    finished.append(roots)
    told = finished[0]
    for rows in finished[1:]:
        told = told.unionByName(rows)
    ends = prefixes.where("ends").select("key", "key2", "conv_id")
    if conversations is not None:
        empty = every.join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(empty.select(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("key2"), "conv_id"))
    columns = ("key", "key2", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return ConversationTrie(told.select(*columns), ends)
