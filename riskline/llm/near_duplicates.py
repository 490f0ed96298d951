"""Documents whose word shingles overlap by a Jaccard similarity, joined with PartEnum signatures.

Sets of about one size are at most some number of elements apart.  A hash deals the shingles
into so many groups of three parts that at least one group has at most one difference; two of its
parts are then equal in both sets.  So every choice of all parts of a group but one is a
signature, and similar sets share one.  Signatures only propose pairs: a sketch rejects most
of the wrong ones, and the sets themselves decide.

Groups of copies are not expanded into pairs.  Of equal sets only one is compared with others:
first with one that shares its signature, then only with those still in different components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.components import connected_components
from riskline.llm.hashing import mix
from riskline.llm.lookup import REQUESTS, answer, answers_of, deal_into_blocks, materialized, requests, runs
from riskline.llm.words import shingle_sets
from riskline.session import work_root

SIMILARITY = 80  # percent
WORDS = 5
# Ways to deal the shingles into parts; a set tries the next one while too many parts are empty.
_DEALS = 24
_PARTS = 3  # of a group
_SKETCH_WORDS = 8  # at least
_LOW, _HIGH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _farthest(size: int) -> int:
    """How many elements similar sets can differ in, the smaller having at most ``size``."""
    both = size + size * 100 // SIMILARITY
    return both * (100 - SIMILARITY) // (100 + SIMILARITY)


def _bands(size: int) -> list[tuple[int, int]]:
    """The band of sizes of a set, and the one below if a similar set can be there: number and largest size."""
    bands, least = [], 1
    while least <= size:
        most = least * 100 // SIMILARITY
        bands.append((len(bands), most))
        least = most + 1
    return [bands[-1], *([bands[-2]] if len(bands) > 1 and size <= bands[-2][1] * 100 // SIMILARITY else [])]


def signatures(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """PartEnum signatures of a set of hashes, in lists.  With each list comes the least
    number of them that a similar set shares, if it shares any."""
    found = []
    for band, most in _bands(len(shingles)):
        apart = _farthest(most)
        if not apart:
            continue  # only equal sets are similar
        groups = apart // 2 + 1
        spare = groups // 12
        groups += spare
        for deal in range(_DEALS):
            salt = np.uint64((band * _DEALS + deal + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            mixed = mix(shingles ^ salt)
            part = ((mixed >> np.uint64(32)) * np.uint64(_PARTS * groups) >> np.uint64(32)).astype(np.int64)
            # Sums of 26 bits are exact in floating point.
            low, high = (np.bincount(part, (mixed >> np.uint64(k)) & np.uint64((1 << 26) - 1), _PARTS * groups).astype(np.uint64) for k in (0, 26))
            content = (low * _LOW + high * _HIGH).reshape(-1, _PARTS)
            size = np.bincount(part, minlength=_PARTS * groups).reshape(-1, _PARTS)
            # All parts of a group but one.
            content, size = content.sum(axis=1, keepdims=True) - content, size.sum(axis=1, keepdims=True) - size
            keys = mix(content.ravel() ^ mix(salt + np.arange(_PARTS * groups, dtype=np.uint64)))
            sparse = int((size == 0).any(axis=1).sum())
            if sparse <= spare:
                # At least spare + 1 groups have one difference at most.
                found.append((keys[size.ravel() > 0], spare + 1 - sparse))
                break
            found.append((keys if deal == _DEALS - 1 else keys[size.ravel() > 0], 1))
    return found


def _sketch(shingles: np.ndarray) -> list[int]:
    """One bit per group of hashes: whether it has an odd number of elements.  Sets differ in
    at least as many elements as their sketches do in bits.  Larger sets have more groups;
    both halves of a sketch, one xor the other, are the sketch with half as many."""
    words = max(_SKETCH_WORDS, 1 << (len(shingles) // 64).bit_length())
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (64 * words - 1), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


class _Block:
    """Shingle sets of a block; of equal sets only one gives signatures."""

    def __init__(self, texts: list[str]):
        self.sets = shingle_sets(texts, WORDS)
        self.digests = np.array([int(mix(s).sum(dtype=np.uint64)) if len(s) else 0 for s in self.sets], np.uint64)
        first = np.unique(self.digests, return_index=True)[1]
        self.signed = [i for i in sorted(first.tolist()) if len(self.sets[i])]
        lists = [(i, keys, least) for i in self.signed for keys, least in signatures(self.sets[i])]
        self.owners = np.array([i for i, _, _ in lists], np.int64)
        self.least = np.array([least for _, _, least in lists], np.int64)
        self.lists = np.repeat(np.arange(len(lists)), [len(keys) for _, keys, _ in lists])
        self.all = np.concatenate([np.zeros(0, np.uint64), *(keys for _, keys, _ in lists)])
        self.keys, self.at, self.times = np.unique(self.all, return_inverse=True, return_counts=True)

    def shared(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures that can join their set with another one, and the places of the sets."""
        shared = (elsewhere | (self.times > 1))[self.at]
        enough = np.bincount(self.lists, shared, len(self.least)) >= self.least
        shared &= enough[self.lists]
        return self.all[shared], self.owners[self.lists[shared]]


def _shared(keys: np.ndarray, _: np.ndarray, __: np.ndarray) -> np.ndarray:
    first, run = runs(keys)
    return (np.diff(first, append=len(keys)) > 1)[run].astype(np.uint8)


def _similar_enough(a: str, b: str) -> Column:
    """What sizes and sketches tell about two rows; true for all similar ones."""
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    words = F.least(F.size(f"{a}.sketch"), F.size(f"{b}.sketch"))

    def halved(sketch: str) -> Column:
        """The sketch with ``words`` words; those of similar sets have at most twice as many."""
        halves = F.zip_with(F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) == words, F.col(sketch)).otherwise(halves)

    differing = F.zip_with(halved(f"{a}.sketch"), halved(f"{b}.sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    bits = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    return (small * 100 >= large * SIMILARITY) & (bits * (100 + SIMILARITY) <= (small + large) * (100 - SIMILARITY))


def _similar(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of rows whose shingle sets are similar."""
    outline, sets = described.select("row", "size", "sketch"), described.select("row", "set")
    left, right = outline.withColumnRenamed("row", "a").alias("l"), outline.withColumnRenamed("row", "b").alias("r")
    likely = pairs.join(left, "a").join(right, "b").where(_similar_enough("l", "r")).select("a", "b")
    both = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * SIMILARITY).select("a", "b")


def _described(documents: DataFrame) -> DataFrame:
    """One line per document: its set, if it may have a partner, and the signatures it shares."""
    texts, shards = deal_into_blocks(documents)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        # The first 48 bits tell well enough which signatures may be shared.
        return requests(int(rows["block"].iloc[0]), _Block(rows["text"].tolist()).keys & ~np.uint64(0xFFFF), shards)

    def describe(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows["text"].tolist())
        kept, owners = block.shared(answers_of(replies, np.uint8) > 0)
        kept = kept.view(np.int64)
        cuts = np.searchsorted(owners, np.arange(len(rows) + 1)).tolist()
        return pd.DataFrame(
            {
                "row": rows["row_key"],
                "doc_id": rows["doc_id"].astype("Int64"),
                "size": [len(s) for s in block.sets],
                "digest": block.digests.view(np.int64),
                "sketch": [_sketch(s) for s in block.sets],
                # Only sets that may have a partner are compared.
                "set": [s.view(np.int64) if a < b else [] for s, a, b in zip(block.sets, cuts[:-1], cuts[1:], strict=True)],
                "signatures": [kept[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
            }
        )

    by_block = texts.groupBy("block")
    asked = by_block.applyInPandas(ask, REQUESTS)
    schema = "row long, doc_id long, size long, digest long, sketch array<long>, set array<long>, signatures array<long>"
    return materialized(by_block.cogroup(answer(asked, _shared).groupBy("block")).applyInPandas(describe, schema))


def _equal_sets(full: DataFrame) -> DataFrame:
    """Rows (``a``) with the shingle set of another row (``b``), which is compared with other sets on behalf of all."""
    signed = F.min(F.when(F.size("signatures") > 0, F.col("row")))
    heads = full.groupBy("digest").agg(F.coalesce(signed, F.min("row")).alias("b"), F.min("row").alias("least"), F.max("row").alias("most"))
    equal = full.join(heads.where("least < most"), "digest").where("row != b")
    return materialized(equal.select(F.col("row").alias("a"), "b"))


def _sharing_signatures(full: DataFrame, equal: DataFrame) -> DataFrame:
    """Groups of rows with different sets that share signatures: ``group``, ``leader`` and ``row``."""
    members = full.select("row", "signatures").join(equal.select(F.col("a").alias("row")), "row", "left_anti")
    members = members.select("row", F.explode("signatures").alias("signature"))
    # Most signatures of a document are shared by the same others: each such group counts once.
    identity = F.bit_xor(F.xxhash64("row")).alias("group")
    groups = members.groupBy("signature").agg(F.min("row").alias("leader"), F.max("row").alias("last"), identity).where("leader < last")
    return materialized(members.join(groups, "signature").select("group", "leader", "row").distinct())


def _across(members: DataFrame) -> DataFrame:
    """Likely pairs (``a``, ``b``) of rows that share a group, of so many ``members``, but no component.

    The same rows meet in many groups.  Each row is at home in its largest one; two rows with
    the same home are compared there and nowhere else.
    """
    home = F.max(F.struct("members", "group", "leader")).over(Window.partitionBy("row"))
    placed = members.withColumn("home", home)
    at_home = (F.col("home.group") == F.col("group")) & (F.col("home.leader") == F.col("leader"))
    placed = materialized(placed.withColumn("at_home", at_home).drop("members"))
    once = F.col("l.at_home") | (F.col("l.home") != F.col("r.home"))
    both = placed.alias("l").join(placed.alias("r"), ["group", "leader"]).where("l.component < r.component").where(once & _similar_enough("l", "r"))
    return both.select(F.greatest("l.row", "r.row").alias("a"), F.least("l.row", "r.row").alias("b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents whose sets of word 5-grams have a Jaccard similarity of at least 0.8.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text
    of fewer than five words is one shingle, one without words has none and no links.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to,
    the document's own without any), ``first`` (whether it is that document) and ``row_key``.
    Rows may repeat an id; a null id sorts first.
    """
    work_root(documents.sparkSession)
    described = _described(documents)
    full = described.where("size > 0")

    equal = _equal_sets(full)
    members = _sharing_signatures(full, equal)

    tried = members.where("row != leader").select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct()
    links = materialized(equal.unionAll(_similar(tried, full)))
    component = connected_components(links)

    # Where a group is still in several components, compare across these.
    placed = members.join(component, F.col("row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "row"))
    split = placed.groupBy("group", "leader").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("members")).where("least < most")
    open_ = placed.join(split, ["group", "leader"]).join(full.select("row", "size", "sketch"), "row")
    pairs = _across(open_.select("group", "leader", "members", "row", "component", "size", "sketch")).distinct()
    more = _similar(pairs.join(tried, ["a", "b"], "left_anti"), full)
    component = connected_components(links.unionAll(more))

    placed = described.join(component, F.col("row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "row"))
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "row")).alias("first"))
    return placed.join(first, "component").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("first"),
        F.col("row").alias("row_key"),
    )
