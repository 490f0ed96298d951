"""Context-triggered piecewise hashing: fingerprints of texts that stay alike when texts do.

A rolling hash over the last bytes of a text ends a chunk wherever its lowest bits are zero,
so an edit changes the chunks it touches and no others.  A fingerprint holds one letter per
chunk, for several block sizes, each twice the one before.  Two fingerprints are compared by
edit distance at a block size that both have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.hashing import SpanHash
from riskline.llm.work import blocks, joined_bytes

WINDOW = 7
LEAST_CHUNKS = 32
LEVELS = 24
BLOCK_SIZES = 5
# Share of letters that signatures of unrelated texts have in common by chance, 2 / (1 + sqrt(k))
# for k equally frequent letters: chunks have 64, single bytes of prose are like 13.
CHANCE, CHANCE_OF_BYTES = 0.22, 0.43
# Longer signatures come from periodic texts.
_USUAL_LETTERS = 256
_PERIODIC = re.compile(r"(.{1,8}?)\1{3,}")
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _block_fingerprints(texts: Sequence[str]) -> list[str]:
    data, bounds = joined_bytes(texts)
    n = len(texts)
    if not len(data):
        return ["0" + ":" * BLOCK_SIZES] * n
    spans = SpanHash(data)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    ends = np.arange(1, len(data) + 1)
    starts = np.maximum(ends - WINDOW, bounds[owner])
    rolling = spans(starts, ends)
    # How many low bits are zero: the largest block size at which a chunk ends here.
    lowest = (rolling & (~rolling + np.uint64(1))).astype(np.float64)
    level = np.minimum(np.where(rolling == 0, LEVELS, np.log2(np.maximum(lowest, 1))), LEVELS).astype(np.int64)
    level[bounds[1:][np.diff(bounds) > 0] - 1] = LEVELS  # the last chunk ends with the text
    counts = np.bincount(owner * (LEVELS + 1) + level, minlength=n * (LEVELS + 1)).reshape(n, LEVELS + 1)
    at_least = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    size = np.maximum((at_least >= LEAST_CHUNKS).sum(axis=1) - 1, 0)
    signatures = []
    for step in range(BLOCK_SIZES):
        cut = np.flatnonzero(level >= np.minimum(size + step, LEVELS)[owner])
        mine = owner[cut]
        begins = np.concatenate([[0], cut[:-1] + 1])
        letters = _LETTERS[(spans(begins, cut + 1) >> np.uint64(40)) & np.uint64(63)].tobytes().decode("ascii")
        at = np.searchsorted(mine, np.arange(n + 1)).tolist()
        signatures.append([letters[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
    return [":".join((str(k), *own)) for k, *own in zip(size.tolist(), *signatures, strict=True)]


def fingerprints(texts: Sequence[str]) -> list[str]:
    """``<log2 of the block size>:<letters>:<letters at twice the size>:...``."""
    return [f for a, b in blocks(texts) for f in _block_fingerprints(texts[a:b])]


def _common_subsequence(a: str, b: str) -> int:
    """Length of the longest common subsequence, with a row of the table in the bits of a number."""
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        match = row & places.get(letter, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _likeness(a: str, b: str, chance: float) -> float:
    if a == b:
        return 1.0
    if max(len(a), len(b)) > _USUAL_LETTERS:
        a, b = (_PERIODIC.sub(r"\1\1\1", letters) for letters in (a, b))
    shared = 2 * _common_subsequence(a, b) / (len(a) + len(b))
    return max(shared - chance, 0.0) / (1 - chance)


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for block sizes too far apart; else one minus the edit
    distance (insertions and deletions) over the letters of both, less what unrelated texts
    reach by chance.  Of groups of up to eight letters that repeat in a row, as in periodic
    texts, three count."""
    if a == b:
        return 1.0
    size_a, *parts_a = a.split(":")
    size_b, *parts_b = b.split(":")
    apart = int(size_b) - int(size_a)
    pairs = zip(parts_a[max(apart, 0) :], parts_b[max(-apart, 0) :], strict=False)
    x, y = next(pairs, ("", ""))
    # A finer level tells more; equal letters of different texts are not equal texts.
    chance = CHANCE if int(size_a) or int(size_b) else CHANCE_OF_BYTES
    return min(_likeness(x, y, chance), 0.999) if x and y else 0.0


def edited_text(text: str, following: str) -> str:
    """The second half of a text (rounded down) gives way to as much of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _with_following(documents: DataFrame) -> DataFrame:
    """All documents by buckets of neighbouring ids, each bucket followed by a copy of the
    document after it (``guest``), sorted, so that one pass sees each with its successor."""
    spark = documents.sparkSession
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    keyed = documents.select("doc_id", "text", order.alias("order"))
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = keyed.approxQuantile("order", [k / parts for k in range(1, parts)], 0.25 / parts)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        keyed = Bucketizer(splits=splits, inputCol="order", outputCol="bucket").transform(keyed)
    else:
        keyed = keyed.withColumn("bucket", F.lit(0.0))
    # One row per bucket: its first id, and the bucket before it (the last one for the first).
    heads = sorted((r["bucket"], r["head"]) for r in keyed.groupBy("bucket").agg(F.min("order").alias("head")).collect())
    before = [(head, heads[k - 1][0]) for k, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(before, "order double, guest_bucket double")
    places = F.when(F.col("guest_bucket").isNull(), F.array(F.struct("bucket", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("bucket", F.lit(False).alias("guest")), F.struct(F.col("guest_bucket").alias("bucket"), F.lit(True).alias("guest")))
    )
    dealt = keyed.join(F.broadcast(guests), "order", "left").withColumn("place", F.explode(places))
    return (
        dealt.select("place.bucket", "place.guest", "doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "guest", "doc_id", "tie")
    )


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose second half is the start of the next text.

    The next document is the one with the following id (after the last: the first; equal ids
    in a fixed order).  Returns ``doc_id``, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness of the fingerprint to
    the edited text's and to the next document's).  Null and empty texts are alike.
    """
    columns = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            if held is not None:
                batch = pd.concat([held, batch], ignore_index=True)
            held = batch.iloc[-1:]
            texts, bucket, guest = batch["text"].tolist(), batch["bucket"].to_numpy(), batch["guest"].to_numpy(bool)
            prints = fingerprints(texts)
            pairs = np.flatnonzero((bucket[1:] == bucket[:-1]) & ~guest[:-1]).tolist()
            edited = [edited_text(texts[i], texts[i + 1]) for i in pairs]
            other = fingerprints(edited)
            rows = [
                (len(texts[i]), text, prints[i], own, likeness(prints[i], own), likeness(prints[i], prints[i + 1]))
                for i, text, own in zip(pairs, edited, other, strict=True)
            ]
            out = pd.DataFrame(rows, columns=columns[1:])
            out.insert(0, "doc_id", batch["doc_id"].iloc[pairs].to_numpy())
            yield out

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_following(documents).mapInPandas(compare, schema)
