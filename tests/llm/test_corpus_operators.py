"""The operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import lookup, near_duplicates as near
from riskline.llm.exact_dedup import CuckooIndex, Group, exact_duplicates
from riskline.llm.language_model import score_texts
from riskline.llm.near_duplicates import near_duplicates
from riskline.llm.repeats import Parse, remove_repeats
from tests.llm.rows import documents, prose, texts, with_other_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 20_000)


def repeated(own: list[str | None], length: int) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for k, text in enumerate(own):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                covered[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        out[k] = (sum(covered), bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return out


@pytest.mark.parametrize("length", [100, 40])
def test_repeats_are_removed_byte_by_byte(spark, length):
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(with_other_columns(documents(spark)), length).collect()}
    assert found == repeated(texts(), length)


def test_repeats_in_rows_with_one_id(spark):
    text = texts()[10]
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (5, "x" + text)], "doc_id long, text string")
    removed = sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed) for r in remove_repeats(rows).collect())
    size = len(text.encode())
    assert removed == [(-1, 0), (3, size), (3, size), (5, size)]


def test_phrase_keys_spread_evenly():
    keys = Parse([prose(k, 2000) for k in range(5)], 100).keys
    assert len(keys) > 500
    quarters = Counter((keys >> 62).tolist())
    assert all(0.15 < quarters[k] / len(keys) < 0.35 for k in range(4))


def test_language_model_base_and_gain(spark):
    learn = F.col("doc_id") % 4 != 1
    rows = {r.doc_id: r for r in score_texts(with_other_columns(documents(spark)), learn).collect()}
    tokens = {k: [*words(t), None] for k, t in enumerate(texts())}
    counts = Counter(w for k, own in tokens.items() if k % 4 != 1 for w in own)
    n, v = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        row = rows[k]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (k % 4 == 1, len(own), sum(counts[w] > 0 for w in own), n)
        assert row.score <= 0
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def automaton_score(own: list[list[str | None]], learn: list[bool], context: int) -> list[float]:
    """The model's scores, token by token from plain dictionaries."""
    seen = [Counter() for _ in range(context + 1)]
    for tokens, used in zip(own, learn, strict=True):
        padded = [None, *tokens]
        for size in range(context + 1):
            for i in range(max(size, 1), len(padded)):
                seen[size][tuple(padded[i - size : i + 1])] += used
    seen = [+counts for counts in seen]
    total, kinds = sum(seen[0].values()), len(seen[0])
    once, twice = (sum(c == k for c in seen[0].values()) for k in (1, 2))
    discount = min(max(once / (once + 2 * twice), 0.05), 0.95)

    def state_count(state: tuple) -> int:
        return seen[len(state) - 1][state]

    classes = [Counter() for _ in range(context + 1)]
    for size in range(1, context + 1):
        for sequence, count in seen[size].items():
            kind = state_count(sequence[:-1]).bit_length()
            classes[size][kind, "all"] += count
            classes[size][kind, "once"] += count == 1

    def weight(sequence: tuple) -> float:
        size = len(sequence) - 1
        if not size:
            return (seen[0][sequence] - discount if seen[0][sequence] else discount * kinds) / total
        state = state_count(sequence[:-1])
        if not state:
            return weight(sequence[1:])
        kind = state.bit_length()
        fail = (classes[size][kind, "once"] + 0.5) / (classes[size][kind, "all"] + 1)
        return (1 - fail) * seen[size][sequence] / state + fail * weight(sequence[1:])

    padded = [[None, *tokens] for tokens in own]
    return [sum(math.log10(weight(tuple(p[max(i - context, 0) : i + 1]))) for i in range(1, len(p))) for p in padded]


@pytest.mark.parametrize("context", [1, 2, 3])
def test_language_model_equals_a_plain_one(spark, context):
    own = [[*words(t), None] for t in texts()]
    rows = score_texts(with_other_columns(documents(spark)), F.col("doc_id") % 4 != 1, context).collect()
    expected = automaton_score(own, [k % 4 != 1 for k in range(len(own))], context)
    assert {r.doc_id: r.score for r in rows} == {k: pytest.approx(s) for k, s in enumerate(expected)}


def test_language_model_without_training_rows(spark):
    rows = score_texts(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert {(r.score, r.base_score, r.train_tokens) for r in rows} == {(0.0, 0.0, 0)}


def linked(own: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in own:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    parent = list(range(len(own)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(own)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


def test_near_duplicates_lose_no_link(spark):
    base = [texts()[12].split()[:n] for n in (4, 5, 8, 9, 12, 13, 30, 31, 60, 66, 74, 90)]
    chain = [" ".join(texts()[15].split()[k : k + 60]) for k in range(0, 60, 3)]  # neighbours are alike, the ends are not
    own = [*texts(), *(" ".join(b) for b in base), *chain]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(with_other_columns(documents(spark, own))).collect()}
    assert found == linked(own)


def test_copies_in_many_blocks_are_compared_once(spark):
    text = prose(1, 200)
    alike = text.replace(text.split()[30], "changed", 1)
    # Equal words, but each row's white space differs.
    own = [t.replace(" ", " " * k, k) for t in (text, alike) for k in range(1, 41)]
    near.work_root(spark)
    full = near._described(documents(spark, own))
    equal = near._equal_sets(full)
    assert (equal.count(), equal.select("b").distinct().count()) == (78, 2)
    assert near._sharing_signatures(full, equal).select("row").distinct().count() == 2
    assert {r.component_id for r in near.near_duplicates(documents(spark, own)).collect()} == {0}


def test_sets_that_meet_in_many_groups_are_compared_once(spark):
    near.work_root(spark)
    sketch = near._sketch(np.arange(100, dtype=np.uint64))
    rows = [(group, 1, 3, row, row, 100, sketch) for group in range(50) for row in (1, 2, 3)]
    members = spark.createDataFrame(rows, "group long, leader long, members long, row long, component long, size long, sketch array<long>")
    assert sorted(map(tuple, near._across(members).collect())) == [(2, 1), (3, 1), (3, 2)]


def test_sketches_tell_large_sets_apart_and_keep_similar_ones(spark):
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 12_000, dtype=np.uint64)
    # The second set is similar to the first and has a longer sketch; the third shares half of the first.
    sets = [hashes[:4000], hashes[:4500], hashes[2000:6000]]
    rows = [(k, len(s), near._sketch(s)) for k, s in enumerate(sets)]
    assert len(rows[0][2]) < len(rows[1][2])
    table = spark.createDataFrame(rows, "row long, size long, sketch array<long>")
    both = table.alias("l").join(table.alias("r"), F.col("l.row") < F.col("r.row")).where(near._similar_enough("l", "r"))
    assert [tuple(r) for r in both.select("l.row", "r.row").collect()] == [(0, 1)]


def test_exact_duplicates(spark):
    own = texts()
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(own):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    expected = {}
    for text, members in groups.items():
        keep = min(members, key=lambda k: (-len(own[k] or ""), k))
        expected |= {k: (keep, len(members), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in members}
    found = exact_duplicates(with_other_columns(documents(spark))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in found} == expected


def test_cuckoo_index_grows_and_deletes():
    index = CuckooIndex(buckets=2)
    groups = [Group(hashlib.sha256(str(k).encode()).hexdigest(), (k,), 1) for k in range(3000)]
    for group in groups:
        index.insert(group)
    assert all(index.find(g.digest) == g for g in groups)
    for group in groups[::2]:
        index.delete(group)
    assert [index.find(g.digest) is None for g in groups] == [k % 2 == 0 for k in range(3000)]


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicates, exact_duplicates, lambda d: score_texts(d, F.lit(True))])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
