"""Periodic runs against a search of every period, on random and odd texts."""

import random

from riskline.llm.periodic_runs import collapse_runs
from tests.llm.rows import documents, texts, with_other_columns


def runs_of(words, least):
    """All runs, found by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                end = i + period
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def periodic_texts():
    draw = random.Random(3)
    made = ["a " * 400, "x " + "a b c " * 50 + "y", "a " * 12, "a " * 11, "a b c d e f " * 2, "a b c d e " * 2, "a " * 25 + "z " + "a " * 23]
    for _ in range(200):
        words = draw.choices("abc", k=draw.randint(0, 60))
        period, start = draw.randint(1, 9), draw.randint(0, 30)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        made.append(draw.choice([" ", "\n", " \t"]).join(words))
    return made


def expected(text, least=12):
    words = (text or "").encode().split()
    runs = runs_of(words, least)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_runs_equal_a_search_of_every_period(spark):
    own = [t for t in texts() if len(t or "") < 9000] + periodic_texts()
    own += own[:5]
    found = {r["doc_id"]: r for r in collapse_runs(with_other_columns(documents(spark, own)).repartition(3)).collect()}
    assert len(found) == len(own)
    for k, text in enumerate(own):
        assert ([tuple(r) for r in found[k]["runs"]], found[k]["collapsed"]) == expected(text)


def test_another_least_length_and_a_very_long_text(spark):
    long = "one two three " * 60_000 + "end"
    rows = collapse_runs(documents(spark, ["a b a b", "a a a", long]), least=4).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row["runs"]] for row in rows] == [[(0, 4, 2)], [], [(0, 180_000, 3)]]
    assert [row["collapsed"] for row in rows] == ["a b", "a a a", "one two three end"]


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
