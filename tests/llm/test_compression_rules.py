"""Counts against a plain version, and verdicts on texts made up for the test."""

import base64
import random
import re
from collections import Counter

from riskline.llm.compression_rules import CompressionRules, apply_compression_rules
from tests.llm.rows import documents, prose, texts, with_other_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def judged(spark, own, **options):
    return apply_compression_rules(with_other_columns(documents(spark, own)), **options).orderBy("doc_id").collect()


def test_counts_equal_a_plain_version(spark):
    own = [*texts(), "same line\n" * 30, "a | b\n\n \n#x\na | b\r\na | b", prose(1, 40) + "\n" + prose(1, 40), "Case case CASE " * 4]
    rows = judged(spark, own)
    assert len(rows) == len(own)
    for row, text in zip(rows, own, strict=True):
        n_words, *_, n_repeated = counts(text)
        assert tuple(row)[1:6] == counts(text)
        assert row["base_failed"] == (n_words < 20 or 100 * n_repeated > 30 * n_words)
        assert not (row["base_failed"] and row["kept"])


def test_prose_stays_and_noise_and_loops_go(spark):
    draw = random.Random(1)
    noise = base64.b64encode(draw.randbytes(9000)).decode()
    # Numbered lines repeat no run of eight words, but compress to almost nothing.
    loop = "\n".join(f"{k} of the list is empty" for k in range(3000))
    half = prose(3, 3000) + "\n" + loop
    rows = judged(spark, [prose(1, 50), prose(2, 5000), " ".join(noise[k : k + 40] for k in range(0, 12000, 40)), loop, half, None, "short"])
    assert [r["kept"] for r in rows] == [True, True, False, False, False, False, False]
    assert [r["base_failed"] for r in rows] == [False, False, False, False, False, True, True]
    assert rows[4]["n_bad_chunks"] > 0 and rows[5]["compressed_share"] is None
    assert judged(spark, [loop], rules=CompressionRules(bands=()))[0]["kept"]


def test_no_documents(spark):
    assert judged(spark, []) == []
