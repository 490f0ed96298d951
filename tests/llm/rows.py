"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "The ferry leaves the old harbour at nine, and whoever misses it must wait for the evening boat, which is slower but cheaper. "
ODD = [None, "", " \t\n", "a", "É", "don't  stop 123 ", "x" * 400, "ab " * 300, "日本語の文 " * 30, "Tab\tand\r\nbreak", "  odd spaces ", "<|endoftext|> a <|startoftext|>"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tus", "vel", "or", "an", "est", "dri"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


def texts() -> list[str | None]:
    """Plain, repeated, nearly repeated, very long and odd texts."""
    plain = [prose(k, 60 + 7 * k) for k in range(20)]
    near = [t.replace(t.split()[30], "changed", 1) for t in plain[:8]]
    shared = [prose(100 + k, 20) + " " + PASSAGE + prose(200 + k, 20) for k in range(6)]
    return [*plain, *plain[3:6], *near, *shared, prose(7, 9000), *ODD, *ODD[:6], plain[0].upper(), plain[1].replace(" ", "  ")]


def documents(spark: SparkSession, own: list[str | None] | None = None) -> DataFrame:
    rows = [(k, t, "en" if k % 2 else None, "made-up", None) for k, t in enumerate(texts() if own is None else own)]
    return spark.createDataFrame(rows, SCHEMA)


def with_other_columns(documents: DataFrame) -> DataFrame:
    """The same rows with columns that have names operators use themselves."""
    from pyspark.sql import functions as F

    names = ["row", "block", "key", "keys", "digest", "size", "score", "kept", "learn", "row_key", "held_out", "component", "signature", "order"]
    return documents.withColumns({n: F.lit("other") for n in names})
