"""Held-out accuracy of the classifiers, fingerprints against plain edit distances, byte-level
BPE against the public library, and all stages of the corpus pipeline in a row."""

from __future__ import annotations

import difflib
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from riskline.llm import fingerprints, queries
from riskline.llm.language_id import identify_languages
from riskline.llm.pieces import SPLIT_PATTERN
from riskline.llm.quality import quality_model, score_quality
from tests.llm.rows import documents, prose, texts, with_other_columns


def test_languages_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lang = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, tables).join(lang, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_languages_without_letters_or_without_anything_to_learn(spark):
    rows = identify_languages(with_other_columns(documents(spark)), F.lit(True)).collect()
    undefined = {r.doc_id for r in rows if r.lang_pred == "und"}
    assert undefined == {k for k, t in enumerate(texts()) if not any(c.isalpha() for c in t or "")}
    assert {r.lang_pred for r in identify_languages(documents(spark), F.lit(False)).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    rows = queries.document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.8


def test_quality_of_odd_texts(spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, None), (10**6, 1)], "doc_id long, quality int")
    own = with_other_columns(documents(spark))
    rows = score_quality(own, quality_model(own, labels, F.lit(True))).collect()
    assert len(rows) == len(texts())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


@pytest.mark.parametrize(("a", "b"), [("ABCBDAB", "BDCABA"), ("AAAA", "AA"), ("ABC", "XYZ"), ("Q" * 70 + "R", "R" + "Q" * 70)])
def test_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert fingerprints._common_subsequence(a, b) == table[-1][-1]


def test_fingerprints_tell_edited_from_unrelated_texts(spark):
    own = [prose(k, 40 + 5 * k) for k in range(120)]
    rows = fingerprints.compare_with_edited(with_other_columns(documents(spark, own))).collect()
    for r in rows:
        following = own[(r.doc_id + 1) % len(own)]
        half = len(own[r.doc_id]) // 2
        assert r.edited == own[r.doc_id][: len(own[r.doc_id]) - half] + following[:half]
    assert min(r.near_edited for r in rows) > 0
    assert np.mean([r.near_edited for r in rows]) > 0.25 > 0.1 > np.mean([r.near_next for r in rows])


def test_small_edits_all_over_a_text():
    text = prose(1, 400).split()
    changed = " ".join("new" if k % 40 == 7 else w for k, w in enumerate(text))
    assert difflib.SequenceMatcher(None, " ".join(text), changed, autojunk=False).ratio() > 0.9
    assert fingerprints.likeness(*fingerprints.fingerprints([" ".join(text), changed])) > 0.4


def test_periodic_texts_of_any_length_are_compared():
    long = ["ab" * 500_000, "ab" * 400_000 + "c", "0123456789" * 90_000]
    a, b, c = fingerprints.fingerprints(long)
    assert fingerprints.likeness(a, a) == 1 >= fingerprints.likeness(a, b) >= 0
    assert 0 <= fingerprints.likeness(a, c) < 1


def test_byte_level_bpe_equals_the_library(spark, data_dir):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tables = os.path.join(data_dir, "sf0.001")
    given = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in queries.encode_and_decode(spark, tables).collect():
        ids = np.array(library.encode_ordinary(given[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(given[r.doc_id].encode()).hexdigest()


def test_pipeline(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pieces = corpus_pipeline.run(spark, tables).toPandas()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert (size := int(sequence["length"].sum())) <= 2048 and size & (size - 1) == 0
    whole = pieces.groupby("doc_id").agg(held=("length", "sum"), size=("doc_tokens", "first"))
    assert (whole["held"] == whole["size"]).all()
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").toPandas()["doc_id"]
    assert labels.isin(whole.index).mean() > 0.6  # the others are copies
