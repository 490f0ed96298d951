"""Encoding, counting and packing against the tokenizer libraries on odd rows."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from riskline.llm import packing
from riskline.llm.packing import pack_documents
from riskline.llm.token_counts import count_tokens
from tests.llm.rows import documents, prose, texts, with_other_columns


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts(spark):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    tokenizer.no_truncation()
    found = {r.doc_id: r.n_tokens for r in count_tokens(with_other_columns(documents(spark)), vocabulary("word_bpe_49k.json")).collect()}
    assert found == {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts())}


def test_packing_holds_every_id_once(spark):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = pack_documents(with_other_columns(documents(spark)), vocabulary("byte_bpe_50k.json")).collect()
    for k, text in enumerate(texts()):
        own = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start))
        assert np.frombuffer(own, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_white_space_too_long_for_the_pattern():
    text = "a<|endoftext|>b" + " " * 1_000_000 + "x<|endoftext|>"
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = packing._Encoder(vocabulary("byte_bpe_50k.json")).encode(text)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_brings_related_documents_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2048)
    # Made-up texts on eight subjects, dealt so that neighbours never share one.
    subjects = ["harbour ferry", "violin orchestra", "glacier summit", "tomato garden", "parliament election", "telescope galaxy", "bakery bread", "football stadium"]
    own = [f"{prose(k, 12)} {subjects[k % 8]} {subjects[k % 8]} {subjects[k % 8]}" for k in range(320)]
    pieces = pack_documents(documents(spark, own).repartition(4), vocabulary("byte_bpe_50k.json"), 256).collect()
    sequences: dict[int, list[int]] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 8)
    same = sum(max(map(s.count, s)) for s in sequences.values())
    assert same > 0.8 * len(pieces)


def test_a_sequence_is_filled_with_all_related_documents():
    # Short documents on two subjects in turn: 100 of one fill a sequence.
    own = [np.array([10 + k % 2, 20 + k % 2, 30 + k, 1], np.int32) for k in range(400)]
    weights = packing.TermWeights(np.bincount(np.concatenate(own)), len(own), 4)
    for sequence in list(packing.pack_shard(own, 400, weights))[:2]:
        assert len({document % 2 for document, _, _ in sequence}) == 1


def test_all_terms_of_a_seed_count():
    # The second document shares only the commonest of the first one's 40 terms.
    own = [np.arange(40), np.array([0, 50]), np.array([51, 52]), *(np.array([0, k]) for k in range(1, 40))]
    weights = packing.TermWeights(np.bincount(np.concatenate(own)), len(own), 3)
    scores = packing.ShardIndex(own, weights).scores(0)
    assert scores[1] > 0 and scores[2] == 0
