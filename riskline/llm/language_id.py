"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, linear in the text's n-grams,
predicts that bit; the language whose codeword costs the least loss wins, each bit weighted
by how well its classifier did on the sample.  A runner-up that costs about the same marks
the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.features import letter_ngrams
from riskline.llm.samples import sample_by_label
from riskline.llm.work import blocks

BINS = 2048
# Labelled texts of each language that the classifiers are fitted on.
SAMPLE_PER_LANGUAGE = 600
RIDGE = 0.05
SHARPNESS = 4.0
AMBIGUOUS_BELOW = 0.75
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    trust: np.ndarray  # of each bit

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, 0 to 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        margins = letter_ngrams(texts, BINS) @ self.weights + self.bias
        loss = (self.trust * np.maximum(0, 1 - margins[:, None, :] * self.codes)).sum(axis=2) / self.trust.sum()
        odds = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
        best = loss.argmin(axis=1)
        score = 1 / odds.sum(axis=1)
        letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), letters.tolist(), strict=True)]
        return names, np.where(letters, score, 0.0)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 that lie far apart.  Up to 6 languages every way to split
    them in two is a bit; more get random bits, of which the draw with the largest least distance is kept."""
    if n <= 6:
        bits = [[1 if k == 0 or split >> (k - 1) & 1 else -1 for k in range(n)] for split in range(2 ** (n - 1) - 1)]
        return np.array(bits or [[1] * n], float).T
    rng = np.random.default_rng(7)
    draws = [rng.choice([-1.0, 1.0], (n, 15 + 4 * n.bit_length())) for _ in range(200)]
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * c.shape[1] * np.eye(n)))


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    names = sorted(set(languages))
    if not names:
        return LanguageModel(names, np.zeros((0, 1)), np.zeros((BINS, 1)), np.zeros(1), np.ones(1))
    codes = codewords(len(names))
    features = np.concatenate([letter_ngrams(texts[a:b], BINS) for a, b in blocks(texts)]).astype(float)
    which = np.searchsorted(names, languages)
    share = (1 / np.bincount(which))[which]  # every language counts alike
    wanted = codes[which]
    mean = share @ features / share.sum()
    bias = share @ wanted / share.sum()
    scaled = (features - mean) * np.sqrt(share * len(share) / share.sum())[:, None]
    target = (wanted - bias) * np.sqrt(share * len(share) / share.sum())[:, None]
    weights = np.linalg.solve(scaled.T @ scaled + RIDGE * len(texts) / 100 * np.eye(BINS), scaled.T @ target)
    bias = bias - mean @ weights
    right = ((features @ weights + bias) * wanted > 0).mean(axis=0)
    return LanguageModel(names, codes, weights, bias, np.maximum(right - 0.5, 0.01))


def identify_languages(documents: DataFrame, learn_from: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every text.

    ``learn_from`` says which rows of ``documents`` may be learnt from; a sample of about
    ``per_language`` of them for each value of ``lang`` (not null) goes to the driver.
    Returns ``doc_id``, ``held_out`` (not ``learn_from``), ``lang_pred``, ``score`` and
    ``ambiguous``.  Texts that are null or without a letter are ``und`` with score 0.
    """
    learn_from = F.coalesce(learn_from, F.lit(False))
    labelled = documents.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_by_label(labelled, "lang", per_language, F.col("doc_id")).select("text", "lang").collect()
    model = fit([r["text"] for r in sample], [r["lang"] for r in sample])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            names, scores = [], []
            for a, b in blocks(texts):
                own, sure = model.predict(texts[a:b])
                names += own
                scores += sure.tolist()
            out = batch[["doc_id", "held_out"]].assign(lang_pred=names, score=scores)
            yield out.assign(ambiguous=(out["score"] < AMBIGUOUS_BELOW) & (out["lang_pred"] != UNDETERMINED))

    rows = documents.select("doc_id", (~learn_from).alias("held_out"), "text")
    return rows.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")
