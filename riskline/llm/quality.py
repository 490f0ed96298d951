"""Quality of texts by a vote of labelled neighbours in a latent-semantic space.

A bounded sample of labelled texts is turned into vectors: weighted n-gram terms, reduced by
a truncated singular value decomposition.  Every document is compared with all of them by
cosine, in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.features import style_terms, unit_rows
from riskline.llm.samples import sample_by_label
from riskline.llm.work import blocks

TERMS = 2 * 1024 + 16
DIMENSIONS = 48
NEIGHBOURS = 15
# A neighbour's vote is its cosine to this power: only near ones count for much.
SHARPNESS = 8
# Labelled texts of each label that documents are compared with.
SAMPLE_PER_LABEL = 1500
ACCEPT_FROM = 0.3


@dataclass
class QualityModel:
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    shares: np.ndarray  # of each label among all labelled documents over its share of the sample

    def embed(self, texts: list[str]) -> np.ndarray:
        return unit_rows(unit_rows(np.sqrt(style_terms(texts, TERMS)) * self.rarity) @ self.projection)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of the votes for label 1; one half where nothing is known."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.embed(texts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** SHARPNESS * self.shares[near]
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def fit(texts: list[str], labels: list[int], totals: dict[int, int]) -> QualityModel:
    y = np.array(labels, float)
    if not texts:
        return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), y, y)
    terms = np.concatenate([style_terms(texts[a:b], TERMS) for a, b in blocks(texts)])
    rarity = np.log((len(texts) + 1) / ((terms > 0).sum(axis=0) + 1)) + 0.3
    rows = unit_rows(np.sqrt(terms) * rarity)
    basis = np.random.default_rng(11).normal(size=(TERMS, min(DIMENSIONS + 16, len(texts))))
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    projection = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :DIMENSIONS]
    shares = np.array([totals[k] / labels.count(k) for k in labels], float)
    return QualityModel(rarity, projection, unit_rows(rows @ projection), y, shares / shares.max())


def quality_model(documents: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from about ``per_label`` documents of each ``labels.quality`` (0 or 1).

    ``learn_from`` is a condition on ``doc_id``.  Labels that are null or name no document
    are ignored; contradicting labels of one document each count.
    """
    usable = labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    totals = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = sample_by_label(usable, "quality", per_label, F.col("doc_id"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").limit(4 * per_label).select("text", "quality").collect()
    return fit([r["text"] for r in sample], [r["quality"] for r in sample], totals)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from a score
    of 0.3 on).  Null texts are scored as empty ones; columns of these names are replaced."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            own = batch.fillna("").tolist()
            parts = [shared.value.score(own[a:b]) for a, b in blocks(own)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    scored = documents.withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
