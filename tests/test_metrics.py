"""Evaluation metrics against hand-checked vectors and brute-force pair counting."""

import random

import pytest

from riskline.operators import features as fx
from riskline.operators import metrics


def scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, s double")


def test_auc_vector(spark):
    row = metrics.roc_auc(scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]), "s").first()
    assert row["auc"] == 0.875 and row["positives"] == 2 and row["negatives"] == 2


def test_auc_single_class_is_null(spark):
    assert metrics.roc_auc(scored(spark, [1, 1], [0.1, 0.2]), "s").first()["auc"] is None


def test_auc_matches_all_pairs(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(400)]
    scores = [round(rng.random(), 2) for _ in range(400)]
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.roc_auc(scored(spark, labels, scores).repartition(6), "s").first()["auc"]
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    binned = metrics.binned_roc_auc(scored(spark, labels, scores), "s").first()["auc"]
    assert abs(binned - got) <= 0.005


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 1)], "label int, prediction int")
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["row_label"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert rep["1"]["f1"] == pytest.approx(2 / 3) and rep["1"]["support"] == 2
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["precision"] is None


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0, 3), (1, 1)], "label int, rows long")
    w = {r["label"]: r["weight"] for r in fx.class_weights(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
