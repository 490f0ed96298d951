"""Approximate statistics stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from riskline.plans import approx, intake, modeling, scoring


def test_median_age_rank_and_value(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ages = sorted(r[0] for r in intake.current_applications(spark, folder).select("age").collect() if r[0] is not None)
    exact = intake.impute_median(spark, folder).where(F.col("imputed")).first()["age"]
    got = approx.approx_median_age(spark, folder).first()["median_age"]
    assert abs(got - exact) <= 1.0
    ranks = [i for i, a in enumerate(ages) if a == got]
    assert any(abs(r / len(ages) - 0.5) <= 0.01 for r in ranks)


def test_score_deciles_ranks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = sorted(r[0] for r in scoring.underwrite_applications(spark, folder).select("score").collect()
                    if r[0] is not None)
    n = len(scores)
    rows = approx.approx_score_quantiles(spark, folder).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    values = [r["score_at_q"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        positions = [i + 1 for i, s in enumerate(scores) if s == r["score_at_q"]]
        assert any(abs(p / n - r["q"]) <= 0.01 for p in positions)


def test_distinct_customers_within_five_percent(spark, data_dir):
    from riskline.functions.text import blank_to_null
    from riskline.operators.portfolio import with_cohort
    folder = os.path.join(data_dir, "odd")
    cur = with_cohort(intake.current_applications(spark, folder))
    exact = {r[0]: r[1] for r in cur.groupBy("cohort_month").agg(F.count_distinct(blank_to_null("nik"))).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_binned_auc_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact = modeling.roc_auc(spark, folder).first()
    got = modeling.approx_roc_auc(spark, folder).first()
    assert (got["positives"], got["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(got["auc"] - exact["auc"]) <= 0.005
