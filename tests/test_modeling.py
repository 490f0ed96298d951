"""The split, the labels and the forest: exact counts, repeatability, quality floors."""

import os

from pyspark.sql import functions as F

from riskline.operators.forest import ForestSettings
from riskline.plans import modeling, scoring

SMALL = ForestSettings(num_trees=30, max_depth=8, seed=42)


def test_split_is_exact_disjoint_and_repeatable(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    a = modeling.stratified_split(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = modeling.stratified_split(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    for label in (0, 1):
        n = sum(1 for r in a if r["label"] == label)
        test = sum(1 for r in a if r["label"] == label and r["split"] == "test")
        assert test == round(0.2 * n)
    assert {r["split"] for r in a} == {"train", "test"}


def test_labels_follow_the_rule_with_five_percent_flips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = modeling_labels = scoring.default_labels(spark, folder).collect()
    scores = {r["application_id"]: r["score"] for r in scoring.underwrite_applications(spark, folder).collect()}
    known = [r for r in labels if r["rule_label"] is not None]
    assert len(known) >= 10_000
    assert all(r["rule_label"] == int(scores[r["application_id"]] > 0.45) for r in known)
    flipped = sum(1 for r in known if r["label"] != r["rule_label"]) / len(known)
    assert 0.04 <= flipped <= 0.06
    assert all(r["label"] is None for r in modeling_labels if r["rule_label"] is None)
    assert scoring.default_labels(spark, folder, seed=7).collect() != labels


def test_forest_meets_quality_floors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    trees = modeling.forest_train(spark, folder, settings=SMALL).collect()
    assert len(trees) == 30 and all(t["depth"] <= 8 for t in trees)
    rows = {r["model"]: r for r in modeling.model_vs_scorecard(spark, folder, settings=SMALL).collect()}
    forest, card = rows["forest"], rows["scorecard"]
    assert forest["rows"] == card["rows"]
    assert 0.83 <= forest["auc"] <= 0.93
    assert forest["recall_1"] >= 0.70 and forest["precision_1"] >= 0.75
    assert card["auc"] - 0.05 <= forest["auc"] <= card["auc"] + 0.02


def test_predictions_cut_at_one_half(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    preds = modeling.forest_predict(spark, folder, settings=SMALL)
    assert preds.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_portfolio_scoring_uses_forest_probability(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    from riskline.operators import metrics
    scored = modeling.forest_score_portfolio(spark, folder, settings=SMALL)
    cur = modeling.current_versions(modeling.feeds.applications(spark, folder)).select("application_id", "is_default")
    auc = metrics.roc_auc(scored.join(cur, "application_id").withColumnRenamed("is_default", "label"), "pd").first()
    assert auc["auc"] >= 0.80
    bad = scored.where((F.col("pd") > 0.45) & (F.col("decision") != "REJECTED"))
    assert bad.count() == 0


def test_contributions_add_up_to_the_forests_probability(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    shares = modeling.forest_contributions(spark, folder, settings=SMALL).persist()
    scored = modeling.forest_score_portfolio(spark, folder, settings=SMALL).select("application_id", F.col("pd").alias("scored"))
    each = shares.groupBy("application_id").agg(
        F.count_distinct("feature").alias("features"), F.min("pd").alias("pd"),
        (F.sum("contribution") + F.min("baseline")).alias("total")).join(scored, "application_id")
    assert each.count() == scored.count() > 0
    off = (F.abs(F.col("total") - F.col("pd")) > 1e-9) | (F.abs(F.col("scored") - F.col("pd")) > 1e-12) | (F.col("features") != 12)
    assert each.where(off).count() == 0
    assert abs(shares.first().baseline - 0.5) < 0.02
    strongest = shares.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("size")).orderBy(F.desc("size")).first()
    assert strongest.feature == "past_due_days_max"


def test_backtest_on_later_months(spark, data_dir):
    months = modeling.backtest_forest(spark, os.path.join(data_dir, "sf0.01"), settings=SMALL).orderBy("cohort_month").collect()
    assert len(months) == 3 and all(r.rows >= r.defaults > 0 for r in months)
    assert 0.80 <= sum(r.auc for r in months) / 3 <= 0.95
    assert all(0 < r.recall_1 <= 1 and 0 < r.precision_1 <= 1 for r in months)


def test_train_and_evaluate_reports_consistent_metrics(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    metrics = {r["metric"]: r["value"] for r in
               modeling.train_and_evaluate(spark, folder, target_dir=os.path.join(scratch, "m"), settings=SMALL).collect()}
    assert set(metrics) == {"roc_auc", "precision_1", "recall_1", "f1_1", "accuracy", "test_rows", "test_defaults"}
    balance = {(r["split"], r["label"]): r["rows"] for r in modeling.class_balance(spark, folder).collect()}
    assert metrics["test_rows"] == balance[("test", 0)] + balance[("test", 1)]
    assert metrics["test_defaults"] == balance[("test", 1)]
    assert 0.83 <= metrics["roc_auc"] <= 0.93
    assert metrics["recall_1"] >= 0.70 and metrics["precision_1"] >= 0.75
    p, r = metrics["precision_1"], metrics["recall_1"]
    assert abs(metrics["f1_1"] - 2 * p * r / (p + r)) < 1e-12


def test_any_number_of_levels_encodes(spark):
    from riskline.operators import features as fx
    numbers = {c: F.lit(1.0) for c in fx.NUMERIC_FEATURES}
    rows = spark.range(20_001).withColumns({
        **numbers, "loan_purpose": F.format_string("p%05d", "id"), "employment_type": F.lit("Unknown"),
        "housing_status": F.when(F.col("id") % 2 == 0, "Own").otherwise("Rent")})
    encoding = modeling.encoding_for(rows)
    assert encoding.width == 20_001   # 20,000 purposes and one housing status are not baselines
    few = fx.with_features(rows.where("id IN (0, 1, 20000)"), encoding).collect()
    found = {r["id"]: [k - 9 for k, v in enumerate(r["features"]) if k >= 9 and v] for r in few}
    assert found == {0: [], 1: [0, 20_000], 20_000: [19_999]}
