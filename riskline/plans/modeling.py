"""The modelling jobs: features, split, weights, forest, predictions and metrics.

Training rows are the labelled rows of the star join.  The scorecard's own
predictions drive the metric jobs (classification report, ROC AUC, confusion matrix)
so that they can be checked independently; the forest jobs train, save and reuse one
fitted model per input folder and settings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions import scoring
from riskline.operators import features as fx
from riskline.operators import forest as fr
from riskline.operators import drift, metrics, star, views
from riskline.operators.intake import current_versions
from riskline.operators.loading import typed
from riskline.operators.underwriting import assess_with_pd
from riskline.plans import reference_sql as _q
from riskline.session import job_dir, size_shuffles, work_root
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore



def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-view rows with a non-null label."""
    return fx.labelled(views.training_view(*feeds.star(spark, tables_dir)))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category level with its indicator name, dropped flag, position and rows."""
    return fx.one_hot_table(fx.level_counts(labelled_rows(spark, tables_dir)))


def encoding_for(rows: DataFrame) -> fx.Encoding:
    """The indicators of ``rows``; the vocabulary is written to the checkpoint folder."""
    work_root(rows.sparkSession)
    table = fx.one_hot_table(fx.level_counts(rows)).where(~F.col("dropped"))
    return fx.Encoding.of(table.select("column_name", "level", "position").checkpoint(eager=True))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """application_id, label and the feature list of every labelled training row."""
    rows = labelled_rows(spark, tables_dir)
    return fx.with_features(rows, encoding_for(rows)).select(
        "application_id", F.col("is_default").cast("double").alias("label"), "features")


def split_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    rows = labelled_rows(spark, tables_dir).withColumn("label", F.col("is_default").cast("int"))
    return fx.stratified_split(rows, "label", seed)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 train/test split that keeps each class's share."""
    return split_rows(spark, tables_dir, seed).select("application_id", "label", "split")


def training_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = labelled_rows(spark, tables_dir).select(F.col("is_default").cast("int").alias("label"))
    return fx.split_sizes(labels)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (split, label)."""
    return training_sizes(spark, tables_dir)


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-frequency weight of each class in the training split."""
    return fx.class_weights(training_sizes(spark, tables_dir).where("split = 'train'"))


def _model_dir(spark: SparkSession, tables_dir: str, settings: fr.ForestSettings) -> str:
    """The model's folder, named for its settings and the content of the star (row count
    and sum of row hashes per table), so that changed data never meets an outdated model."""
    content = []
    for table in feeds.star(spark, tables_dir):
        row_hash = F.xxhash64(*table.columns).cast("decimal(38,0)")
        content.append(str(tuple(table.agg(F.count("*"), F.sum(row_hash)).first())))
    return job_dir(spark, "models", tables_dir, repr(settings), *content)


def _split_and_fit(spark: SparkSession, tables_dir: str, seed: int,
                   settings: fr.ForestSettings | None) -> tuple[fr.FittedForest, DataFrame]:
    """Fit the weighted forest on the training split (split and forest use ``seed``), save
    it with its category vocabulary, and return it with the split rows."""
    settings = settings or fr.ForestSettings(seed=seed)
    rows = split_rows(spark, tables_dir, seed).persist()
    try:
        weights = fx.class_weights(fx.split_sizes(rows).where("split = 'train'")).select("label", "weight")
        train = rows.where("split = 'train'").join(F.broadcast(weights), "label")
        fitted = fr.fit(train.withColumn("label", F.col("label").cast("double")), encoding_for(rows), settings)
    finally:
        rows.unpersist()
    fitted.save(_model_dir(spark, tables_dir, settings))
    return fitted, rows


def train_forest(spark: SparkSession, tables_dir: str, seed: int = 42,
                 settings: fr.ForestSettings | None = None) -> fr.FittedForest:
    """The forest fitted on the training split, and saved."""
    return _split_and_fit(spark, tables_dir, seed, settings)[0]


def _saved(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(f"{path}/levels").schema
        return True
    except AnalysisException:
        return False


def fitted_forest(spark: SparkSession, tables_dir: str, seed: int = 42,
                  settings: fr.ForestSettings | None = None) -> fr.FittedForest:
    """The saved forest for this input folder and settings, trained first when absent."""
    settings = settings or fr.ForestSettings(seed=seed)
    path = _model_dir(spark, tables_dir, settings)
    if _saved(spark, path):
        return fr.FittedForest.load(spark, path)
    return train_forest(spark, tables_dir, seed, settings)


def forest_train(spark: SparkSession, tables_dir: str, seed: int = 42,
                 settings: fr.ForestSettings | None = None) -> DataFrame:
    """Fit and save the forest; one row per tree with its depth and node count."""
    fitted = train_forest(spark, tables_dir, seed, settings)
    return spark.createDataFrame(fitted.trees(), "tree_index int, depth int, num_nodes int")


def test_predictions(spark: SparkSession, tables_dir: str, seed: int = 42,
                     settings: fr.ForestSettings | None = None) -> DataFrame:
    fitted = fitted_forest(spark, tables_dir, seed, settings)
    test = split_rows(spark, tables_dir, seed).where(F.col("split") == "test")
    return fitted.predict(test)


def forest_predict(spark: SparkSession, tables_dir: str, seed: int = 42,
                   settings: fr.ForestSettings | None = None) -> DataFrame:
    """Default probability and predicted class of every test row."""
    return test_predictions(spark, tables_dir, seed, settings).select("application_id", "label", "probability", "prediction")


def scorecard_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with the scorecard pd and its 0.5 cut-off prediction."""
    rows = labelled_rows(spark, tables_dir)
    pd = scoring.probability_of_default(
        scoring.risk_score("past_due_days_max", "bureau_score", "number_of_existing_loans"))
    return (rows.withColumn("pd", pd).where(F.col("pd").isNotNull())
            .select(F.col("is_default").cast("int").alias("label"), "pd",
                    (F.col("pd") > 0.5).cast("int").alias("prediction")))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the scorecard's 0.5 cut-off."""
    return metrics.classification_report(scorecard_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the scorecard pd against the label."""
    return metrics.roc_auc(scorecard_scored(spark, tables_dir), "pd")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by actual and predicted class for the scorecard's 0.5 cut-off."""
    return metrics.confusion_matrix(scorecard_scored(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str, bins: int = 100_000) -> DataFrame:
    """Scorecard ROC AUC from a fixed histogram of pd values."""
    return metrics.binned_roc_auc(scorecard_scored(spark, tables_dir), "pd", bins=bins)


def _quality_of(scored: DataFrame, score: str, prediction: str) -> DataFrame:
    auc = metrics.roc_auc(scored.select("label", score), score)
    counts = scored.agg(
        F.count_if((F.col("label") == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if(F.col(prediction) == 1).alias("pp"),
        F.count_if(F.col("label") == 1).alias("ap"),
        F.count("*").alias("rows"),
    )
    return auc.crossJoin(counts).select(
        "auc",
        F.when(F.col("ap") == 0, 0.0).otherwise(F.col("tp") / F.col("ap")).alias("recall_1"),
        F.when(F.col("pp") == 0, 0.0).otherwise(F.col("tp") / F.col("pp")).alias("precision_1"),
        "rows",
    )


def model_vs_scorecard(spark: SparkSession, tables_dir: str, seed: int = 42,
                       settings: fr.ForestSettings | None = None) -> DataFrame:
    """The forest and the scorecard on the same test rows: AUC, recall and precision."""
    pd = scoring.probability_of_default(
        scoring.risk_score("past_due_days_max", "bureau_score", "number_of_existing_loans"))
    preds = test_predictions(spark, tables_dir, seed, settings).withColumn("pd", pd).where(F.col("pd").isNotNull())
    work_root(spark)
    preds = preds.withColumn("card_prediction", (F.col("pd") > 0.45).cast("int")).checkpoint(eager=True)
    forest = _quality_of(preds, "probability", "prediction").select(F.lit("forest").alias("model"), "*")
    card = _quality_of(preds, "pd", "card_prediction").select(F.lit("scorecard").alias("model"), "*")
    return forest.unionByName(card)


def train_and_evaluate(spark: SparkSession, tables_dir: str, seed: int = 42,
                       target_dir: str | None = None, settings: fr.ForestSettings | None = None) -> DataFrame:
    """Train, save, predict the test split and publish its quality metrics.

    Errors propagate: a failed step fails the job instead of being logged and ignored.
    """
    fitted, rows = _split_and_fit(spark, tables_dir, seed, settings)
    test = rows.where("split = 'test'")
    preds = fitted.predict(test).select("label", "probability", "prediction").persist()
    auc = metrics.roc_auc(preds, "probability").select("auc", "positives", "negatives")
    report = metrics.classification_report(preds).where(F.col("row_label").isin("1", "accuracy"))
    one = report.where(F.col("row_label") == "1").select(
        F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"), F.col("f1").alias("f1_1"))
    acc = report.where(F.col("row_label") == "accuracy").select(F.col("f1").alias("accuracy"))
    wide = auc.crossJoin(one).crossJoin(acc)
    names = ["roc_auc", "precision_1", "recall_1", "f1_1", "accuracy", "test_rows", "test_defaults"]
    values = [F.col("auc"), F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("accuracy"),
              (F.col("positives") + F.col("negatives")).cast("double"), F.col("positives").cast("double")]
    table = wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in zip(names, values)])))
    store = TableStore(spark, target_dir or job_dir(spark, "training", tables_dir, str(seed)))
    store.publish([("model_metrics", table)])
    preds.unpersist()
    return store.read("model_metrics")


def _conformed_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications as the forest knows them; ``_income`` is the income as received."""
    cur = current_versions(feeds.applications(spark, tables_dir), *star.SOURCE_COLUMNS)
    return typed(star.completed(cur).withColumn("_income", F.col("income_annual")))


def forest_score_portfolio(spark: SparkSession, tables_dir: str, seed: int = 42,
                           settings: fr.ForestSettings | None = None) -> DataFrame:
    """Score every current application with the forest, then decide and price with the
    forest's probability.  Feed rows are conformed as the warehouse load conforms them
    (money in cents, whole imputed ages, 'Unknown' employment) before encoding."""
    fitted = fitted_forest(spark, tables_dir, seed, settings)
    scored = fitted.predict(_conformed_applications(spark, tables_dir)).withColumn("pd", F.col("probability"))
    out = assess_with_pd(scored, "pd", "_income")
    return out.select("application_id", "pd", "risk_tier", "decision", "max_limit", "offered_rate")


def forest_contributions(spark: SparkSession, tables_dir: str, seed: int = 42,
                         settings: fr.ForestSettings | None = None) -> DataFrame:
    """Why the forest gives each current application its probability of default: additive
    shares of the twelve predictors, measured from the training population's baseline."""
    return fitted_forest(spark, tables_dir, seed, settings).explain(_conformed_applications(spark, tables_dir))


def backtest_forest(spark: SparkSession, tables_dir: str, test_months: int = 3,
                    settings: fr.ForestSettings = fr.ForestSettings()) -> DataFrame:
    """How the forest does on later months than it was trained on.

    The last ``test_months`` months that hold labelled rows are tested, one row each; all
    earlier rows train the forest, its class weights and its category levels.
    """
    work_root(spark)
    rows = fx.labelled(views.star_join(*feeds.star(spark, tables_dir), (*views.TRAINING_COLUMNS, "application_date")))
    rows = rows.where(F.col("application_date").isNotNull()).select(
        "*", F.trunc("application_date", "month").alias("cohort_month"), F.col("is_default").cast("double").alias("label"))
    rows = rows.checkpoint(eager=True)
    latest = rows.select("cohort_month").distinct().orderBy(F.desc("cohort_month")).limit(test_months)
    first = latest.agg(F.min("cohort_month")).first()[0]
    train = rows.where(F.col("cohort_month") < F.lit(first))
    if train.isEmpty():
        raise ValueError(f"no labelled rows before the last {test_months} months to train on")
    weights = fx.class_weights(train.groupBy("label").agg(F.count("*").alias("rows"))).select("label", "weight")
    fitted = fr.fit(train.join(F.broadcast(weights), "label"), encoding_for(train), settings)
    tested = fitted.predict(rows.where(F.col("cohort_month") >= F.lit(first))).select(
        "cohort_month", "label", "probability", "prediction").checkpoint(eager=True)

    hit = F.count_if((F.col("label") == 1) & (F.col("prediction") == 1))
    quality = tested.groupBy("cohort_month").agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("defaults"),
        F.coalesce(F.try_divide(hit, F.count_if(F.col("label") == 1)), F.lit(0.0)).alias("recall_1"),
        F.coalesce(F.try_divide(hit, F.count_if(F.col("prediction") == 1)), F.lit(0.0)).alias("precision_1"))
    auc = metrics.roc_auc(tested, "probability", groups=("cohort_month",)).select("cohort_month", "auc")
    return quality.join(auc, "cohort_month").select("cohort_month", "rows", "defaults", "auc", "recall_1", "precision_1")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's applications have moved from the rows the default model is
    trained on, per predictor, to tell when to retrain."""
    columns = [*fx.NUMERIC_FEATURES, *fx.CATEGORICAL_FEATURES]
    feed = feeds.applications(spark, tables_dir)
    size_shuffles(spark, feed.count())
    cur = current_versions(feed, "application_date", *columns)
    money = ["income_annual", "total_debt", "loan_amount", "interest_rate"]
    incoming = typed(cur.withColumns({f"received_{c}": F.col(c) for c in money})).withColumn(
        "cohort_month", F.trunc("application_date", "month"))
    training = views.training_view(*feeds.star(spark, tables_dir))
    return drift.feature_drift(incoming, training, {c: f"received_{c}" for c in money})


# Reference SQL (DuckDB) of the deterministic modelling jobs.
_LABELLED = """WITH tv AS (
  SELECT f.application_id, f.loan_amount, f.interest_rate, f.loan_term_months, f.loan_purpose, f.is_default,
         c.age, c.income_annual, c.employment_type, c.housing_status,
         h.bureau_score, h.number_of_existing_loans, h.total_debt, h.past_due_days_max
  FROM fact_loan_applications f JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_credit_history h ON f.credit_history_id = h.credit_history_id
  WHERE f.is_default IS NOT NULL)"""

_SCORED = _LABELLED + """,
pdv AS (SELECT is_default AS label, """ + _q.pd(_q.score("past_due_days_max", "bureau_score",
                                                          "number_of_existing_loans")) + """ AS pd FROM tv),
scored AS (SELECT label, pd, CAST(pd > 0.5e0 AS INT) AS prediction FROM pdv WHERE pd IS NOT NULL)"""

ROC_AUC_SQL = _SCORED + """,
g AS (SELECT pd, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY pd),
c AS (SELECT *, sum(neg) OVER (ORDER BY pd ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (cum_neg - neg / 2e0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc,
       coalesce(sum(pos), 0) AS positives, coalesce(sum(neg), 0) AS negatives
FROM c"""

CONFUSION_MATRIX_SQL = _SCORED + """,
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT actual, predicted, count(s.label) AS rows
FROM grid LEFT JOIN scored s ON s.label = grid.actual AND s.prediction = grid.predicted
GROUP BY actual, predicted"""

CLASSIFICATION_REPORT_SQL = _SCORED + """,
k AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM scored),
m AS (SELECT *,
  CASE WHEN tn + fn = 0 THEN 0e0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0e0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS r1,
  tn + fp AS s0, tp + fn AS s1, tp + tn + fp + fn AS n FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0e0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0e0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0e0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0e0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0e0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0e0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f"""

_LEVELS = _LABELLED + """,
lv AS (
  SELECT column_name, col_order, level, count(*) AS rows FROM (
    SELECT 'loan_purpose' AS column_name, 0 AS col_order, loan_purpose AS level FROM tv
    UNION ALL SELECT 'employment_type', 1, employment_type FROM tv
    UNION ALL SELECT 'housing_status', 2, housing_status FROM tv)
  WHERE level IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "C") AS rk FROM lv),
kept AS (SELECT *, row_number() OVER (ORDER BY col_order, level COLLATE "C") - 1 AS position FROM ranked WHERE rk > 1)"""

ONE_HOT_ENCODE_SQL = _LEVELS + """
SELECT r.column_name, r.level, r.column_name || '_' || r.level AS indicator, r.rk = 1 AS dropped,
       CAST(k.position AS INT) AS position, r.rows
FROM ranked r LEFT JOIN kept k USING (column_name, level)"""

FEATURE_MATRIX_SQL = _LEVELS + """
SELECT application_id, CAST(is_default AS DOUBLE) AS label,
  list_concat([coalesce(CAST(loan_amount AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(interest_rate AS DOUBLE), 'NaN'::DOUBLE),
               coalesce(CAST(loan_term_months AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(age AS DOUBLE), 'NaN'::DOUBLE),
               coalesce(CAST(income_annual AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(bureau_score AS DOUBLE), 'NaN'::DOUBLE),
               coalesce(CAST(number_of_existing_loans AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(total_debt AS DOUBLE), 'NaN'::DOUBLE),
               coalesce(CAST(past_due_days_max AS DOUBLE), 'NaN'::DOUBLE)],
    coalesce((SELECT list(CASE WHEN (k.column_name = 'loan_purpose' AND tv.loan_purpose = k.level)
                              OR (k.column_name = 'employment_type' AND tv.employment_type = k.level)
                              OR (k.column_name = 'housing_status' AND tv.housing_status = k.level)
                              THEN 1e0 ELSE 0e0 END ORDER BY k.position) FROM kept k), [])) AS features
FROM tv"""

_COUNTS = _LABELLED + """,
n AS (SELECT is_default AS label, count(*) AS n, CAST(round(0.2e0 * count(*)) AS BIGINT) AS t FROM tv GROUP BY 1)"""

CLASS_BALANCE_SQL = _COUNTS + """
SELECT 'test' AS split, label, t AS rows FROM n WHERE t > 0
UNION ALL SELECT 'train', label, n - t FROM n WHERE n - t > 0"""

BALANCED_CLASS_WEIGHTS_SQL = _COUNTS + """,
tr AS (SELECT label, n - t AS rows FROM n WHERE n - t > 0)
SELECT label, rows, (SELECT sum(rows) FROM tr) / ((SELECT count(*) FROM tr) * rows) AS weight FROM tr"""


FEATURE_DRIFT_SQL = _q.CURRENT + """,
tv AS (""" + _LABELLED.removeprefix("WITH tv AS (").replace("WHERE f.is_default IS NOT NULL)", ")") + """,
f AS (SELECT date_trunc('month', application_date) AS cohort_month, t.* FROM cur, LATERAL (VALUES
""" + ",\n".join(
    f"    ('{c}', CAST({_q.money(c, t) if t else c} AS DOUBLE), NULL, {c} IS NULL)" for c, t in (
        ("loan_amount", "DECIMAL(15,2)"), ("income_annual", "DECIMAL(15,2)"), ("total_debt", "DECIMAL(15,2)"),
        ("interest_rate", "DECIMAL(5,2)"), ("loan_term_months", None), ("age", None), ("bureau_score", None),
        ("number_of_existing_loans", None), ("past_due_days_max", None))) + """,
    ('loan_purpose', NULL, loan_purpose, loan_purpose IS NULL), ('housing_status', NULL, housing_status, housing_status IS NULL),
    ('employment_type', NULL, coalesce(employment_type, 'Unknown'), employment_type IS NULL)) t(feature, number, text, missing)),
t AS (SELECT u.* FROM tv, LATERAL (VALUES
""" + ",\n".join(f"    ('{c}', CAST({c} AS DOUBLE), NULL)" for c in fx.NUMERIC_FEATURES) + """,
    ('loan_purpose', NULL, loan_purpose), ('housing_status', NULL, housing_status),
    ('employment_type', NULL, coalesce(employment_type, 'Unknown'))) u(feature, number, text)),
m AS (SELECT cohort_month, feature, count(coalesce(text, CAST(number AS VARCHAR))) AS n, avg(CAST(missing AS INT)) AS missing_share FROM f GROUP BY ALL),
tn AS (SELECT feature, count(coalesce(text, CAST(number AS VARCHAR))) AS n FROM t GROUP BY ALL),
-- Every value of either side, with both cumulative shares.
x AS (SELECT feature, number FROM f WHERE number IS NOT NULL UNION SELECT feature, number FROM t WHERE number IS NOT NULL),
fc AS (SELECT feature, cohort_month, number, count(*) AS c FROM f WHERE number IS NOT NULL GROUP BY ALL),
tc AS (SELECT feature, number, count(*) AS c FROM t WHERE number IS NOT NULL GROUP BY ALL),
cum AS (SELECT m.cohort_month, x.feature, m.n, tn.n AS tn,
    sum(coalesce(fc.c, 0)) OVER w AS cf, sum(coalesce(tc.c, 0)) OVER w AS ct
  FROM m JOIN x USING (feature) JOIN tn USING (feature)
  LEFT JOIN fc ON fc.feature = x.feature AND fc.cohort_month = m.cohort_month AND fc.number = x.number
  LEFT JOIN tc ON tc.feature = x.feature AND tc.number = x.number
  WINDOW w AS (PARTITION BY m.cohort_month, x.feature ORDER BY x.number)),
ks AS (SELECT cohort_month, feature, max(abs(cf / n - ct / tn)) AS drift FROM cum WHERE n > 0 AND tn > 0 GROUP BY ALL),
y AS (SELECT feature, text FROM f WHERE text IS NOT NULL UNION SELECT feature, text FROM t WHERE text IS NOT NULL),
tvd AS (SELECT m.cohort_month, y.feature,
    sum(abs((SELECT count(*) FROM f WHERE f.feature = y.feature AND f.cohort_month = m.cohort_month AND f.text = y.text) / m.n
          - (SELECT count(*) FROM t WHERE t.feature = y.feature AND t.text = y.text) / tn.n)) / 2 AS drift
  FROM m JOIN y USING (feature) JOIN tn USING (feature) WHERE m.n > 0 AND tn.n > 0 GROUP BY ALL)
SELECT CAST(m.cohort_month AS DATE) AS cohort_month, m.feature, coalesce(ks.drift, tvd.drift) AS drift, m.missing_share
FROM m LEFT JOIN ks USING (cohort_month, feature) LEFT JOIN tvd USING (cohort_month, feature)"""
