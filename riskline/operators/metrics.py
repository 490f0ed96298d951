"""Evaluation of 0/1 predictions and scores: confusion matrix, classification report
and ROC AUC (exact and binned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.ordering import running_totals


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (actual, predicted, rows), empty cells as 0."""
    counts = scored.groupBy(F.col(label).cast("int").alias("actual"),
                            F.col(prediction).cast("int").alias("predicted")).agg(F.count("*").alias("rows"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1
    and support; a zero denominator gives 0."""
    c = _counts(scored, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (tp + fn).alias("s1"), (tp + tn).alias("correct"),
    ).select("*",
             _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
             _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"),
             (F.col("s0") + F.col("s1")).alias("n"))

    def wavg(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row_label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), _ratio(F.col("correct"), F.col("n")), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    return m.select(F.inline(rows)).select(
        "row_label", "precision", "recall", "f1", F.col("support").cast("long"))


def roc_auc(scored: DataFrame, score: str, label: str = "label", groups: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC AUC (of each group): sum over distinct scores of pos x (negatives below + ties / 2),
    over P x N.  Rows are first reduced to one per distinct score; the running count of
    negatives uses the bucketed running total, not a single-partition window."""
    per_score = scored.groupBy(*groups, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    cum = running_totals(per_score, ["_s"], {"_cum_neg": F.col("_neg")}, groups)
    return _auc_from(cum, groups)


def _auc_from(cum: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") / 2.0)).alias("_area"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    pos, neg = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return agg.select(
        *groups,
        F.when((pos > 0) & (neg > 0), F.col("_area") / (pos.cast("double") * neg)).alias("auc"),
        pos.cast("long").alias("positives"), neg.cast("long").alias("negatives"))


def binned_roc_auc(scored: DataFrame, score: str, label: str = "label", bins: int = 100_000,
                   low: float = 0.0, high: float = 1.0) -> DataFrame:
    """ROC AUC from a fixed histogram of scores on [low, high]: rows in one bin count as
    ties.  The histogram has at most ``bins + 1`` rows, so its ordered pass is bounded."""
    width = (high - low) / bins
    b = F.least(F.greatest(F.floor((F.col(score) - low) / width), F.lit(0)), F.lit(bins))
    hist = scored.groupBy(b.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _auc_from(hist.withColumn("_cum_neg", F.sum("_neg").over(w)))
