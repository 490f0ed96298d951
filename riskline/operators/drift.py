"""How far incoming applications have moved from the data a model is trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskline.operators.ordering import BUCKET, bucketed_totals, buckets_for, with_buckets
from riskline.session import work_root
from riskline.settings import UNKNOWN_EMPLOYMENT


def _feature_values(received: dict[str, str]) -> Column:
    """One (feature, number, text, missing) per predictor.  ``received`` names, for columns
    that were conformed, the column that tells whether a value was received at all."""
    def entry(name: str, number: Column, text: Column) -> Column:
        missing = F.col(received.get(name, name)).isNull().cast("int")
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"),
                        text.cast("string").alias("text"), missing.alias("missing"))

    texts = {c: F.col(c) for c in CATEGORICAL_FEATURES}
    texts["employment_type"] = F.coalesce("employment_type", F.lit(UNKNOWN_EMPLOYMENT))
    return F.array(*[entry(c, F.col(c), F.lit(None)) for c in NUMERIC_FEATURES],
                   *[entry(c, F.lit(None), text) for c, text in texts.items()])


def feature_drift(incoming: DataFrame, training: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """(cohort_month, feature, drift, missing_share) of every month of ``incoming``.

    ``drift`` compares the shares of a month's values with those of the training values:
    the greatest gap between the two cumulative distributions for numbers, half the summed
    differences for texts.  It is null when either side has no value.

    Rows are counted per distinct value before anything is ordered.  The counts of all
    months and of the training rows then share one set of value ranges: a first running
    total covers the training counts, a second each month's own.  A gap can only be greatest at one of the month's values, or just below it.
    """
    keys = ["feature", "number", "text"]
    months = incoming.where(F.col("cohort_month").isNotNull()).select("cohort_month", F.inline(_feature_values(received or {})))
    months = months.groupBy("cohort_month", *keys).agg(F.count("*").alias("n"), F.sum("missing").alias("missing"))
    trained = training.select(F.inline(_feature_values({}))).groupBy(keys).agg(F.count("*").alias("n"))

    # One row per value and month that has it, and one without a month per training value.
    work_root(incoming.sparkSession)
    of_month, given = F.col("cohort_month").isNotNull(), F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = months.unionByName(trained.withColumns({
        "cohort_month": F.lit(None).cast("date"), "missing": F.lit(0).cast("long")})).checkpoint(eager=True)

    all_trained = counts.where(~of_month & given).groupBy("feature").agg(F.sum("n").alias("all_trained"))
    totals = counts.where(of_month).groupBy("cohort_month", "feature").agg(
        F.sum(F.when(given, F.col("n"))).alias("all_n"), F.sum("n").alias("rows"), F.sum("missing").alias("missing"))
    totals = totals.join(F.broadcast(all_trained), "feature", "left")   # one row per month and feature

    # Several ranges can meet in one task, so they hold half as many rows as usual.
    n = buckets_for(incoming.sparkSession, 2 * counts.count())
    numbers = counts.where("number IS NOT NULL").select("feature", "number", "cohort_month", "n").withColumn(
        "trained", F.when(of_month, 0).otherwise(F.col("n")))
    ranges = with_buckets(numbers, F.col("number"), n).select(*numbers.columns, BUCKET)
    # A value's training rows have no month and so come before its months.
    order = ["number", "cohort_month"]
    upto = bucketed_totals(ranges, order, ["trained"], n, ["feature"])
    latest = F.last(F.when(~of_month, F.struct("number", "n")), ignorenulls=True).over(
        Window.partitionBy("feature", BUCKET).orderBy(*order))
    own = F.when(F.col("_latest.number") == F.col("number"), F.col("_latest.n")).otherwise(0)
    upto = upto.withColumn("_latest", latest).withColumns({"own": own, "own_n": F.col("n")}).drop("_latest").where(of_month)
    upto = bucketed_totals(upto, ["number"], ["n"], n, ["cohort_month", "feature"], sizes_of=ranges.where(of_month))

    def gap(n: Column, trained: Column) -> Column:
        return F.abs(n / F.col("all_n") - trained / F.col("all_trained"))

    sized = F.broadcast(totals.select("cohort_month", "feature", "all_n", "all_trained").where("all_n > 0 AND all_trained > 0"))
    numbers = upto.join(sized, ["cohort_month", "feature"]).groupBy("cohort_month", "feature").agg(
        F.max(F.greatest(gap(F.col("n"), F.col("trained")),
                         gap(F.col("n") - F.col("own_n"), F.col("trained") - F.col("own")))).alias("drift"))
    # Values the month lacks differ by their whole training share: 1 less that of the values it has.
    texts = counts.where("text IS NOT NULL").select("feature", "text", "cohort_month", "n")
    known = texts.where(~of_month).select("feature", "text", F.col("n").alias("trained"))
    texts = texts.where(of_month).join(known, ["feature", "text"], "left").fillna({"trained": 0}).join(sized, ["cohort_month", "feature"])
    texts = texts.groupBy("cohort_month", "feature").agg(
        ((1 + F.sum(gap(F.col("n"), F.col("trained")) - F.col("trained") / F.col("all_trained"))) / 2).alias("drift"))
    drift = numbers.unionByName(texts)
    return totals.join(drift, ["cohort_month", "feature"], "left").select(
        "cohort_month", "feature", "drift", (F.col("missing") / F.col("rows")).alias("missing_share"))
