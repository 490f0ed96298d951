"""Turn a score into a probability of default that rests on actual defaults."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import work_root


def calibrate(scored: DataFrame, score: str = "score", outcome: str = "outcome") -> DataFrame:
    """(score, applications, defaults, calibrated_pd) of every distinct non-null score.

    ``calibrated_pd`` is the least-squares fit to the 0/1 outcomes among all functions that
    never fall as the score rises.  Applications are counted per score first, and the fit
    pools neighbouring scores side by side in ranges.  What reaches the driver is the fitted
    steps: they have distinct default rates, so n applications give at most about n^(2/3).
    """
    counts = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count("*").alias("applications"), F.sum(outcome).cast("long").alias("defaults"))
    work_root(scored.sparkSession)
    points = counts.withColumn("rate", F.col("defaults") / F.col("applications")).checkpoint(eager=True)
    if points.isEmpty():
        return points.withColumnRenamed("rate", "calibrated_pd")
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="applications",
                                predictionCol="calibrated_pd").fit(points)
    return fitted.transform(points).select("score", "applications", "defaults", "calibrated_pd")
