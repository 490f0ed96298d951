"""Approximate statistics for monitoring at scale: no global sort, bounded state.

* median age and score deciles use ``percentile_approx`` (Greenwald-Khanna sketches
  merged across partitions, relative rank error 1 / accuracy);
* distinct customers per cohort use HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions import scoring
from riskline.functions.text import blank_to_null
from riskline.operators.portfolio import with_cohort
from riskline.plans.intake import current_applications

ACCURACY = 10_000
DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def approx_median_age(spark: SparkSession, tables_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median of the non-null ages of current applications."""
    cur = current_applications(spark, tables_dir, "age")
    return cur.agg(F.percentile_approx("age", 0.5, accuracy).cast("double").alias("median_age"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate deciles of the scorecard score over current applications."""
    cur = current_applications(
        spark, tables_dir, "past_due_days_max", "bureau_score", "number_of_existing_loans")
    score = scoring.risk_score("past_due_days_max", "bureau_score", "number_of_existing_loans")
    qs = cur.select(score.alias("score")).agg(
        F.percentile_approx("score", list(DECILES), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "score_at_q")).select(
        F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1).alias("q"), "score_at_q")


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (trimmed, non-blank national IDs) per cohort."""
    cur = with_cohort(current_applications(spark, tables_dir, "application_date", "nik"))
    return cur.groupBy("cohort_month").agg(
        F.approx_count_distinct(blank_to_null("nik"), rsd).cast("long").alias("customers"))
