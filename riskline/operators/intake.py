"""The raw application feed: current versions, re-sends and row validation.

The feed holds exact re-sends (same ``row_seq``, identical row) and corrected
re-submissions (same ``application_id``, new ``row_seq``, later ``ingested_at``).  The
current version of an application is the row with the greatest ``ingested_at``, ties
broken by the greatest ``row_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.text import strip_ws


def current_versions(feed: DataFrame, *columns: str, with_versions: bool = False,
                     with_first_received: bool = False) -> DataFrame:
    """One row per ``application_id``: ``columns`` (default: all) of its current version.

    One aggregate keeps the row with the greatest (ingested_at, row_seq).  It combines
    before its only shuffle, so re-sends and corrections of a single application, however
    many, reach the next stage as one row per task.  Name the columns that are needed:
    unused ones cannot be pruned from inside the aggregate.  ``with_versions`` adds how
    many distinct versions (``row_seq`` values) were received, ``with_first_received`` when
    the first of them was.
    """
    kept = [c for c in columns or feed.columns if c != "application_id"]
    found = [F.max_by(F.struct(*kept), F.struct("ingested_at", "row_seq")).alias("_current")]
    if with_versions:
        found.append(F.count_distinct("row_seq").alias("versions"))
    if with_first_received:
        found.append(F.min("ingested_at").alias("first_received"))
    grouped = feed.groupBy("application_id").agg(*found)
    return grouped.select("application_id", "_current.*", *["versions"] * with_versions,
                          *["first_received"] * with_first_received)


# Row checks of the raw feed.  Reasons are listed in this alphabetical order.
def _raw_reasons() -> list[tuple[str, Column]]:
    age, bureau = F.col("age"), F.col("bureau_score")
    loans, days = F.col("number_of_existing_loans"), F.col("past_due_days_max")
    nik = strip_ws("nik")
    return [
        ("age_out_of_range", age.isNotNull() & ~age.between(17, 80)),
        ("amount_missing", F.col("loan_amount").isNull()),
        ("amount_negative", F.col("loan_amount") < 0),
        ("bureau_out_of_range", bureau.isNotNull() & ~bureau.between(300, 850)),
        ("income_missing", F.col("income_annual").isNull()),
        ("income_negative", F.col("income_annual") < 0),
        ("loans_out_of_range", loans.isNotNull() & ~loans.between(0, 10)),
        ("nik_missing", nik.isNull() | (nik == "")),
        ("past_due_out_of_range", days.isNotNull() & ~days.between(0, 120)),
        ("rate_missing", F.col("interest_rate").isNull()),
        ("term_missing", F.col("loan_term_months").isNull()),
    ]


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add ``reasons`` (every failed check, alphabetical) and ``valid`` (no reason)."""
    checks = [F.when(cond, F.lit(reason)) for reason, cond in _raw_reasons()]
    reasons = F.array_compact(F.array(*checks))
    return rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
