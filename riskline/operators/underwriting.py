"""Score, decide, price and explain applicants with the fixed scorecard.

Everything here is a projection: no shuffle, so a table of requests is assessed in one
narrow stage, in batch or in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions import scoring
from riskline.settings import FACTOR_BUREAU, FACTOR_EXPOSURE, FACTOR_PAST_DUE, POLICY, TIER_HIGH, RiskPolicy

# Form fields of an assessment request and their inclusive allowed ranges
# (None: no bound on that side), in the order reasons are listed.
REQUEST_RANGES = (
    ("age", 17, 80),
    ("income_annual", 0, None),
    ("existing_loans", 0, 10),
    ("bureau_score", 300, 850),
    ("past_due_days", 0, 120),
    ("requested_amount", 0, None),
)


def _in_range(c: Column, lo, hi) -> Column:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= lo)
    if hi is not None:
        ok = ok & (c <= hi)
    return ok


def validate_requests(df: DataFrame) -> DataFrame:
    """Add ``reasons`` ('<field>_missing' / '<field>_out_of_range' in field order) and
    ``valid``."""
    checks = []
    for field, lo, hi in REQUEST_RANGES:
        c = F.col(field)
        checks.append(
            F.when(c.isNull(), F.lit(f"{field}_missing"))
            .when(~_in_range(c, lo, hi), F.lit(f"{field}_out_of_range"))
        )
    reasons = F.array_compact(F.array(*checks))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def assess(df: DataFrame, days: str, bureau: str, loans: str, income: str,
           policy: RiskPolicy = POLICY) -> DataFrame:
    """Add score, pd, risk_tier, decision, max_limit and offered_rate."""
    return (
        df.withColumn("score", scoring.risk_score(days, bureau, loans))
        .withColumn("pd", scoring.probability_of_default("score"))
        .withColumn("risk_tier", scoring.risk_tier("pd", policy))
        .withColumn("decision", scoring.credit_decision("risk_tier"))
        .withColumn("max_limit", scoring.max_limit("risk_tier", income, policy))
        .withColumn("offered_rate", scoring.offered_rate("risk_tier", policy))
    )


def assess_with_pd(df: DataFrame, pd: str, income: str, policy: RiskPolicy = POLICY) -> DataFrame:
    """Tier, decision and price from any probability-of-default column (for example a
    model's) instead of the scorecard."""
    return (
        df.withColumn("risk_tier", scoring.risk_tier(pd, policy))
        .withColumn("decision", scoring.credit_decision("risk_tier"))
        .withColumn("max_limit", scoring.max_limit("risk_tier", income, policy))
        .withColumn("offered_rate", scoring.offered_rate("risk_tier", policy))
    )


def with_policy_exceptions(assessed: DataFrame) -> DataFrame:
    """Add ``exceptions``: every credit-policy rule that a granted loan breaks, given its
    borrower's assessment.  Comparisons with a missing value break no rule."""
    rules = (
        ("no_decision", F.col("risk_tier").isNull()),
        ("rejected_tier", F.col("risk_tier") == TIER_HIGH),
        ("over_limit", F.col("loan_amount").cast("double") > F.col("max_limit")),
        ("under_priced", F.col("interest_rate").cast("double") < F.col("offered_rate")),
    )
    return assessed.withColumn("exceptions", F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])))


def contributions(days: str, bureau: str, loans: str) -> dict[str, Column]:
    return {
        "past_due_contribution": scoring.past_due_term(days),
        "bureau_contribution": scoring.bureau_term(bureau),
        "exposure_contribution": scoring.exposure_term(loans),
    }


FACTOR_COLUMNS = (
    (FACTOR_PAST_DUE, "past_due_contribution"),
    (FACTOR_BUREAU, "bureau_contribution"),
    (FACTOR_EXPOSURE, "exposure_contribution"),
)


def to_factor_rows(df: DataFrame, ids: list[str], value_name: str = "contribution",
                   columns=FACTOR_COLUMNS) -> DataFrame:
    """Three rows per input row: (factor, value) for each scorecard term."""
    renamed = df.select(*ids, *[F.col(col).alias(factor) for factor, col in columns])
    return renamed.unpivot(ids, [factor for factor, _ in columns], "factor", value_name)


UNDERWRITE_OUTPUTS = (
    "score", "pd", "risk_tier", "decision", "max_limit", "offered_rate",
    "past_due_contribution", "bureau_contribution", "exposure_contribution",
)


def underwrite_requests(requests: DataFrame, policy: RiskPolicy = POLICY) -> DataFrame:
    """Validation, score, PD, tier, decision, price and explanation in one row per
    request; invalid requests get their reasons and nulls everywhere else."""
    checked = validate_requests(requests)
    assessed = assess(checked, "past_due_days", "bureau_score", "existing_loans", "income_annual", policy)
    assessed = assessed.withColumns(contributions("past_due_days", "bureau_score", "existing_loans"))
    gated = {c: F.when(F.col("valid"), F.col(c)) for c in UNDERWRITE_OUTPUTS}
    return assessed.withColumns(gated).select("request_id", "valid", "reasons", *UNDERWRITE_OUTPUTS)
