"""The fixed linear scorecard, the risk tiers and risk-based pricing.

All arithmetic is in doubles and in the scorecard's own order, and thresholds compare
the unrounded values: a score of 0.45000000000000007 is rejected, exactly 0.45 is not.
``least``/``greatest`` skip nulls in Spark, so every clamp and cap sits behind an
explicit null guard: missing data is never approved and never gets the full limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.functions.text import _c
from riskline.settings import (
    DECISION_APPROVED,
    DECISION_CONDITIONAL,
    DECISION_REJECTED,
    POLICY,
    SCORECARD,
    TIER_HIGH,
    TIER_LOW,
    TIER_MEDIUM,
    RiskPolicy,
    Scorecard,
)


def past_due_term(days: Column | str, card: Scorecard = SCORECARD) -> Column:
    return _c(days) / F.lit(card.past_due_scale) * F.lit(card.past_due_weight)


def bureau_term(score: Column | str, card: Scorecard = SCORECARD) -> Column:
    gap = F.lit(card.bureau_anchor).cast("long") - _c(score).cast("long")
    return gap / F.lit(card.bureau_scale) * F.lit(card.bureau_weight)


def exposure_term(loans: Column | str, card: Scorecard = SCORECARD) -> Column:
    return _c(loans) / F.lit(card.loans_scale) * F.lit(card.loans_weight)


def risk_score(days: Column | str, score: Column | str, loans: Column | str,
               card: Scorecard = SCORECARD) -> Column:
    """Unclamped scorecard value; null when any input is null."""
    return past_due_term(days, card) + bureau_term(score, card) + exposure_term(loans, card)


def probability_of_default(score: Column | str) -> Column:
    """The score clamped to [0, 1]; null stays null."""
    s = _c(score)
    return F.when(s.isNotNull(), F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0)))


def risk_tier(pd: Column | str, policy: RiskPolicy = POLICY) -> Column:
    p = _c(pd)
    return (
        F.when(p <= policy.low_max_pd, F.lit(TIER_LOW))
        .when(p <= policy.medium_max_pd, F.lit(TIER_MEDIUM))
        .when(p.isNotNull(), F.lit(TIER_HIGH))
    )


def credit_decision(tier: Column | str) -> Column:
    t = _c(tier)
    return (
        F.when(t == TIER_LOW, F.lit(DECISION_APPROVED))
        .when(t == TIER_MEDIUM, F.lit(DECISION_CONDITIONAL))
        .when(t == TIER_HIGH, F.lit(DECISION_REJECTED))
    )


def max_limit(tier: Column | str, income: Column | str, policy: RiskPolicy = POLICY) -> Column:
    """Credit limit of the tier; null for 'High', a null tier or a null income."""
    t, inc = _c(tier), _c(income)
    low = F.least(inc * F.lit(policy.low_income_share), F.lit(policy.low_limit_cap))
    medium = F.least(inc * F.lit(policy.medium_income_share), F.lit(policy.medium_limit_cap))
    return F.when(inc.isNull(), F.lit(None).cast("double")).when(t == TIER_LOW, low).when(
        t == TIER_MEDIUM, medium
    )


def offered_rate(tier: Column | str, policy: RiskPolicy = POLICY) -> Column:
    t = _c(tier)
    return F.when(t == TIER_LOW, F.lit(policy.low_rate)).when(
        t == TIER_MEDIUM, F.lit(policy.medium_rate)
    )


def label_rule(score: Column | str, card: Scorecard = SCORECARD) -> Column:
    """1 when the score exceeds the default threshold, 0 otherwise, null when unknown."""
    s = _c(score)
    return F.when(s.isNotNull(), (s > F.lit(card.default_threshold)).cast("int"))
