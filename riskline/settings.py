"""Business constants: scorecard weights, risk tiers, pricing and placeholders.

They live in frozen dataclasses so that a job can take a variant (for example a
different pricing policy) as a parameter without touching the expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

# Placeholders written in place of missing or unusable personal data.
UNKNOWN_NAME = "Unknown"
UNKNOWN_EMPLOYMENT = "Unknown"
DEFAULT_EMAIL_PLACEHOLDER = "hidden@example.invalid"
INVALID_EMAIL_MARKER = "invalid_email@mask.id"

# Environment variable that holds the pseudonymisation salt.
SALT_ENV_VAR = "RISKLINE_SALT"


@dataclass(frozen=True)
class Scorecard:
    """score = (d / 95) * 0.5 + ((800 - b) / 400) * 0.3 + (l / 4) * 0.2, in doubles,
    with d = worst days past due, b = bureau score, l = active loans elsewhere."""

    past_due_scale: float = 95.0
    past_due_weight: float = 0.5
    bureau_anchor: int = 800
    bureau_scale: float = 400.0
    bureau_weight: float = 0.3
    loans_scale: float = 4.0
    loans_weight: float = 0.2
    # Label rule: a score above this is a default.
    default_threshold: float = 0.45


@dataclass(frozen=True)
class RiskPolicy:
    """Tier cut-offs on the probability of default and the price of each tier."""

    low_max_pd: float = 0.20
    medium_max_pd: float = 0.45
    low_income_share: float = 0.4
    low_limit_cap: float = 80_000_000.0
    low_rate: float = 0.105
    medium_income_share: float = 0.2
    medium_limit_cap: float = 35_000_000.0
    medium_rate: float = 0.185


# Factor names of the scorecard explanation, in scorecard order.
FACTOR_PAST_DUE = "Past Due History"
FACTOR_BUREAU = "Bureau Credit Profile"
FACTOR_EXPOSURE = "Active Credit Exposure"

TIER_LOW, TIER_MEDIUM, TIER_HIGH = "Low", "Medium", "High"
DECISION_APPROVED = "APPROVED"
DECISION_CONDITIONAL = "APPROVED WITH CONDITIONS"
DECISION_REJECTED = "REJECTED"

SCORECARD = Scorecard()
POLICY = RiskPolicy()
