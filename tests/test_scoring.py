"""Scorecard, tiers, pricing and request validation against boundary vectors."""

import pytest
from pyspark.sql import functions as F

from riskline.operators.underwriting import assess, to_factor_rows, underwrite_requests

# (days past due, bureau score, loans, income, score, tier, limit)
VECTORS = [
    (10, 620, 1, 60_000_000.0, 0.23763157894736842, "Medium", 12_000_000.0),
    (5, 720, 1, 250_000_000.0, 0.13631578947368422, "Low", 80_000_000.0),
    (0, 800, 4, 60_000_000.0, 0.2, "Low", 24_000_000.0),
    (0, 400, 3, 250_000_000.0, 0.45, "Medium", 35_000_000.0),
    (0, 600, 6, 60_000_000.0, 0.45000000000000007, "High", None),
    (19, 800, 7, 60_000_000.0, 0.45000000000000007, "High", None),
    (0, 850, 0, 0.0, -0.0375, "Low", 0.0),
    (120, 300, 10, 60_000_000.0, 1.506578947368421, "High", None),
    (0, None, 0, 60_000_000.0, None, None, None),
]


@pytest.fixture()
def assessed(spark):
    df = spark.createDataFrame([(i, *v[:4]) for i, v in enumerate(VECTORS)],
                               "i int, d int, b int, l int, income double")
    return {r["i"]: r for r in assess(df, "d", "b", "l", "income").collect()}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_scorecard_vectors(assessed, i):
    _, _, _, _, score, tier, limit = VECTORS[i]
    row = assessed[i]
    assert row["score"] == score
    assert row["risk_tier"] == tier
    assert row["max_limit"] == limit
    if score is None:
        assert row["pd"] is None and row["decision"] is None and row["offered_rate"] is None
    else:
        assert row["pd"] == min(max(score, 0.0), 1.0)


def test_null_income_gets_no_limit_but_a_rate(spark):
    df = spark.createDataFrame([(0, 800, 0, None)], "d int, b int, l int, income double")
    row = assess(df, "d", "b", "l", "income").first()
    assert row["risk_tier"] == "Low" and row["max_limit"] is None and row["offered_rate"] == 0.105


def test_contributions_sum_to_score(spark):
    df = spark.createDataFrame([(1, 10, 620, 1)], "request_id long, d int, b int, l int")
    wide = df.select("request_id", (F.col("d") / 95.0 * 0.5).alias("past_due_contribution"),
                     ((800 - F.col("b")) / 400.0 * 0.3).alias("bureau_contribution"),
                     (F.col("l") / 4.0 * 0.2).alias("exposure_contribution"))
    rows = to_factor_rows(wide, ["request_id"]).collect()
    assert [r["factor"] for r in rows] == ["Past Due History", "Bureau Credit Profile", "Active Credit Exposure"]
    assert sum(r["contribution"] for r in rows) == pytest.approx(0.23763157894736842)


def test_underwrite_gates_invalid_requests(spark):
    rows = [(1, 25, 60e6, 1, 620, 10, 15e6), (2, 16, 60e6, 1, 620, 10, 15e6), (3, None, -1.0, 11, 620, 10, None)]
    df = spark.createDataFrame(rows, "request_id long, age int, income_annual double, existing_loans int, "
                                     "bureau_score int, past_due_days int, requested_amount double")
    out = {r["request_id"]: r for r in underwrite_requests(df).collect()}
    assert out[1]["valid"] and out[1]["decision"] == "APPROVED WITH CONDITIONS"
    assert out[1]["max_limit"] == 12_000_000.0
    assert out[2]["reasons"] == ["age_out_of_range"] and out[2]["score"] is None
    assert out[3]["reasons"] == ["age_missing", "income_annual_out_of_range", "existing_loans_out_of_range",
                                 "requested_amount_missing"]
    assert all(out[3][c] is None for c in ("score", "pd", "risk_tier", "decision", "bureau_contribution"))
