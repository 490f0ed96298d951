"""Portfolio KPIs and vintage curves against hand-checked vectors."""

import datetime as dt

import pytest

from riskline.operators import portfolio as pf


def test_kpis_empty(spark):
    df = spark.createDataFrame([], "loan_amount decimal(15,2), is_default int")
    row = pf.kpis(df).first()
    assert (row["applications"], row["npl_rate_pct"], row["avg_loan_amount"]) == (0, 0.0, 0.0)


def test_kpis_vector(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal(10), 0), (Decimal(20), 1), (Decimal(30), 0), (Decimal(40), None)],
                               "loan_amount decimal(15,2), is_default int")
    row = pf.kpis(df).first()
    assert (row["applications"], row["npl_rate_pct"], row["avg_loan_amount"]) == (4, 25.0, 25.0)


def test_vintage_vector(spark):
    jan = dt.date(2025, 1, 10)
    current = spark.createDataFrame([(f"A{i}", jan) for i in range(4)], "application_id string, application_date date")
    mobs = spark.createDataFrame([("A0", 1), ("A1", 3), ("A2", 6)], "application_id string, default_mob int")
    rows = pf.vintage_curve(current, mobs).orderBy("mob").collect()
    assert [r["cum_default_rate"] for r in rows] == [0.25, 0.25, 0.5, 0.5]
    capped = pf.vintage_curve(current, mobs, as_of=dt.date(2025, 3, 31)).orderBy("mob").collect()
    assert [r["cum_default_rate"] for r in capped] == [0.25, 0.25, None, None]
    assert all(r["cohort_size"] == 4 for r in capped)


@pytest.mark.parametrize("app, default, mob", [
    (dt.date(2025, 1, 31), dt.date(2025, 2, 1), 1),
    (dt.date(2025, 1, 1), dt.date(2025, 1, 20), 1),
    (dt.date(2025, 1, 1), dt.date(2025, 4, 1), 3),
])
def test_default_mob(spark, app, default, mob):
    current = spark.createDataFrame([("A", app)], "application_id string, application_date date")
    reports = spark.createDataFrame([("A", default), ("A", default), ("B", default)],
                                    "application_id string, default_date date")
    rows = pf.default_mob(reports, current).collect()
    assert [(r["application_id"], r["default_mob"]) for r in rows] == [("A", mob)]


def test_income_loan_bins_are_exact_at_boundaries(spark):
    from decimal import Decimal
    rows = [(Decimal("10000000.00"), Decimal("4999999.99"), 0), (Decimal("9999999.99"), Decimal("-0.01"), 1),
            (Decimal("29999999.99"), Decimal("5000000.00"), 0)]
    df = spark.createDataFrame(rows, "income_annual decimal(15,2), loan_amount decimal(15,2), is_default int")
    got = {(r["income_bin_start"], r["loan_bin_start"], r["is_default"])
           for r in pf.income_loan_profile(df, 3_000_000, 5_000_000).collect()}
    assert got == {(Decimal("9000000.00"), Decimal("0.00"), 0), (Decimal("9000000.00"), Decimal("-5000000.00"), 1),
                   (Decimal("27000000.00"), Decimal("5000000.00"), 0)}
