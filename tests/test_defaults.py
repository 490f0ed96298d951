"""Default reports, vintage projection and survival against hand-worked examples."""

import datetime as dt

import pytest

from riskline.operators import defaults
from riskline.plans import warehouse

DAY = dt.date(2025, 1, 1)


def loans(spark, rows):
    return spark.createDataFrame(rows, "cohort_month date, default_mob int, tier string")


def test_projection_completes_young_cohorts(spark):
    # 100 loans with 10, then 20 defaults; 50 younger ones with 8 defaults so far.
    old = [(DAY, mob, "A") for mob in [1] * 10 + [2] * 10 + [None] * 80]
    young = [(dt.date(2025, 2, 1), mob, "A") for mob in [1] * 8 + [None] * 42]
    cells = defaults.project_vintages(loans(spark, old + young), 3, dt.date(2025, 3, 31))
    got = {(r.cohort_month.month, r.mob): (r.projected, r.defaulted) for r in cells.collect()}
    assert got == {(1, 1): (False, 10.0), (1, 2): (False, 20.0), (1, 3): (True, None),
                   (2, 1): (False, 8.0), (2, 2): (True, 16.0), (2, 3): (True, None)}


def test_projection_never_exceeds_the_cohort(spark):
    old = [(DAY, mob, "A") for mob in [1] + [2] * 9]
    young = [(dt.date(2025, 2, 1), mob, "A") for mob in [1, 1, None]]
    cells = defaults.project_vintages(loans(spark, old + young), 2, dt.date(2025, 3, 31))
    assert cells.where("projected").first().defaulted == 3.0


def test_survival_counts_open_loans_while_observed(spark):
    # Of four loans one defaults in month 1, one leaves after month 2, one defaults in month 3
    # and one leaves after it.  The tier without a name has a loan that defaults unobserved.
    rows = [(DAY, 1, "A"), (dt.date(2025, 2, 1), None, "A"), (DAY, 3, "A"), (DAY, None, "A"), (DAY, 4, None)]
    got = defaults.survival(loans(spark, rows), "tier", dt.date(2025, 4, 30)).orderBy("mob").collect()
    assert [(r.tier, r.mob, r.at_risk, r.defaults, round(r.survival, 12)) for r in got] == [
        ("A", 1, 4, 1, 0.75), ("A", 3, 2, 1, 0.375)]


def test_survival_waits_for_the_month_to_end(spark):
    assert defaults.survival(loans(spark, [(DAY, 1, "A")]), "tier", dt.date(2025, 2, 27)).count() == 0
    assert defaults.survival(loans(spark, [(DAY, 1, "A")]), "tier", dt.date(2025, 2, 28)).count() == 1
    assert defaults.survival(loans(spark, []), "tier").count() == 0


@pytest.fixture()
def feed(spark, scratch):
    """Made-up facts and default reports, written as the tables of a folder."""
    def write(name, facts, reports):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(facts, "application_id string, loan_status string, is_default int, application_date date") \
            .write.parquet(f"{folder}/fact_loan_applications.parquet")
        spark.createDataFrame(reports, "application_id string, default_date date, days_past_due int, reported_at timestamp_ntz") \
            .write.parquet(f"{folder}/loan_defaults.parquet")
        return folder
    return write


def test_reports_reach_loans_that_are_loaded_later(spark, scratch, feed):
    at = dt.datetime(2025, 3, 1)
    reports = [("A", dt.date(2025, 2, 1), 30, at), ("A", dt.date(2024, 1, 1), 30, at), ("B", dt.date(2025, 2, 1), 30, at),
               ("B", dt.date(2025, 2, 1), 30, at), ("a", dt.date(2025, 2, 1), 30, at)]
    first = feed("first", [("A", "Approved", None, DAY), ("A", "Approved", 0, dt.date(2025, 2, 2)), ("C", "Default", 1, DAY),
                           (None, "Pending", None, DAY)], reports)
    target = f"{scratch}/target"

    def run(folder):
        rows = warehouse.apply_default_reports(spark, folder, target).collect()
        return sorted((r.application_id or "", str(r.application_date), r.loan_status, r.is_default) for r in rows)

    want = [("", "2025-01-01", "Pending", None), ("A", "2025-01-01", "Default", 1), ("A", "2025-02-02", "Approved", 0),
            ("C", "2025-01-01", "Default", 1)]
    assert run(first) == want
    assert run(first) == want
    later = feed("later", [("B", "Approved", 0, DAY)], [])
    assert run(later) == [("B", "2025-01-01", "Default", 1)]
    waiting = warehouse.TableStore(spark, target).read("unmatched_reports")
    assert {(r.application_id, r.default_date.year) for r in waiting.collect()} == {("A", 2024), ("a", 2025)}
