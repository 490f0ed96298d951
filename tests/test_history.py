"""Customer histories, track records, calibration and drift on small tables made up here."""

import datetime as dt
import math
import random

import pytest

from riskline.operators import history
from riskline.operators.calibration import calibrate
from riskline.operators.drift import feature_drift
from riskline.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def day(month, number=1):
    return dt.date(2025, month, number)


def test_a_returning_profile_gets_a_new_stretch(spark):
    rows = [("c", 1, day(1), 30, 10.0, None, "Rent"), ("c", 5, day(3), 30, 10.0, None, "Rent"),
            ("c", 3, day(2), 31, 10.0, "Full-time", "Rent"), ("c", 2, day(2), 40, 10.0, "Full-time", "Rent"),
            ("c", 6, day(4), 30, 10.001, "Unknown", "Rent"), ("d", 7, day(1), None, None, None, None), (None, 8, day(1), 1, 1.0, "", "")]
    schema = "customer_id string, row_seq long, application_date date, age int, income_annual double, employment_type string, housing_status string"
    got = history.profile_history(spark.createDataFrame(rows, schema)).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.age, r.valid_from, r.valid_to) for r in got] == [
        ("c", 30, day(1), day(2)), ("c", 31, day(2), day(3)), ("c", 30, day(3), None), ("d", None, day(1), None)]


def test_track_record_knows_only_the_past(spark):
    apps = [(f"A{m}", "c", day(m), dt.datetime(2025, m, 1, 12)) for m in (1, 2, 3)] + [
        ("late", "c", day(1), dt.datetime(2025, 6, 1)), ("none", None, day(3), dt.datetime(2025, 3, 1))]
    reports = [("A1", day(1, 20), dt.datetime(2025, 2, 10)), ("A1", day(1, 20), dt.datetime(2025, 2, 9)),
               ("A2", dt.date(2024, 12, 1), dt.datetime(2025, 2, 10))]
    got = history.track_record(
        spark.createDataFrame(apps, "application_id string, customer_id string, application_date date, first_received timestamp_ntz"),
        spark.createDataFrame(reports, "application_id string, default_date date, reported_at timestamp_ntz")).collect()
    assert {r.application_id: (r.prior_applications, r.prior_defaults, r.days_since_previous) for r in got} == {
        "A1": (0, 0, None), "A2": (1, 0, 31), "A3": (2, 1, 28), "late": (0, 0, None), "none": (None, None, None)}


def _pooled(rows):
    """Pool neighbours that fall, one score after the other."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        outcomes = [o for s, o in rows if s == score]
        blocks.append(([score], outcomes))
        while len(blocks) > 1 and sum(blocks[-2][1]) * len(blocks[-1][1]) >= sum(blocks[-1][1]) * len(blocks[-2][1]):
            scores, outcomes = blocks.pop()
            blocks[-1] = (blocks[-1][0] + scores, blocks[-1][1] + outcomes)
    return {score: sum(outcomes) / len(outcomes) for scores, outcomes in blocks for score in scores}


@pytest.mark.parametrize("rows", [
    [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 1)],
    [(0.5, 1)],
    # Scores that differ in the last bit are different scores.
    [(s, int(random.Random(i).random() < s)) for i, s in enumerate(
        [0.45, math.nextafter(0.45, 1), *[random.Random(7).uniform(-0.2, 1.2) for _ in range(3)],
         *[round(random.Random(i).uniform(-0.2, 1.2), 2) for i in range(600)]] * 2)],
], ids=["example", "one", "random"])
def test_calibration_equals_pooling_one_by_one(spark, rows):
    got = calibrate(spark.createDataFrame(rows + [(None, 1)], "score double, outcome int")).collect()
    want = _pooled(rows)
    assert {r.score for r in got} == set(want)
    assert all(math.isclose(r.calibrated_pd, want[r.score], abs_tol=1e-12) for r in got)
    assert math.isclose(sum(r.calibrated_pd * r.applications for r in got), sum(o for _, o in rows))


def test_calibration_of_no_score(spark):
    out = calibrate(spark.createDataFrame([(None, 1)], "score double, outcome int"))
    assert out.columns == ["score", "applications", "defaults", "calibrated_pd"] and out.count() == 0


def test_drift_of_missing_and_disjoint_values(spark):
    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    schema = ", ".join(f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in names)

    def row(**given):
        return tuple(given.get(c) for c in names)

    incoming = [(day(1), *row(age=1.0, loan_purpose="a")), (day(1), *row(age=2.0, loan_purpose="b")), (day(2), *row(bureau_score=5.0))]
    training = [row(age=3.0, loan_purpose="b", employment_type="Unknown"), row(age=1.0, loan_purpose="b")]
    got = {(r.cohort_month, r.feature): (r.drift, r.missing_share) for r in feature_drift(
        spark.createDataFrame(incoming, "cohort_month date, " + schema), spark.createDataFrame(training, schema)).collect()}
    assert len(got) == 24
    assert got[day(1), "age"] == (0.5, 0.0)
    assert got[day(1), "loan_purpose"] == (0.5, 0.0)
    assert got[day(1), "employment_type"] == (0.0, 1.0)
    assert got[day(2), "age"] == (None, 1.0)            # the month has no value
    assert got[day(2), "bureau_score"] == (None, 0.0)   # the training rows have none


def test_drift_equals_its_definition_and_deals_values_once_a_total(spark):
    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    schema = ", ".join(f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in names)
    draw = random.Random(5)

    def rows(count, top):
        ages, purposes = [None, -0.0, *map(float, range(top))], [None, "", *"abc"[:top]]
        return [tuple(draw.choice(ages if c == "age" else purposes) if c in ("age", "loan_purpose") else None for c in names)
                for _ in range(count)]

    training, months = rows(60, 9), {day(d): rows(25, top) for d, top in ((1, 12), (2, 3), (3, 1))}
    found = feature_drift(spark.createDataFrame([(m, *r) for m, rs in months.items() for r in rs], "cohort_month date, " + schema),
                          spark.createDataFrame(training, schema))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    got = {(r.cohort_month, r.feature): r.drift for r in found.collect()}
    for month, received in months.items():
        for feature in ("age", "loan_purpose"):
            old, new = ([r[names.index(feature)] for r in x if r[names.index(feature)] is not None] for x in (training, received))
            if feature == "age":
                want = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})
            else:
                want = sum(abs(old.count(x) / len(old) - new.count(x) / len(new)) for x in {*old, *new}) / 2
            assert math.isclose(got[month, feature], want, abs_tol=1e-12)
