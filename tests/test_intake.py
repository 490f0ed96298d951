"""Current versions, row validation and imputation on small hand-built feeds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskline import schemas
from riskline.operators.cleaning import exact_median, impute_with_median, whole_age
from riskline.operators.intake import current_versions, validate_rows
from riskline.plans import intake, portfolio

T = dt.datetime(2025, 1, 1)


def feed(spark, rows):
    """rows: (row_seq, application_id, ingested_at offset in hours, loan_amount, age)"""
    full = []
    for seq, app, hours, amount, age in rows:
        full.append((seq, app, "9900000000000000", "N", None, age, 1.0, None, "Rent", 700, 1, 0.0, 0,
                     amount, 0.1, 12, "Personal", 0, dt.date(2025, 1, 1), "web", T + dt.timedelta(hours=hours)))
    return spark.createDataFrame(full, schemas.LOAN_APPLICATIONS)


def test_latest_version_wins_even_with_a_smaller_row_seq(spark):
    df = feed(spark, [
        (1, "A", 0, 10.0, 30), (1, "A", 0, 10.0, 30),   # exact re-send
        (5, "A", 5, 11.0, 30),                           # correction
        (3, "A", 9, 12.0, 30),                           # later ingestion, smaller row_seq
        (2, "B", 1, 20.0, 40), (4, "B", 1, 21.0, 40),    # same time: greatest row_seq wins
        (6, "a", 0, 30.0, 50),                           # ids compare exactly
    ])
    got = {r["application_id"]: (r["row_seq"], r["loan_amount"], r["versions"])
           for r in current_versions(df, with_versions=True).collect()}
    assert got == {"A": (3, 12.0, 3), "B": (4, 21.0, 2), "a": (6, 30.0, 1)}


def test_median_interpolates_and_rounds_half_even(spark):
    df = feed(spark, [(i, f"X{i}", 0, 1.0, age) for i, age in enumerate([20, 25, 30, 45, None])])
    assert exact_median(df, "age").first()[0] == 27.5
    imputed = impute_with_median(df, "age").withColumn("whole", whole_age("age"))
    row = imputed.where(F.col("imputed")).first()
    assert row["age"] == 27.5 and row["whole"] == 28
    assert imputed.where(~F.col("imputed")).count() == 4


def test_median_of_all_null_stays_null(spark):
    df = feed(spark, [(1, "A", 0, 1.0, None)])
    row = impute_with_median(df, "age").first()
    assert row["age"] is None and row["imputed"] is False


def test_validation_reasons_are_alphabetical(spark):
    df = feed(spark, [(1, "A", 0, None, 130)]).withColumn("nik", F.lit(" \t"))
    row = validate_rows(df).first()
    assert row["reasons"] == ["age_out_of_range", "amount_missing", "nik_missing"]
    assert row["valid"] is False


def test_rejected_rows_are_written_apart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    rows = intake.validate_raw_applications(spark, folder, os.path.join(scratch, "rows"))
    quarantined = spark.read.parquet(os.path.join(scratch, "rows", "validated_applications", "*", "valid=false"))
    assert quarantined.count() == rows.where("NOT valid").count() > 0
    assert quarantined.where("size(reasons) = 0").count() == 0
    reports = portfolio.validate_default_events(spark, folder, os.path.join(scratch, "reports"))
    unknown = spark.read.parquet(os.path.join(scratch, "reports", "validated_reports", "*", "status=unknown_application"))
    assert unknown.count() == reports.where("status = 'unknown_application'").count() > 0
