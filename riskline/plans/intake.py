"""Jobs over the raw application feed: versions, validation, imputation, privacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.privacy import mask_email, mask_name, pseudonym
from riskline.operators.cleaning import conform_fact, impute_constants, impute_with_median
from riskline.operators.intake import current_versions, validate_rows
from riskline.operators.privacy import anonymize
from riskline.plans.reference_sql import APPS, CURRENT, mask_email as sql_mask_email, mask_name as sql_mask_name, pseudonym as sql_pseudonym, trim
from riskline.session import job_dir, resolve_salt
from riskline.settings import DEFAULT_EMAIL_PLACEHOLDER
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore


def current_applications(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``application_id`` and ``columns`` (default: all) of every application's current
    version (NaN read as null)."""
    return current_versions(feeds.applications(spark, tables_dir), *columns)


def dedupe_raw_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per application_id: the current version's row_seq and ingested_at, and
    how many distinct versions (row_seq values) were received."""
    return current_versions(feeds.applications(spark, tables_dir), "row_seq", "ingested_at", with_versions=True)


DEDUPE_RAW_APPLICATIONS_SQL = CURRENT + """
SELECT c.application_id, c.row_seq, c.ingested_at, v.versions
FROM cur c JOIN (SELECT application_id, count(DISTINCT row_seq) AS versions
                 FROM loan_applications GROUP BY application_id) v USING (application_id)"""


def validate_raw_applications(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every distinct received row, valid or quarantined, with all reasons that apply.
    They are written to table ``validated_applications`` at ``target_dir``, the quarantined
    rows (folder ``valid=false``) apart from the valid ones."""
    rows = validate_rows(feeds.distinct_rows(
        spark, tables_dir, "application_id", "nik", "age", "income_annual", "bureau_score",
        "number_of_existing_loans", "past_due_days_max", "loan_amount", "interest_rate", "loan_term_months"))
    return written_apart(rows.select("row_seq", "application_id", "valid", "reasons"), "validated_applications", "valid",
                         target_dir or job_dir(spark, "validate_raw_applications", tables_dir))


def written_apart(rows: DataFrame, table: str, column: str, target_dir: str) -> DataFrame:
    """``rows`` as published at ``target_dir``, with a folder for each value of ``column``."""
    store = TableStore(rows.sparkSession, target_dir)
    load_id = store.publish([(table, rows)], apart_by=column)
    return rows.sparkSession.read.schema(rows.schema).parquet(store.path(table, load_id)).select(rows.columns)


VALIDATE_RAW_APPLICATIONS_SQL = APPS + """,
d AS (SELECT DISTINCT * FROM apps),
r AS (SELECT row_seq, application_id, list_filter([
    CASE WHEN age IS NOT NULL AND age NOT BETWEEN 17 AND 80 THEN 'age_out_of_range' END,
    CASE WHEN loan_amount IS NULL THEN 'amount_missing' END,
    CASE WHEN loan_amount < 0 THEN 'amount_negative' END,
    CASE WHEN bureau_score IS NOT NULL AND bureau_score NOT BETWEEN 300 AND 850 THEN 'bureau_out_of_range' END,
    CASE WHEN income_annual IS NULL THEN 'income_missing' END,
    CASE WHEN income_annual < 0 THEN 'income_negative' END,
    CASE WHEN number_of_existing_loans IS NOT NULL AND number_of_existing_loans NOT BETWEEN 0 AND 10 THEN 'loans_out_of_range' END,
    CASE WHEN nik IS NULL OR """ + trim("nik") + """ = '' THEN 'nik_missing' END,
    CASE WHEN past_due_days_max IS NOT NULL AND past_due_days_max NOT BETWEEN 0 AND 120 THEN 'past_due_out_of_range' END,
    CASE WHEN interest_rate IS NULL THEN 'rate_missing' END,
    CASE WHEN loan_term_months IS NULL THEN 'term_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM d)
SELECT row_seq, application_id, len(reasons) = 0 AS valid, reasons FROM r"""


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications with null ages replaced by the exact median age."""
    cur = current_applications(spark, tables_dir, "age")
    return impute_with_median(cur, "age").select("application_id", "age", "imputed")


IMPUTE_MEDIAN_SQL = CURRENT + """,
m AS (SELECT median(age) AS m FROM cur)
SELECT application_id, coalesce(CAST(age AS DOUBLE), m.m) AS age,
       (age IS NULL AND m.m IS NOT NULL) AS imputed
FROM cur, m"""


def impute_constant(spark: SparkSession, tables_dir: str,
                    email_placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Current applications with null employment type and e-mail filled in."""
    cur = current_applications(spark, tables_dir, "employment_type", "email")
    return impute_constants(cur, email_placeholder)


IMPUTE_CONSTANT_SQL = CURRENT + """
SELECT application_id, coalesce(employment_type, 'Unknown') AS employment_type,
       coalesce(email, 'hidden@example.invalid') AS email
FROM cur"""


def conform_schema(spark: SparkSession, tables_dir: str, load_time: str = "2026-06-01 00:00:00") -> DataFrame:
    """Current applications cast to the fact types with declared defaults for the
    columns the feed lacks (loan_status, created_at)."""
    cur = current_applications(
        spark, tables_dir, "loan_amount", "interest_rate", "loan_term_months",
        "loan_purpose", "application_date", "is_default",
    )
    return conform_fact(cur, F.lit(load_time).cast("timestamp_ntz"))


CONFORM_SCHEMA_SQL = CURRENT + """
SELECT application_id,
       CAST(CAST(loan_amount AS VARCHAR) AS DECIMAL(15,2)) AS loan_amount,
       CAST(CAST(interest_rate AS VARCHAR) AS DECIMAL(5,2)) AS interest_rate,
       loan_term_months, loan_purpose, application_date, is_default,
       'Pending' AS loan_status, TIMESTAMP '2026-06-01 00:00:00' AS created_at
FROM cur"""


def pseudonymize_ids(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Salted SHA-256 customer key for every distinct received row."""
    salt = resolve_salt(salt)
    rows = feeds.distinct_rows(spark, tables_dir, "nik")
    return rows.select("row_seq", pseudonym("nik", salt).alias("customer_id"))


PSEUDONYMIZE_IDS_SQL = """
SELECT DISTINCT row_seq, """ + sql_pseudonym("nik") + """ AS customer_id
FROM loan_applications"""


def mask_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked applicant name for every distinct received row."""
    rows = feeds.distinct_rows(spark, tables_dir, "name")
    return rows.select("row_seq", mask_name("name").alias("name_masked"))


MASK_NAMES_SQL = """
SELECT DISTINCT row_seq, """ + sql_mask_name("name") + """ AS name_masked FROM loan_applications"""


def mask_emails(spark: SparkSession, tables_dir: str,
                placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Masked e-mail address for every distinct received row."""
    rows = feeds.distinct_rows(spark, tables_dir, "email")
    return rows.select("row_seq", mask_email("email", placeholder).alias("email_masked"))


MASK_EMAILS_SQL = """
SELECT DISTINCT row_seq, """ + sql_mask_email("email") + """ AS email_masked FROM loan_applications"""


def anonymize_table(spark: SparkSession, tables_dir: str, salt: str | None = None,
                    email_placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """The raw feed with nik hashed into customer_id and name and e-mail masked."""
    salt = resolve_salt(salt)
    rows = anonymize(feeds.distinct_rows(spark, tables_dir, "nik", "name", "email"), salt, email_placeholder)
    return rows.select("row_seq", "customer_id", "name", "email")


ANONYMIZE_TABLE_SQL = """
SELECT DISTINCT row_seq, """ + sql_pseudonym("nik") + """ AS customer_id,
       """ + sql_mask_name("name") + """ AS name, """ + sql_mask_email("email") + """ AS email
FROM loan_applications"""
