"""Jobs that build the star schema's tables from the application feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import star
from riskline.operators.ordering import ordinal
from riskline.plans.intake import current_applications
from riskline.plans.reference_sql import CURRENT, money, pseudonym as sql_pseudonym
from riskline.session import resolve_salt


def pseudonymised_applications(spark: SparkSession, tables_dir: str, salt: str | None, *columns: str) -> DataFrame:
    """``columns`` of every current application, with its customer's pseudonym."""
    return star.pseudonymised(current_applications(spark, tables_dir, "nik", *columns), resolve_salt(salt))


def build_dim_customers(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Customer dimension: one row per customer from its first application."""
    rows = pseudonymised_applications(
        spark, tables_dir, salt, "row_seq", "age", "income_annual", "employment_type", "housing_status")
    return star.customers(star.completed(rows))


_PREPARED = CURRENT + """,
med AS (SELECT median(age) AS m FROM cur),
prep AS (
  SELECT row_seq, application_id, """ + sql_pseudonym("nik") + """ AS customer_id,
         CAST(round_even(coalesce(CAST(age AS DOUBLE), med.m), 0) AS INT) AS age,
         income_annual, coalesce(employment_type, 'Unknown') AS employment_type, housing_status,
         bureau_score, number_of_existing_loans, total_debt, past_due_days_max, loan_amount,
         interest_rate, loan_term_months, loan_purpose, is_default, application_date
  FROM cur, med)"""

BUILD_DIM_CUSTOMERS_SQL = _PREPARED + """
SELECT customer_id, age, """ + money("income_annual") + """ AS income_annual,
       employment_type, housing_status
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) AS _rn
      FROM prep WHERE customer_id IS NOT NULL)
WHERE _rn = 1"""


def build_dim_credit_history(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Credit-history rows: one bureau snapshot per current application."""
    return star.credit_rows(pseudonymised_applications(
        spark, tables_dir, salt, "row_seq", "bureau_score", "number_of_existing_loans", "total_debt", "past_due_days_max"))


BUILD_DIM_CREDIT_HISTORY_SQL = _PREPARED + """
SELECT row_seq, customer_id, bureau_score, number_of_existing_loans,
       """ + money("total_debt") + """ AS total_debt, past_due_days_max
FROM prep"""


def build_fact_loan_applications(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Loan facts: one row per current application with warehouse money types."""
    return star.fact_rows(pseudonymised_applications(
        spark, tables_dir, salt, "loan_amount", "interest_rate", "loan_term_months", "loan_purpose",
        "application_date", "is_default"))


BUILD_FACT_LOAN_APPLICATIONS_SQL = _PREPARED + """
SELECT application_id, customer_id, """ + money("loan_amount") + """ AS loan_amount,
       """ + money("interest_rate", "DECIMAL(5,2)") + """ AS interest_rate,
       loan_term_months, loan_purpose, application_date, is_default,
       CASE WHEN is_default = 1 THEN 'Default' ELSE 'Approved' END AS loan_status
FROM prep"""


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense credit-history keys 1..n in row_seq order of the current applications."""
    cur = current_applications(spark, tables_dir, "row_seq").select("row_seq")
    return ordinal(cur, ["row_seq"], name="credit_history_id")


SURROGATE_KEYS_SQL = CURRENT + """
SELECT row_seq, row_number() OVER (ORDER BY row_seq) AS credit_history_id FROM cur"""


def attach_credit_keys(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Each loan fact with the surrogate key of the credit row of the same application."""
    facts = pseudonymised_applications(spark, tables_dir, salt, "row_seq")
    return star.with_credit_keys(facts).select("application_id", "customer_id", "credit_history_id")


ATTACH_CREDIT_KEYS_SQL = _PREPARED + """
SELECT application_id, customer_id, row_number() OVER (ORDER BY row_seq) AS credit_history_id
FROM prep"""

