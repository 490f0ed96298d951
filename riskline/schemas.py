"""Explicit schemas of the raw feeds and the warehouse tables.

Every job reads its input under one of these schemas instead of inferring types, so a
producer that changes a column type fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    ArrayType,
)

MONEY = DecimalType(15, 2)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOAN_APPLICATIONS = _schema(
    ("row_seq", LongType()),
    ("application_id", StringType()),
    ("nik", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("age", IntegerType()),
    ("income_annual", DoubleType()),
    ("employment_type", StringType()),
    ("housing_status", StringType()),
    ("bureau_score", IntegerType()),
    ("number_of_existing_loans", IntegerType()),
    ("total_debt", DoubleType()),
    ("past_due_days_max", IntegerType()),
    ("loan_amount", DoubleType()),
    ("interest_rate", DoubleType()),
    ("loan_term_months", IntegerType()),
    ("loan_purpose", StringType()),
    ("is_default", IntegerType()),
    ("application_date", DateType()),
    ("channel", StringType()),
    ("ingested_at", TimestampNTZType()),
)

LOAN_DEFAULTS = _schema(
    ("application_id", StringType()),
    ("default_date", DateType()),
    ("days_past_due", IntegerType()),
    ("reported_at", TimestampNTZType()),
)

UNDERWRITING_REQUESTS = _schema(
    ("request_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("applicant_name", StringType()),
    ("age", IntegerType()),
    ("income_annual", DoubleType()),
    ("existing_loans", IntegerType()),
    ("bureau_score", IntegerType()),
    ("past_due_days", IntegerType()),
    ("requested_amount", DoubleType()),
)

DIM_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("age", IntegerType()),
    ("income_annual", MONEY),
    ("employment_type", StringType()),
    ("housing_status", StringType()),
    ("created_at", TimestampNTZType()),
)

DIM_CREDIT_HISTORY = _schema(
    ("credit_history_id", LongType()),
    ("customer_id", StringType()),
    ("bureau_score", IntegerType()),
    ("number_of_existing_loans", IntegerType()),
    ("total_debt", MONEY),
    ("past_due_days_max", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

FACT_LOAN_APPLICATIONS = _schema(
    ("application_id", StringType()),
    ("customer_id", StringType()),
    ("credit_history_id", LongType()),
    ("loan_amount", MONEY),
    ("interest_rate", RATE),
    ("loan_term_months", IntegerType()),
    ("loan_purpose", StringType()),
    ("application_date", DateType()),
    ("loan_status", StringType()),
    ("is_default", IntegerType()),
    ("created_at", TimestampNTZType()),
)

QUARANTINE = _schema(
    ("row_seq", LongType()),
    ("application_id", StringType()),
    ("reasons", ArrayType(StringType())),
)

TABLE_SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS,
    "loan_defaults": LOAN_DEFAULTS,
    "underwriting_requests": UNDERWRITING_REQUESTS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_credit_history": DIM_CREDIT_HISTORY,
    "fact_loan_applications": FACT_LOAN_APPLICATIONS,
}

STAR_TABLES = ("dim_customers", "dim_credit_history", "fact_loan_applications")

# Declared warehouse constraints: primary keys, required columns and text widths.
PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_credit_history": "credit_history_id",
    "fact_loan_applications": "application_id",
}
NOT_NULL = {
    "dim_customers": ("customer_id", "income_annual"),
    "dim_credit_history": ("credit_history_id",),
    "fact_loan_applications": (
        "application_id", "loan_amount", "interest_rate", "loan_term_months", "application_date",
    ),
}
MAX_LENGTH = {
    "dim_customers": (("customer_id", 64), ("employment_type", 50), ("housing_status", 50)),
    "dim_credit_history": (("customer_id", 64),),
    "fact_loan_applications": (
        ("application_id", 50), ("customer_id", 64), ("loan_purpose", 100), ("loan_status", 20),
    ),
}
# (relation label, child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("dim_credit_history.customer_id", "dim_credit_history", "customer_id",
     "dim_customers", "customer_id"),
    ("fact_loan_applications.customer_id", "fact_loan_applications", "customer_id",
     "dim_customers", "customer_id"),
    ("fact_loan_applications.credit_history_id", "fact_loan_applications", "credit_history_id",
     "dim_credit_history", "credit_history_id"),
)
