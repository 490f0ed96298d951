"""Split current applications into the star schema.

* ``dim_customers``: one row per pseudonymous customer, from its lowest ``row_seq``.
* ``dim_credit_history``: one bureau snapshot per application, never deduplicated.
* ``fact_loan_applications``: one row per application with money in cents.

Facts find their credit row by application (``row_seq``), never by customer alone, so
a customer with k applications gives k facts and not k squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.money import to_money, to_rate
from riskline.functions.privacy import pseudonym
from riskline.operators.cleaning import impute_with_median, whole_age
from riskline.operators.ordering import ordinal
from riskline.settings import UNKNOWN_EMPLOYMENT


def loan_status(is_default: Column | str) -> Column:
    c = F.col(is_default) if isinstance(is_default, str) else is_default
    return F.when(c == 1, F.lit("Default")).otherwise(F.lit("Approved"))


# What the star needs of a current application, besides its application_id.
SOURCE_COLUMNS = (
    "row_seq", "nik", "age", "income_annual", "employment_type", "housing_status", "bureau_score",
    "number_of_existing_loans", "total_debt", "past_due_days_max", "loan_amount", "interest_rate",
    "loan_term_months", "loan_purpose", "is_default", "application_date",
)


def pseudonymised(rows: DataFrame, salt: str) -> DataFrame:
    """``customer_id`` in place of the raw personal columns."""
    return rows.withColumn("customer_id", pseudonym("nik", salt)).drop("nik", "name", "email")


def completed(current: DataFrame) -> DataFrame:
    """Missing ages take the median of all current applications, as whole years, and
    missing employment types become 'Unknown'."""
    aged = impute_with_median(current, "age").withColumn("age", whole_age("age")).drop("imputed")
    return aged.fillna({"employment_type": UNKNOWN_EMPLOYMENT})


def customers(prepared: DataFrame) -> DataFrame:
    """One row per non-null customer_id from its lowest row_seq.  ``min_by`` aggregates
    partially before the shuffle, so a customer holding a large share of all rows
    reaches the reducer as one row per map task."""
    first = F.min_by(
        F.struct(
            F.col("age").cast("int").alias("age"),
            to_money("income_annual").alias("income_annual"),
            F.col("employment_type").alias("employment_type"),
            F.col("housing_status").alias("housing_status"),
        ),
        F.col("row_seq"),
    )
    return (
        prepared.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(first.alias("c"))
        .select("customer_id", "c.*")
    )


def credit_rows(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "row_seq",
        "customer_id",
        "bureau_score",
        "number_of_existing_loans",
        to_money("total_debt").alias("total_debt"),
        "past_due_days_max",
    )


def fact_rows(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "application_id",
        "customer_id",
        to_money("loan_amount").alias("loan_amount"),
        to_rate("interest_rate").alias("interest_rate"),
        F.col("loan_term_months").cast("int"),
        "loan_purpose",
        "application_date",
        "is_default",
        loan_status("is_default").alias("loan_status"),
    )


def with_credit_keys(rows: DataFrame) -> DataFrame:
    """Dense surrogate keys 1..n in ``row_seq`` order, independent of partitioning."""
    return ordinal(rows, ["row_seq"], name="credit_history_id")
