"""Flat views over the star: facts joined to customers and credit history.

Both joins are inner equi-joins; repeated keys multiply rows exactly as the join does
and null keys never match.  Neither dimension is forced into a broadcast, because both
grow with the fact table: adaptive execution turns a join into a broadcast only when a
side's measured size is under the threshold, and splits a skewed customer partition
(one customer may own a large share of the facts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TRAINING_COLUMNS = (
    "application_id", "loan_amount", "interest_rate", "loan_term_months", "loan_purpose",
    "is_default", "age", "income_annual", "employment_type", "housing_status",
    "bureau_score", "number_of_existing_loans", "total_debt", "past_due_days_max",
)
PORTFOLIO_COLUMNS = (
    "application_id", "loan_amount", "interest_rate", "is_default", "income_annual", "bureau_score",
)


def star_join(customers: DataFrame, credit: DataFrame, fact: DataFrame, columns) -> DataFrame:
    f = fact.alias("f")
    c = customers.alias("c")
    h = credit.alias("h")
    joined = f.join(c, f["customer_id"] == c["customer_id"], "inner").join(
        h, f["credit_history_id"] == h["credit_history_id"], "inner"
    )
    owner = {
        "application_id": "f", "loan_amount": "f", "interest_rate": "f", "loan_term_months": "f",
        "loan_purpose": "f", "is_default": "f", "age": "c", "income_annual": "c",
        "employment_type": "c", "housing_status": "c", "bureau_score": "h",
        "number_of_existing_loans": "h", "total_debt": "h", "past_due_days_max": "h", "application_date": "f",
    }
    return joined.select(*[f"{owner[col]}.{col}" for col in columns])


def training_view(customers: DataFrame, credit: DataFrame, fact: DataFrame) -> DataFrame:
    return star_join(customers, credit, fact, TRAINING_COLUMNS)


def portfolio_view(customers: DataFrame, credit: DataFrame, fact: DataFrame) -> DataFrame:
    return star_join(customers, credit, fact, PORTFOLIO_COLUMNS)
