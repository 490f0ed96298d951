"""Imputation and conformance of application rows to the warehouse types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.money import to_money, to_rate
from riskline.settings import DEFAULT_EMAIL_PLACEHOLDER, UNKNOWN_EMPLOYMENT


def exact_median(df: DataFrame, column: str, alias: str = "median") -> DataFrame:
    """One-row frame with the exact (interpolated) median of the non-null values.

    Values are first counted per distinct value, so the percentile buffer holds one
    entry per distinct value instead of one per row, with map-side combining.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    return counts.agg(F.percentile(F.col(column), F.lit(0.5), F.col("_n")).alias(alias))


def impute_with_median(df: DataFrame, column: str = "age") -> DataFrame:
    """Replace nulls of ``column`` by the exact median over all rows of ``df``.

    Adds ``imputed`` and returns the column as a double (a median may end in .5).
    The one-row median is joined to every row by a broadcast cross join.
    """
    median = exact_median(df, column, "_median")
    value = F.col(column).cast("double")
    return (
        df.crossJoin(F.broadcast(median))
        .withColumn("imputed", F.col(column).isNull() & F.col("_median").isNotNull())
        .withColumn(column, F.coalesce(value, F.col("_median")))
        .drop("_median")
    )


def impute_constants(df: DataFrame, email_placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Null employment type becomes 'Unknown' and a null e-mail the placeholder.
    Empty strings, blanks and odd spellings stay as received."""
    return df.fillna({"employment_type": UNKNOWN_EMPLOYMENT, "email": email_placeholder})


def whole_age(col: Column | str) -> Column:
    """An imputed age rounded half to even, as an int (27.5 gives 28)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("int")


# Declared defaults of the fact table's columns, used when the input lacks a column.
FACT_COLUMNS = (
    ("application_id", "string"),
    ("loan_amount", "money"),
    ("interest_rate", "rate"),
    ("loan_term_months", "int"),
    ("loan_purpose", "string"),
    ("application_date", "date"),
    ("is_default", "int"),
    ("loan_status", "string"),
    ("created_at", "timestamp_ntz"),
)


def conform_fact(df: DataFrame, load_time: Column) -> DataFrame:
    """Cast application rows to the fact types, rounding money to cents.  Columns the
    input lacks get their declared defaults (loan_status 'Pending', created_at the load
    time, is_default 0); explicit nulls in present columns stay null."""
    defaults = {
        "loan_status": F.lit("Pending"),
        "created_at": load_time,
        "is_default": F.lit(0),
    }
    out = []
    for name, kind in FACT_COLUMNS:
        if name not in df.columns:
            value = defaults.get(name, F.lit(None))
        elif kind == "money":
            value = to_money(name)
        elif kind == "rate":
            value = to_rate(name)
        else:
            value = F.col(name)
        target = {"money": "decimal(15,2)", "rate": "decimal(5,2)"}.get(kind, kind)
        out.append(value.cast(target).alias(name))
    return df.select(*out)
