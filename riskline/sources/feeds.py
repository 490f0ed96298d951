"""Explicit-schema readers for the raw feeds and the warehouse tables.

A folder of tables holds one ``<table>.parquet`` per table.  Floating-point NaN in the
application feed is read as null, because a NaN income or amount means "not given".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline import schemas
from riskline.functions.text import nan_to_null

_DOUBLE_FEED_COLUMNS = {
    "loan_applications": ("income_annual", "total_debt", "loan_amount", "interest_rate"),
    "underwriting_requests": ("income_annual", "requested_amount"),
}


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one table of ``tables_dir`` under its declared schema."""
    df = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(table_path(tables_dir, table))
    return clean_doubles(df, table)


def clean_doubles(df: DataFrame, table: str) -> DataFrame:
    cols = _DOUBLE_FEED_COLUMNS.get(table, ())
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(c) for c in cols})


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_defaults")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "underwriting_requests")


def star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_customers, dim_credit_history, fact_loan_applications) as given."""
    return tuple(read_table(spark, tables_dir, t) for t in schemas.STAR_TABLES)


def distinct_requests(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Assessment requests with exact double submissions removed, keeping ``columns``
    (default: all).  Rows sharing a request_id are identical copies, so projecting
    first and then a hash aggregate on the kept columns (with map-side combining)
    leaves one row per request while shuffling only what the job reads."""
    df = requests(spark, tables_dir)
    return (df.select("request_id", *[c for c in columns if c != "request_id"]) if columns else df).distinct()


def distinct_rows(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Received application rows with exact re-sends (same row_seq) removed, keeping
    ``columns`` (default: all)."""
    df = applications(spark, tables_dir)
    return (df.select("row_seq", *[c for c in columns if c != "row_seq"]) if columns else df).distinct()

