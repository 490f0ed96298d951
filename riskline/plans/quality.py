"""Health checks of the warehouse star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline import schemas
from riskline.operators import quality
from riskline.plans.reference_sql import trim
from riskline.sources import feeds


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return dict(zip(schemas.STAR_TABLES, feeds.star(spark, tables_dir)))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared keys, required columns and text widths, per rule."""
    return quality.constraint_violations(_star(spark, tables_dir))


def _cv_sql() -> str:
    parts = []
    for t in schemas.STAR_TABLES:
        for c in schemas.NOT_NULL[t]:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
        pk = schemas.PRIMARY_KEYS[t]
        parts.append(f"SELECT '{t}', 'unique', '{pk}', coalesce(sum(n - 1), 0) FROM "
                     f"(SELECT count(*) AS n FROM {t} WHERE {pk} IS NOT NULL GROUP BY {pk})")
        for c, w in schemas.MAX_LENGTH[t]:
            parts.append(f"SELECT '{t}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {w}) FROM {t}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _cv_sql()


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child keys without a parent row, with the number of child rows carrying each."""
    return quality.foreign_key_orphans(_star(spark, tables_dir))


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, CAST({ccol} AS VARCHAR) AS key_value, count(*) AS child_rows FROM {child} "
    f"WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {ccol}"
    for rel, child, ccol, parent, pcol in schemas.FOREIGN_KEYS
)


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, constraint violations and orphaned rows per warehouse table, with ok flag."""
    return quality.integrity_report(_star(spark, tables_dir))


STAR_INTEGRITY_REPORT_SQL = f"""
WITH cv AS ({CONSTRAINT_VIOLATIONS_SQL}),
v AS (SELECT table_name, sum(violations) AS constraint_violations FROM cv GROUP BY table_name),
o AS (
  SELECT 'dim_customers' AS table_name, 0 AS orphan_rows
  UNION ALL
  SELECT 'dim_credit_history', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
      (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) FROM dim_credit_history
  UNION ALL
  SELECT 'fact_loan_applications', count(*) FILTER (WHERE
      (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
   OR (credit_history_id IS NOT NULL AND credit_history_id NOT IN
      (SELECT credit_history_id FROM dim_credit_history WHERE credit_history_id IS NOT NULL)))
  FROM fact_loan_applications),
r AS (SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
      UNION ALL SELECT 'dim_credit_history', count(*) FROM dim_credit_history
      UNION ALL SELECT 'fact_loan_applications', count(*) FROM fact_loan_applications)
SELECT r.table_name, r.row_count, v.constraint_violations, o.orphan_rows,
       v.constraint_violations = 0 AND o.orphan_rows = 0 AS ok
FROM r JOIN v USING (table_name) JOIN o USING (table_name)"""


def pii_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw national IDs, names and e-mails found in each warehouse table."""
    return quality.pii_leaks(feeds.applications(spark, tables_dir), _star(spark, tables_dir))


def _pii_sql() -> str:
    raw = "\nUNION\n".join(
        f"SELECT '{k}' AS pii_kind, {trim(k)} AS value FROM loan_applications" for k in quality.PII_KINDS)
    tables = []
    for t, schema in (("dim_customers", schemas.DIM_CUSTOMERS), ("dim_credit_history", schemas.DIM_CREDIT_HISTORY),
                      ("fact_loan_applications", schemas.FACT_LOAN_APPLICATIONS)):
        cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
        tables.append("\nUNION\n".join(f"SELECT '{t}' AS table_name, {trim(c)} AS value FROM {t}" for c in cols))
    grid = " UNION ALL ".join(f"SELECT '{k}' AS pii_kind, '{t}' AS table_name"
                              for k in quality.PII_KINDS for t in schemas.STAR_TABLES)
    return f"""
WITH raw AS (SELECT DISTINCT * FROM ({raw}) WHERE value IS NOT NULL AND value <> ''),
wh AS (SELECT DISTINCT * FROM ({' UNION '.join('(' + x + ')' for x in tables)}) WHERE value IS NOT NULL),
hits AS (SELECT pii_kind, table_name, count(*) AS n FROM raw JOIN wh USING (value) GROUP BY ALL),
grid AS ({grid})
SELECT grid.pii_kind, grid.table_name, coalesce(n, 0) AS leaked_values FROM grid LEFT JOIN hits USING (pii_kind, table_name)"""


PII_LEAK_CHECK_SQL = _pii_sql()
