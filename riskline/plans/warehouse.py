"""Jobs that load, reload, merge and refresh warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import schemas
from riskline.operators import defaults, loading, portfolio as pf, quality, star, views
from riskline.functions.text import blank_to_null
from riskline.operators.intake import current_versions
from riskline.plans import reference_sql as _q
from riskline.plans import star as _sql_star
from riskline.session import job_dir, resolve_salt, size_shuffles, work_root
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore

LOAD_TABLES = ["dim_customers", "dim_credit_history", "fact_loan_applications", "quarantine"]


def current_for_load(spark: SparkSession, tables_dir: str, salt: str | None) -> DataFrame:
    """Pseudonymised current applications, written once to the shared checkpoint folder:
    the median age, the load time, validation and every table read them from there."""
    feed = feeds.applications(spark, tables_dir)
    size_shuffles(spark, feed.count())
    current = current_versions(feed, *star.SOURCE_COLUMNS, "ingested_at")
    work_root(spark)
    return star.pseudonymised(current, resolve_salt(salt)).checkpoint(eager=True)


def load_time_of(current: DataFrame, load_time=None) -> Column:
    """The load's timestamp: given, or the newest ingestion time, so that a rerun over the
    same feed writes identical tables."""
    if load_time is None:
        load_time = current.agg(F.max("ingested_at")).first()[0]
    return F.lit(load_time).cast("timestamp_ntz")


def validate_star(tables: dict[str, DataFrame]) -> None:
    """Raise when star tables break a declared rule (keys, required values, widths,
    foreign keys)."""
    problems = quality.star_violations(tables).where(F.col("violations") > 0).collect()
    if problems:
        detail = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in problems)
        raise ValueError(f"star load rejected, previous load kept: {detail}")


def publish_validated(store: TableStore, load: loading.StarLoad) -> str:
    """Stage the load, validate what was written (cheap columnar reads instead of
    recomputing the build), and commit only when it passes.  Until the commit,
    readers keep seeing the previous load."""
    try:
        load_id = store.stage(load.tables())
    finally:
        load.release()
    validate_star({name: store.read_staged(name, load_id) for name, _ in load.tables() if name != "quarantine"})
    store.commit(load_id, [name for name, _ in load.tables()])
    return load_id


def create_warehouse(spark: SparkSession, target_dir: str) -> bool:
    """Create the empty star tables (and quarantine) at ``target_dir`` unless a load
    exists there already; existing data is left alone."""
    return TableStore(spark, target_dir).create_if_absent({
        "dim_customers": schemas.DIM_CUSTOMERS,
        "dim_credit_history": schemas.DIM_CREDIT_HISTORY,
        "fact_loan_applications": schemas.FACT_LOAN_APPLICATIONS,
        "quarantine": schemas.QUARANTINE,
    })


def etl_load_star(spark: SparkSession, tables_dir: str, salt: str | None = None,
                  target_dir: str | None = None, load_time=None) -> DataFrame:
    """Load the raw feed into the pseudonymised star as a full replacement.

    Unloadable applications go to a quarantine table with their reasons.  The tables
    are validated first and published all together, so readers see either the old
    load or the new one.  Returns (table_name, row_count) of the written tables.
    """
    current = current_for_load(spark, tables_dir, salt)
    load = loading.split_star(current, load_time_of(current, load_time))
    store = TableStore(spark, target_dir or job_dir(spark, "warehouse", tables_dir))
    publish_validated(store, load)
    return store.row_counts(LOAD_TABLES)


def flagship_portfolio_summary(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """From the raw feed: how many loans are loaded, what share defaulted (by count),
    and the average loan amount in cents.  Nothing is written."""
    feed = feeds.applications(spark, tables_dir)
    current = star.pseudonymised(current_versions(feed, *loading.CHECKED_COLUMNS, "is_default"), resolve_salt(salt))
    loadable = loading.checked(current).where(F.size("reasons") == 0)
    return pf.kpis(loadable.select("loan_amount", "is_default"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications the star load quarantines, per cohort month and reason:
    (cohort_month, reason, applications).  An application with two reasons counts
    under both.  Needs no salt: a customer key is missing exactly when the national ID
    is null or blank."""
    cur = current_versions(feeds.applications(spark, tables_dir), *loading.CHECKED_COLUMNS)
    rows = loading.checked(cur.withColumn("customer_id", blank_to_null("nik")))
    reasons = rows.select(F.trunc("application_date", "month").alias("cohort_month"), F.explode("reasons").alias("reason"))
    return reasons.groupBy("cohort_month", "reason").agg(F.count("*").alias("applications"))


QUARANTINE_REPORT_SQL = _q.CURRENT + """,
r AS (
  SELECT CAST(date_trunc('month', application_date) AS DATE) AS cohort_month, unnest(list_filter([
    CASE WHEN nik IS NULL OR """ + _q.trim("nik") + """ = '' THEN 'customer_id_missing' END,
    CASE WHEN income_annual IS NULL THEN 'income_missing' END,
    CASE WHEN loan_amount IS NULL THEN 'loan_amount_missing' END,
    CASE WHEN interest_rate IS NULL THEN 'interest_rate_missing' END,
    CASE WHEN loan_term_months IS NULL THEN 'loan_term_missing' END,
    CASE WHEN application_id IS NULL THEN 'application_id_missing' END,
    CASE WHEN application_date IS NULL THEN 'application_date_missing' END,
    CASE WHEN length(employment_type) > 50 THEN 'employment_type_too_long' END,
    CASE WHEN length(housing_status) > 50 THEN 'housing_status_too_long' END,
    CASE WHEN length(application_id) > 50 THEN 'application_id_too_long' END,
    CASE WHEN length(loan_purpose) > 100 THEN 'loan_purpose_too_long' END], lambda x: x IS NOT NULL)) AS reason
  FROM cur)
SELECT cohort_month, reason, count(*) AS applications FROM r GROUP BY ALL"""


def truncate_reload(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the target warehouse with the given star tables, all or nothing.

    Violations (null or repeated primary keys, orphaned foreign keys) are counted
    before any write; with none, the tables are published parents first, otherwise the
    target keeps its previous tables.  Returns per table: violations, loaded and the
    target's row count after the job.
    """
    given = dict(zip(schemas.STAR_TABLES, feeds.star(spark, tables_dir)))
    violations = loading.load_violations(given).collect()
    ok = all(r["violations"] == 0 for r in violations)
    store = TableStore(spark, target_dir or job_dir(spark, "reload", tables_dir))
    if ok:
        store.publish([(t, given[t]) for t in schemas.STAR_TABLES])
    counts = store.row_counts(list(schemas.STAR_TABLES))
    v = spark.createDataFrame([(r["table_name"], r["violations"]) for r in violations],
                              "table_name string, violations bigint")
    return v.join(counts, "table_name").select(
        "table_name", "violations", F.lit(ok).alias("loaded"), "row_count")


def merge_star_incremental(spark: SparkSession, tables_dir: str, salt: str | None = None,
                           target_dir: str | None = None, load_time=None) -> DataFrame:
    """Upsert the feed's loadable current applications into the star.

    The base is the warehouse at ``target_dir``, if that holds a load, else the star in
    ``tables_dir``; the merged star is published as the warehouse's new load.  Returns the
    resulting facts, each with its ``origin``: 'feed' or 'existing'.
    """
    store = TableStore(spark, target_dir or job_dir(spark, "merge", tables_dir))
    base = dict(zip(schemas.STAR_TABLES, feeds.star(spark, tables_dir)))
    if target_dir and store.current_load():
        base = {t: store.read(t) for t in schemas.STAR_TABLES}
    current = current_for_load(spark, tables_dir, salt)
    load_id = store.publish(loading.merge_star(base, current, load_time_of(current, load_time)))

    merged = store.read_staged("fact_loan_applications", load_id)
    updates = loading.checked(current).where(F.size("reasons") == 0)
    updates = updates.select("application_id", F.lit("feed").alias("origin"))
    return merged.join(updates, "application_id", "left").select(
        "application_id", F.coalesce("origin", F.lit("existing")).alias("origin"), "loan_amount", "loan_status", "is_default")


def apply_default_reports(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Mark the loans as defaulted that a default report counts for; return all facts.

    The updated facts are published at ``target_dir`` together with the reports that found
    no loan.  A later run with the same target tries those again, so a loan that is loaded
    after its report still gets it.  Repeating a run changes nothing.
    """
    store = TableStore(spark, target_dir or job_dir(spark, "default_reports", tables_dir))
    facts = feeds.read_table(spark, tables_dir, "fact_loan_applications")
    reports = feeds.defaults(spark, tables_dir)
    waiting = store.read("unmatched_reports", reports.schema) if target_dir else None
    if waiting is not None:
        reports = reports.unionByName(waiting)
    load_id = store.publish([("fact_loan_applications", defaults.apply_reports(facts, reports)),
                             ("unmatched_reports", defaults.unmatched_reports(facts, reports))])
    return store.read_staged("fact_loan_applications", load_id)


APPLY_DEFAULT_REPORTS_SQL = """
WITH f AS (SELECT *, EXISTS (SELECT 1 FROM loan_defaults d WHERE d.application_id = f.application_id
                             AND d.default_date >= f.application_date) AS hit FROM fact_loan_applications f)
SELECT * EXCLUDE (hit) REPLACE (CASE WHEN hit THEN 'Default' ELSE loan_status END AS loan_status,
                                CASE WHEN hit THEN 1 ELSE is_default END AS is_default) FROM f"""


DASHBOARD_TABLES = ["portfolio_kpis", "score_distribution", "income_loan_profile"]


def dashboard_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Recompute the dashboard's three result tables from the star and publish them
    together, replacing earlier results.  Returns (table_name, row_count)."""
    view = views.portfolio_view(*feeds.star(spark, tables_dir)).persist()
    try:
        results = [
            ("portfolio_kpis", pf.kpis(view)),
            ("score_distribution", pf.score_distribution(view)),
            ("income_loan_profile", pf.income_loan_profile(view)),
        ]
        store = TableStore(spark, target_dir or job_dir(spark, "dashboard", tables_dir))
        store.publish(results)
    finally:
        view.unpersist()
    return store.row_counts(DASHBOARD_TABLES)


_LOADABLE = _sql_star._PREPARED + """,
typed AS (SELECT * REPLACE (""" + _q.money("income_annual") + """ AS income_annual,
                           """ + _q.money("loan_amount") + """ AS loan_amount,
                           """ + _q.money("interest_rate", "DECIMAL(5,2)") + """ AS interest_rate) FROM prep),
loadable AS (SELECT * FROM typed WHERE customer_id IS NOT NULL AND income_annual IS NOT NULL
             AND loan_amount IS NOT NULL AND interest_rate IS NOT NULL AND loan_term_months IS NOT NULL
             AND application_id IS NOT NULL AND application_date IS NOT NULL
             AND length(application_id) <= 50 AND length(employment_type) <= 50
             AND coalesce(length(housing_status), 0) <= 50 AND coalesce(length(loan_purpose), 0) <= 100)"""

ETL_LOAD_STAR_SQL = _LOADABLE + """
SELECT 'dim_customers' AS table_name, count(DISTINCT customer_id) AS row_count FROM loadable
UNION ALL SELECT 'dim_credit_history', count(*) FROM loadable
UNION ALL SELECT 'fact_loan_applications', count(*) FROM loadable
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM typed) - (SELECT count(*) FROM loadable)"""

FLAGSHIP_PORTFOLIO_SUMMARY_SQL = _LOADABLE + """
SELECT count(*) AS applications,
  CASE WHEN count(*) = 0 THEN 0e0 ELSE 100e0 * count(*) FILTER (WHERE is_default = 1) / count(*) END AS npl_rate_pct,
  CASE WHEN count(*) = 0 THEN 0e0 ELSE CAST(sum(loan_amount) AS DOUBLE) / count(loan_amount) END AS avg_loan_amount
FROM loadable"""

MERGE_STAR_INCREMENTAL_SQL = _LOADABLE + """
SELECT application_id, 'existing' AS origin, loan_amount, loan_status, is_default FROM fact_loan_applications
WHERE application_id NOT IN (SELECT application_id FROM loadable)
UNION ALL
SELECT application_id, 'feed', loan_amount, CASE WHEN is_default = 1 THEN 'Default' ELSE 'Approved' END, is_default
FROM loadable"""

TRUNCATE_RELOAD_SQL = """
WITH v AS (
  SELECT 'dim_customers' AS table_name,
    (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
    + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS violations
  UNION ALL SELECT 'dim_credit_history',
    (SELECT count(*) FROM dim_credit_history WHERE credit_history_id IS NULL)
    + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM dim_credit_history WHERE credit_history_id IS NOT NULL GROUP BY credit_history_id))
    + (SELECT count(*) FROM dim_credit_history WHERE customer_id IS NOT NULL
       AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'fact_loan_applications',
    (SELECT count(*) FROM fact_loan_applications WHERE application_id IS NULL)
    + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM fact_loan_applications WHERE application_id IS NOT NULL GROUP BY application_id))
    + (SELECT count(*) FROM fact_loan_applications WHERE customer_id IS NOT NULL
       AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
    + (SELECT count(*) FROM fact_loan_applications WHERE credit_history_id IS NOT NULL
       AND credit_history_id NOT IN (SELECT credit_history_id FROM dim_credit_history WHERE credit_history_id IS NOT NULL))),
ok AS (SELECT sum(violations) = 0 AS loaded FROM v),
n AS (SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
      UNION ALL SELECT 'dim_credit_history', count(*) FROM dim_credit_history
      UNION ALL SELECT 'fact_loan_applications', count(*) FROM fact_loan_applications)
SELECT v.table_name, v.violations, ok.loaded, CASE WHEN ok.loaded THEN n.rows ELSE 0 END AS row_count
FROM v, ok JOIN n ON true WHERE n.table_name = v.table_name"""

DASHBOARD_REFRESH_SQL = """
WITH pv AS (SELECT f.loan_amount, f.is_default, c.income_annual, h.bureau_score
  FROM fact_loan_applications f JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_credit_history h ON f.credit_history_id = h.credit_history_id)
SELECT 'portfolio_kpis' AS table_name, 1 AS row_count
UNION ALL SELECT 'score_distribution', count(DISTINCT bureau_score) FROM pv
UNION ALL SELECT 'income_loan_profile', count(*) FROM (
  SELECT DISTINCT floor(income_annual / 10000000), floor(loan_amount / 5000000), is_default FROM pv
  WHERE income_annual IS NOT NULL AND loan_amount IS NOT NULL AND is_default IS NOT NULL)"""
