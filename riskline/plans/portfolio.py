"""Portfolio reporting jobs over the warehouse star and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import defaults
from riskline.operators import portfolio as pf
from riskline.operators import views
from riskline.plans import reference_sql as q
from riskline.plans.intake import current_applications, written_apart
from riskline.plans.scoring import APPLICATION_TIER_SQL, underwritten_applications
from riskline.session import job_dir
from riskline.sources import feeds


def training_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to customers and credit history: 12 predictors and the label."""
    return views.training_view(*feeds.star(spark, tables_dir))


_STAR_JOIN = """FROM fact_loan_applications f
JOIN dim_customers c ON f.customer_id = c.customer_id
JOIN dim_credit_history h ON f.credit_history_id = h.credit_history_id"""

TRAINING_VIEW_SQL = """
SELECT f.application_id, f.loan_amount, f.interest_rate, f.loan_term_months, f.loan_purpose, f.is_default,
       c.age, c.income_annual, c.employment_type, c.housing_status,
       h.bureau_score, h.number_of_existing_loans, h.total_debt, h.past_due_days_max
""" + _STAR_JOIN


def portfolio_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to customers and credit history: the columns reporting reads."""
    return views.portfolio_view(*feeds.star(spark, tables_dir))


PORTFOLIO_VIEW_SQL = """
SELECT f.application_id, f.loan_amount, f.interest_rate, f.is_default, c.income_annual, h.bureau_score
""" + _STAR_JOIN
_PV = "WITH pv AS (" + PORTFOLIO_VIEW_SQL + ")"


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, NPL rate by count and mean loan amount over the portfolio view."""
    return pf.kpis(portfolio_view(spark, tables_dir))


PORTFOLIO_KPIS_SQL = _PV + """
SELECT count(*) AS applications,
  CASE WHEN count(*) = 0 THEN 0e0 ELSE 100e0 * count(*) FILTER (WHERE is_default = 1) / count(*) END AS npl_rate_pct,
  CASE WHEN count(*) = 0 THEN 0e0 ELSE CAST(sum(loan_amount) AS DOUBLE) / count(loan_amount) END AS avg_loan_amount
FROM pv"""


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio rows per distinct bureau score, ascending."""
    return pf.score_distribution(portfolio_view(spark, tables_dir))


SCORE_DISTRIBUTION_SQL = _PV + """
SELECT bureau_score, count(*) AS applications FROM pv WHERE bureau_score IS NOT NULL
GROUP BY bureau_score ORDER BY bureau_score"""


def income_loan_profile(spark: SparkSession, tables_dir: str, income_bin_width=10_000_000,
                        loan_bin_width=5_000_000) -> DataFrame:
    """Two-dimensional histogram of income against loan amount by default flag."""
    return pf.income_loan_profile(portfolio_view(spark, tables_dir), income_bin_width, loan_bin_width)


INCOME_LOAN_PROFILE_SQL = _PV + """
SELECT CAST(floor(income_annual / 10000000) * 10000000 AS DECIMAL(25,2)) AS income_bin_start,
       CAST(floor(loan_amount / 5000000) * 5000000 AS DECIMAL(25,2)) AS loan_bin_start,
       is_default, count(*) AS applications
FROM pv WHERE income_annual IS NOT NULL AND loan_amount IS NOT NULL AND is_default IS NOT NULL
GROUP BY ALL"""


def cohort_originations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, exposure, defaults and default rate per application month."""
    return pf.cohort_originations(
        current_applications(spark, tables_dir, "application_date", "loan_amount", "is_default"))


COHORT_ORIGINATIONS_SQL = q.CURRENT + """
SELECT CAST(date_trunc('month', application_date) AS DATE) AS cohort_month, count(*) AS loans,
       sum(loan_amount) AS exposure, count(*) FILTER (WHERE is_default = 1) AS defaults,
       count(*) FILTER (WHERE is_default = 1) / count(*) AS default_rate
FROM cur GROUP BY 1"""


def validate_default_events(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every distinct default report as counted, superseded or rejected with a reason.  They
    are written to table ``validated_reports`` at ``target_dir``, with a folder for each
    status, so that rejected reports are kept apart."""
    classified = pf.classify_default_reports(
        feeds.defaults(spark, tables_dir), current_applications(spark, tables_dir, "application_date"))
    return written_apart(classified.select("application_id", "default_date", "reported_at", "status"), "validated_reports",
                         "status", target_dir or job_dir(spark, "validate_default_events", tables_dir))


_REPORTS = q.CURRENT + """,
rep AS (SELECT DISTINCT * FROM loan_defaults),
j AS (SELECT r.*, c.application_date FROM rep r LEFT JOIN cur c USING (application_id)),
ranked AS (SELECT *, CASE WHEN application_date IS NOT NULL AND default_date >= application_date
  THEN row_number() OVER (PARTITION BY application_id, (application_date IS NOT NULL AND default_date >= application_date)
                          ORDER BY default_date, reported_at, days_past_due) END AS _rk FROM j)"""

VALIDATE_DEFAULT_EVENTS_SQL = _REPORTS + """
SELECT application_id, default_date, reported_at,
  CASE WHEN application_date IS NULL THEN 'unknown_application'
       WHEN default_date < application_date THEN 'before_application'
       WHEN _rk = 1 THEN 'counted' ELSE 'superseded' END AS status
FROM ranked"""


def default_mob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months on book at default of every application with a counting default report."""
    mobs = pf.default_mob(feeds.defaults(spark, tables_dir), current_applications(spark, tables_dir, "application_date"))
    return mobs.select("application_id", "application_date", "default_date", "default_mob")


_MOB = q.CURRENT + """,
mob AS (
  SELECT c.application_id, c.application_date, min(d.default_date) AS default_date
  FROM cur c JOIN loan_defaults d ON d.application_id = c.application_id AND d.default_date >= c.application_date
  GROUP BY ALL),
mobs AS (SELECT *, CAST(greatest((year(default_date) * 12 + month(default_date))
                    - (year(application_date) * 12 + month(application_date)), 1) AS INT) AS default_mob FROM mob)"""

DEFAULT_MOB_SQL = _MOB + "\nSELECT application_id, application_date, default_date, default_mob FROM mobs"


def dated_loans(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current applications with ``columns``, their cohort and the month they defaulted in."""
    cur = current_applications(spark, tables_dir, "application_date", *columns)
    return defaults.with_default_month(cur, feeds.defaults(spark, tables_dir))


def vintage_curve(spark: SparkSession, tables_dir: str, max_mob: int = 4, as_of=None) -> DataFrame:
    """Cumulative default rate per monthly cohort for months on book 1..max_mob."""
    return defaults.vintage_cells(dated_loans(spark, tables_dir), max_mob, as_of)


VINTAGE_CURVE_SQL = _MOB + """,
c AS (SELECT application_id, CAST(date_trunc('month', application_date) AS DATE) AS cohort_month FROM cur),
cells AS (SELECT cohort_month, mob FROM (SELECT DISTINCT cohort_month FROM c), range(1, 5) t(mob)),
counted AS (
  SELECT cells.cohort_month, CAST(cells.mob AS INT) AS mob,
    (SELECT count(*) FROM c WHERE c.cohort_month = cells.cohort_month) AS cohort_size,
    (SELECT count(*) FROM c JOIN mobs USING (application_id)
      WHERE c.cohort_month = cells.cohort_month AND mobs.default_mob <= cells.mob) AS defaulted
  FROM cells)
SELECT cohort_month, mob, cohort_size, defaulted, defaulted / cohort_size AS cum_default_rate FROM counted"""



def vintage_curve_by_channel(spark: SparkSession, tables_dir: str, max_mob: int = 4, as_of=None) -> DataFrame:
    """Cumulative default rate per monthly cohort and intake channel, mob 1..max_mob."""
    return defaults.vintage_cells(dated_loans(spark, tables_dir, "channel"), max_mob, as_of, ("channel",))


VINTAGE_CURVE_BY_CHANNEL_SQL = _MOB + """,
c AS (SELECT application_id, channel, CAST(date_trunc('month', application_date) AS DATE) AS cohort_month FROM cur),
cells AS (SELECT cohort_month, channel, mob FROM (SELECT DISTINCT cohort_month, channel FROM c), range(1, 5) t(mob)),
counted AS (
  SELECT cells.cohort_month, cells.channel, CAST(cells.mob AS INT) AS mob,
    (SELECT count(*) FROM c WHERE c.cohort_month = cells.cohort_month
       AND c.channel IS NOT DISTINCT FROM cells.channel) AS cohort_size,
    (SELECT count(*) FROM c JOIN mobs USING (application_id)
      WHERE c.cohort_month = cells.cohort_month AND c.channel IS NOT DISTINCT FROM cells.channel
        AND mobs.default_mob <= cells.mob) AS defaulted
  FROM cells)
SELECT cohort_month, channel, mob, cohort_size, defaulted, defaulted / cohort_size AS cum_default_rate FROM counted"""


def vintage_projection(spark: SparkSession, tables_dir: str, max_mob: int = 4, as_of=None) -> DataFrame:
    """The vintage curve with the cells of young cohorts projected from the growth that
    older cohorts showed, to foresee losses.  ``as_of`` defaults to the end of the latest
    application's month."""
    return defaults.project_vintages(dated_loans(spark, tables_dir), max_mob, as_of)


_FILLED = """
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
e AS (SELECT last_day(max(cohort_month)) AS as_of FROM n),
d AS (SELECT n.cohort_month, n.cohort_size, mob,
    CASE WHEN last_day(CAST(n.cohort_month + to_months(CAST(mob AS INT)) AS DATE)) <= e.as_of THEN
      (SELECT count(*) FROM c JOIN mobs USING (application_id) WHERE c.cohort_month = n.cohort_month AND mobs.default_mob <= mob) END AS filled
  FROM n, e, range(0, 5) t(mob)),
b AS (SELECT cohort_month, cohort_size, mob, CASE WHEN mob = 0 THEN cohort_size ELSE filled END AS filled FROM d),
g AS (SELECT b.mob, sum(b.filled) / nullif(sum(p.filled), 0) AS growth
  FROM b JOIN b p ON p.cohort_month = b.cohort_month AND p.mob = b.mob - 1 WHERE b.filled IS NOT NULL GROUP BY b.mob),
r AS (
  SELECT cohort_month, cohort_size, 0 AS mob, CAST(cohort_size AS DOUBLE) AS defaulted, false AS projected FROM n
  UNION ALL
  SELECT r.cohort_month, r.cohort_size, CAST(b.mob AS INT),
    CASE WHEN b.filled IS NOT NULL THEN b.filled WHEN r.defaulted * g.growth IS NOT NULL
         THEN least(r.defaulted * g.growth, r.cohort_size) END, b.filled IS NULL
  FROM r JOIN b ON b.cohort_month = r.cohort_month AND b.mob = r.mob + 1 LEFT JOIN g ON g.mob = b.mob)
SELECT cohort_month, mob, cohort_size, projected, defaulted, defaulted / cohort_size AS cum_default_rate FROM r WHERE mob > 0"""
VINTAGE_PROJECTION_SQL = _MOB.replace("WITH ", "WITH RECURSIVE ", 1) + """,
c AS (SELECT application_id, CAST(date_trunc('month', application_date) AS DATE) AS cohort_month FROM cur),""" + _FILLED


def default_survival(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How likely a loan of each risk tier is to survive each month on book without default.
    Young loans count for as long as they have been observed."""
    loans = underwritten_applications(spark, tables_dir, "application_date")
    return defaults.survival(defaults.with_default_month(loans, feeds.defaults(spark, tables_dir)), "risk_tier", as_of)


DEFAULT_SURVIVAL_SQL = _MOB + f""",
e AS (SELECT last_day(max(application_date)) AS as_of FROM cur),
l AS (SELECT {APPLICATION_TIER_SQL} AS risk_tier, default_mob,
    (year(e.as_of) * 12 + month(e.as_of)) - (year(cur.application_date) * 12 + month(cur.application_date)) AS observed
  FROM cur LEFT JOIN mobs USING (application_id), e),
x AS (SELECT risk_tier, coalesce(default_mob <= observed, false) AS defaulted,
             CASE WHEN default_mob <= observed THEN default_mob ELSE observed END AS mob FROM l),
s AS (SELECT risk_tier, CAST(mob AS INT) AS mob, count(*) AS defaults,
    (SELECT count(*) FROM x y WHERE y.risk_tier IS NOT DISTINCT FROM x.risk_tier AND y.mob >= x.mob) AS at_risk
  FROM x WHERE defaulted GROUP BY ALL)
SELECT risk_tier, mob, at_risk, defaults,
       product(1 - defaults / at_risk) OVER (PARTITION BY risk_tier ORDER BY mob) AS survival FROM s"""


def customer_concentration(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The customers holding the largest share of loan amount in the fact table."""
    fact = feeds.read_table(spark, tables_dir, "fact_loan_applications")
    return pf.customer_concentration(fact, top)


CUSTOMER_CONCENTRATION_SQL = """
WITH f AS (SELECT * FROM fact_loan_applications),
c AS (SELECT customer_id, count(*) AS applications, sum(loan_amount) AS exposure FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, applications, CAST(exposure AS DOUBLE) AS exposure,
       CAST(exposure AS DOUBLE) / (SELECT CAST(sum(loan_amount) AS DOUBLE) FROM f) AS share_of_exposure
FROM c ORDER BY exposure DESC NULLS LAST, customer_id LIMIT 20"""
