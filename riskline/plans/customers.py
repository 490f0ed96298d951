"""Jobs about customers over time, and about what their profiles give away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import history
from riskline.operators.intake import current_versions
from riskline.operators.star import pseudonymised
from riskline.plans import reference_sql as q
from riskline.session import resolve_salt
from riskline.sources import feeds


def customer_history(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """How each customer's age, income, employment and housing changed: one row per longest
    stretch of days with the same profile, without gaps or overlaps.  An application that
    arrives late changes the past from its own date on."""
    cur = current_versions(feeds.applications(spark, tables_dir), "row_seq", "nik", "application_date", *history.PROFILE)
    return history.profile_history(pseudonymised(cur, resolve_salt(salt)))


CUSTOMER_HISTORY_SQL = q.CURRENT + """,
day AS (
  SELECT """ + q.pseudonym("nik") + """ AS customer_id, application_date, age,
         """ + q.money("income_annual") + """ AS income_annual,
         coalesce(employment_type, 'Unknown') AS employment_type, housing_status
  FROM cur WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, application_date ORDER BY row_seq DESC) = 1),
steps AS (
  SELECT *, row(age, income_annual, employment_type, housing_status)
      IS DISTINCT FROM lag(row(age, income_annual, employment_type, housing_status)) OVER w
    OR row_number() OVER w = 1 AS changed
  FROM day WINDOW w AS (PARTITION BY customer_id ORDER BY application_date))
SELECT customer_id, age, income_annual, employment_type, housing_status, application_date AS valid_from,
       lead(application_date) OVER (PARTITION BY customer_id ORDER BY application_date) AS valid_to
FROM steps WHERE changed"""


def applicant_track_record(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Each current application with its customer's earlier applications and defaults, as
    far as they were known before its date."""
    cur = current_versions(feeds.applications(spark, tables_dir), "nik", "application_date", with_first_received=True)
    record = history.track_record(pseudonymised(cur, resolve_salt(salt)), feeds.defaults(spark, tables_dir))
    return record.select("application_id", "customer_id", "prior_applications", "prior_defaults", "days_since_previous")


APPLICANT_TRACK_RECORD_SQL = q.CURRENT + """,
a AS (
  SELECT application_id, application_date, """ + q.pseudonym("nik") + """ AS customer_id,
    (SELECT min(ingested_at) FROM apps v WHERE v.application_id = cur.application_id) AS received,
    (SELECT min(reported_at) FROM loan_defaults d WHERE d.application_id = cur.application_id
       AND d.default_date >= cur.application_date) AS reported
  FROM cur)
SELECT x.application_id, x.customer_id,
  CASE WHEN x.customer_id IS NOT NULL THEN count(y.application_id) END AS prior_applications,
  CASE WHEN x.customer_id IS NOT NULL THEN count(y.application_id) FILTER (WHERE y.reported < x.application_date) END AS prior_defaults,
  x.application_date - max(y.application_date) AS days_since_previous
FROM a x LEFT JOIN a y ON y.customer_id = x.customer_id AND y.application_date < x.application_date
                      AND y.received < x.application_date
GROUP BY x.application_id, x.customer_id, x.application_date"""


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers each combination of profile columns singles out despite their
    pseudonymous keys, to decide what analysts may receive."""
    return history.reidentification_risk(feeds.read_table(spark, tables_dir, "dim_customers"))


_LOOKS = [[a for i, a in enumerate(history.PROFILE) if mask >> i & 1] for mask in range(1, 1 << len(history.PROFILE))]
REIDENTIFICATION_RISK_SQL = "\nUNION ALL\n".join(f"""SELECT '{','.join(look)}' AS attributes,
  (SELECT count(DISTINCT customer_id) FROM dim_customers) AS customers,
  count(DISTINCT one) FILTER (WHERE n = 1) AS singled_out, min(n) AS smallest_group
FROM (SELECT count(DISTINCT customer_id) AS n, min(customer_id) AS one FROM dim_customers GROUP BY {', '.join(look)})"""
                                                  for look in _LOOKS)
