"""Jobs that score, decide, price and explain assessment requests and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions import scoring
from riskline.operators import underwriting as uw
from riskline.operators import views
from riskline.operators.calibration import calibrate
from riskline.plans import reference_sql as q
from riskline.plans.intake import current_applications
from riskline.sources import feeds

_REQ = "WITH req AS (SELECT DISTINCT * REPLACE (" + q.nan_null("income_annual") + " AS income_annual, " \
       + q.nan_null("requested_amount") + " AS requested_amount) FROM underwriting_requests)"
_REQ_SCORE = q.score("past_due_days", "bureau_score", "existing_loans")


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclamped scorecard value of every distinct request."""
    req = feeds.distinct_requests(spark, tables_dir, "past_due_days", "bureau_score", "existing_loans")
    return req.select("request_id", scoring.risk_score("past_due_days", "bureau_score", "existing_loans").alias("score"))


RISK_SCORE_SQL = _REQ + f"\nSELECT request_id, {_REQ_SCORE} AS score FROM req"


def probability_of_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score clamped to [0, 1] for every distinct request."""
    return risk_score(spark, tables_dir).select("request_id", scoring.probability_of_default("score").alias("pd"))


PROBABILITY_OF_DEFAULT_SQL = _REQ + f"\nSELECT request_id, {q.pd(_REQ_SCORE)} AS pd FROM req"


def _assessed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = feeds.distinct_requests(spark, tables_dir, "past_due_days", "bureau_score", "existing_loans",
                                  "income_annual")
    return uw.assess(req, "past_due_days", "bureau_score", "existing_loans", "income_annual")


def credit_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier and decision of every distinct request."""
    return _assessed_requests(spark, tables_dir).select("request_id", "risk_tier", "decision")


_REQ_TIER = q.tier(q.pd(_REQ_SCORE))
CREDIT_DECISION_SQL = _REQ + f"""
SELECT request_id, {_REQ_TIER} AS risk_tier, {q.decision(_REQ_TIER)} AS decision FROM req"""


def risk_based_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum credit limit and offered annual rate of every distinct request."""
    return _assessed_requests(spark, tables_dir).select("request_id", "max_limit", "offered_rate")


RISK_BASED_PRICING_SQL = _REQ + f"""
SELECT request_id, {q.limit(_REQ_TIER, 'income_annual')} AS max_limit, {q.rate(_REQ_TIER)} AS offered_rate
FROM req"""


def risk_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three additive scorecard terms per distinct request, one row each."""
    req = feeds.distinct_requests(spark, tables_dir, "past_due_days", "bureau_score", "existing_loans")
    wide = req.select("request_id", *[c.alias(n) for n, c in
                                      uw.contributions("past_due_days", "bureau_score", "existing_loans").items()])
    return uw.to_factor_rows(wide, ["request_id"])


_TERMS = (
    ("Past Due History", "(past_due_days / 95e0) * 0.5e0"),
    ("Bureau Credit Profile", "((800 - bureau_score) / 400e0) * 0.3e0"),
    ("Active Credit Exposure", "(existing_loans / 4e0) * 0.2e0"),
)
RISK_CONTRIBUTIONS_SQL = _REQ + "\n" + "\nUNION ALL\n".join(
    f"SELECT request_id, '{name}' AS factor, {expr} AS contribution FROM req" for name, expr in _TERMS
)


def baseline_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's terms and their deviation from the term at the population mean
    profile of the credit-history dimension."""
    req = feeds.distinct_requests(spark, tables_dir, "past_due_days", "bureau_score", "existing_loans")
    credit = feeds.read_table(spark, tables_dir, "dim_credit_history")
    means = credit.agg(
        F.avg("past_due_days_max").alias("mean_days"),
        F.avg("bureau_score").alias("mean_bureau"),
        F.avg("number_of_existing_loans").alias("mean_loans"),
    )
    base = {
        "past_due_contribution": scoring.past_due_term("mean_days"),
        "bureau_contribution": (F.lit(800.0) - F.col("mean_bureau")) / F.lit(400.0) * F.lit(0.3),
        "exposure_contribution": scoring.exposure_term("mean_loans"),
    }
    terms = uw.contributions("past_due_days", "bureau_score", "existing_loans")
    wide = req.crossJoin(F.broadcast(means)).select(
        "request_id",
        *[terms[n].alias(n) for n in terms],
        *[(terms[n] - base[n]).alias(f"{n}_dev") for n in terms],
    )
    long = wide.select(
        "request_id",
        F.explode(F.array(*[
            F.struct(F.lit(factor).alias("factor"), F.col(col).alias("contribution"),
                     F.col(f"{col}_dev").alias("deviation"))
            for factor, col in uw.FACTOR_COLUMNS
        ])).alias("t"),
    )
    return long.select("request_id", "t.factor", "t.contribution", "t.deviation")


_BASE_TERMS = (
    ("Past Due History", "(past_due_days / 95e0) * 0.5e0", "(m.d / 95e0) * 0.5e0"),
    ("Bureau Credit Profile", "((800 - bureau_score) / 400e0) * 0.3e0", "((800e0 - m.b) / 400e0) * 0.3e0"),
    ("Active Credit Exposure", "(existing_loans / 4e0) * 0.2e0", "(m.l / 4e0) * 0.2e0"),
)
BASELINE_CONTRIBUTIONS_SQL = _REQ + """,
m AS (SELECT avg(past_due_days_max) AS d, avg(bureau_score) AS b, avg(number_of_existing_loans) AS l
      FROM dim_credit_history)
""" + "\nUNION ALL\n".join(
    f"SELECT request_id, '{name}' AS factor, {expr} AS contribution, {expr} - {base} AS deviation FROM req, m"
    for name, expr, base in _BASE_TERMS
)


def validate_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or out-of-range form inputs of every distinct request."""
    req = feeds.distinct_requests(spark, tables_dir, *[f for f, _, _ in uw.REQUEST_RANGES])
    return uw.validate_requests(req).select("request_id", "valid", "reasons")


_REQ_REASONS = "list_filter([" + ", ".join(
    f"CASE WHEN {f} IS NULL THEN '{f}_missing' WHEN NOT ({cond}) THEN '{f}_out_of_range' END"
    for f, cond in (
        ("age", "age BETWEEN 17 AND 80"),
        ("income_annual", "income_annual >= 0"),
        ("existing_loans", "existing_loans BETWEEN 0 AND 10"),
        ("bureau_score", "bureau_score BETWEEN 300 AND 850"),
        ("past_due_days", "past_due_days BETWEEN 0 AND 120"),
        ("requested_amount", "requested_amount >= 0"),
    )
) + "], lambda x: x IS NOT NULL)"
VALIDATE_APPLICANTS_SQL = _REQ + f"""
SELECT request_id, len({_REQ_REASONS}) = 0 AS valid, {_REQ_REASONS} AS reasons FROM req"""


def underwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full assessment of every distinct request in one row."""
    fields = [f for f, _, _ in uw.REQUEST_RANGES]
    return uw.underwrite_requests(feeds.distinct_requests(spark, tables_dir, *fields))


def _gate(expr: str) -> str:
    return f"CASE WHEN len({_REQ_REASONS}) = 0 THEN {expr} END"


UNDERWRITE_SQL = _REQ + f"""
SELECT request_id, len({_REQ_REASONS}) = 0 AS valid, {_REQ_REASONS} AS reasons,
  {_gate(_REQ_SCORE)} AS score, {_gate(q.pd(_REQ_SCORE))} AS pd,
  {_gate(_REQ_TIER)} AS risk_tier, {_gate(q.decision(_REQ_TIER))} AS decision,
  {_gate(q.limit(_REQ_TIER, 'income_annual'))} AS max_limit, {_gate(q.rate(_REQ_TIER))} AS offered_rate,
  {_gate(_TERMS[0][1])} AS past_due_contribution, {_gate(_TERMS[1][1])} AS bureau_contribution,
  {_gate(_TERMS[2][1])} AS exposure_contribution
FROM req"""


def underwritten_applications(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Every current application assessed by the scorecard, with ``columns`` of the feed."""
    cur = current_applications(spark, tables_dir, "past_due_days_max", "bureau_score",
                               "number_of_existing_loans", "income_annual", *columns)
    return uw.assess(cur, "past_due_days_max", "bureau_score", "number_of_existing_loans", "income_annual")


def underwrite_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard score, PD, tier, decision and price of every current application."""
    return underwritten_applications(spark, tables_dir).select(
        "application_id", "score", "pd", "risk_tier", "decision", "max_limit", "offered_rate"
    )


_APP_SCORE = q.score("past_due_days_max", "bureau_score", "number_of_existing_loans")
_APP_TIER = APPLICATION_TIER_SQL = q.tier(q.pd(_APP_SCORE))
UNDERWRITE_APPLICATIONS_SQL = q.CURRENT + f"""
SELECT application_id, {_APP_SCORE} AS score, {q.pd(_APP_SCORE)} AS pd, {_APP_TIER} AS risk_tier,
  {q.decision(_APP_TIER)} AS decision, {q.limit(_APP_TIER, 'income_annual')} AS max_limit,
  {q.rate(_APP_TIER)} AS offered_rate
FROM cur"""


def decision_mix_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard decisions per monthly cohort with their share of the cohort."""
    apps = underwritten_applications(spark, tables_dir, "application_date").withColumn(
        "cohort_month", F.trunc("application_date", "month"))
    counts = apps.groupBy("cohort_month", "decision").agg(F.count("*").alias("applications"))
    cohort = F.sum("applications").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("applications") / cohort)


DECISION_MIX_BY_COHORT_SQL = q.CURRENT + f""",
d AS (SELECT date_trunc('month', application_date) AS cohort_month, {q.decision(_APP_TIER)} AS decision FROM cur)
SELECT CAST(cohort_month AS DATE) AS cohort_month, decision, count(*) AS applications,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort_month) AS share
FROM d GROUP BY cohort_month, decision"""


def tier_exposure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered exposure, average offered rate and average PD per risk tier."""
    apps = underwritten_applications(spark, tables_dir)
    return apps.groupBy("risk_tier").agg(
        F.count("*").alias("applications"),
        F.sum("max_limit").alias("total_offered_limit"),
        F.avg("offered_rate").alias("avg_offered_rate"),
        F.avg("pd").alias("avg_pd"),
    )


TIER_EXPOSURE_SUMMARY_SQL = q.CURRENT + f""",
a AS (SELECT {q.pd(_APP_SCORE)} AS pd, {_APP_TIER} AS risk_tier, income_annual FROM cur)
SELECT risk_tier, count(*) AS applications, sum({q.limit('risk_tier', 'income_annual')}) AS total_offered_limit,
       avg({q.rate('risk_tier')}) AS avg_offered_rate, avg(pd) AS avg_pd
FROM a GROUP BY risk_tier"""


def calibrate_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score of the current applications with the probability of default that their
    labels support: the closest fit that never falls as the score rises.  Summed over all
    applications it gives the number of defaults."""
    apps = underwritten_applications(spark, tables_dir, "is_default")
    return calibrate(apps.select("score", F.coalesce((F.col("is_default") == 1).cast("int"), F.lit(0)).alias("outcome")))


def policy_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse loans that break the credit policy, with every rule they break: borrowers
    it cannot decide on or would reject, amounts above the tier's limit, rates below its price."""
    loans = uw.assess(views.training_view(*feeds.star(spark, tables_dir)).withColumn("_income", F.col("income_annual").cast("double")),
                      "past_due_days_max", "bureau_score", "number_of_existing_loans", "_income")
    return uw.with_policy_exceptions(loans).where(F.size("exceptions") > 0).select(
        "application_id", "risk_tier", "loan_amount", "max_limit", "interest_rate", "offered_rate", "exceptions")


POLICY_EXCEPTIONS_SQL = f"""
WITH t AS (
  SELECT f.application_id, f.loan_amount, f.interest_rate, CAST(c.income_annual AS DOUBLE) AS income, {_APP_TIER} AS risk_tier
  FROM fact_loan_applications f JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_credit_history h ON f.credit_history_id = h.credit_history_id),
p AS (SELECT *, {q.limit('risk_tier', 'income')} AS max_limit, {q.rate('risk_tier')} AS offered_rate FROM t),
x AS (SELECT *, list_filter([
    CASE WHEN risk_tier IS NULL THEN 'no_decision' END,
    CASE WHEN risk_tier = 'High' THEN 'rejected_tier' END,
    CASE WHEN CAST(loan_amount AS DOUBLE) > max_limit THEN 'over_limit' END,
    CASE WHEN CAST(interest_rate AS DOUBLE) < offered_rate THEN 'under_priced' END], lambda x: x IS NOT NULL) AS exceptions FROM p)
SELECT application_id, risk_tier, loan_amount, max_limit, interest_rate, offered_rate, exceptions FROM x WHERE len(exceptions) > 0"""


def application_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable application id 'APP-<yyyyMM of submission>-<request_id, 4+ digits>'."""
    req = feeds.distinct_requests(spark, tables_dir, "submitted_at")
    app_id = F.format_string("APP-%s-%04d", F.date_format("submitted_at", "yyyyMM"), F.col("request_id"))
    return req.select("request_id", app_id.alias("application_id"))


APPLICATION_IDS_SQL = """
SELECT DISTINCT request_id, 'APP-' || strftime(submitted_at, '%Y%m') || '-' || lpad(CAST(request_id AS VARCHAR), CAST(greatest(4, length(CAST(request_id AS VARCHAR))) AS INTEGER), '0') AS application_id
FROM underwriting_requests"""


def default_labels(spark: SparkSession, tables_dir: str, seed: int = 42, flip_share: float = 0.05) -> DataFrame:
    """Stand-in labels from the scorecard rule with ``flip_share`` of them flipped.
    A flip depends only on (seed, application_id) through a 64-bit hash, so partitioning
    and order change nothing."""
    cur = current_applications(
        spark, tables_dir, "past_due_days_max", "bureau_score", "number_of_existing_loans")
    score = scoring.risk_score("past_due_days_max", "bureau_score", "number_of_existing_loans")
    resolution = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("application_id")), F.lit(resolution))
    flip = (draw < int(round(flip_share * resolution))).cast("int")
    rule = scoring.label_rule(score)
    return cur.select("application_id", rule.alias("rule_label"), rule.bitwiseXOR(flip).alias("label"))
