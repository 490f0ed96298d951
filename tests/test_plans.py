"""Physical plans: native expressions only, no shuffle where none is needed, and
filters and column pruning reaching the Parquet scan."""

import os

from riskline.plans import intake, portfolio, scoring


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_underwrite_is_one_narrow_native_stage(spark, data_dir):
    from riskline.operators.underwriting import underwrite_requests
    from riskline.sources import feeds
    p = plan(underwrite_requests(feeds.requests(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_privacy_masks_are_native(spark, data_dir):
    for job in (intake.mask_names, intake.mask_emails):
        p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
        assert "Python" not in p and "ArrowEval" not in p


def test_scans_read_only_needed_columns(spark, data_dir):
    p = plan(scoring.application_ids(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "applicant_name" not in scan
    kpis = plan(portfolio.portfolio_kpis(spark, os.path.join(data_dir, "sf0.001")))
    assert "loan_purpose" not in kpis and "employment_type" not in kpis


def test_no_python_evaluation_in_any_reference_job(spark, data_dir, scratch):
    from tests.conftest import SALT
    from tests.test_reference_sql import CASES, SALTED
    folder = os.path.join(data_dir, "sf0.001")
    writers = {"etl_load_star", "truncate_reload", "merge_star_incremental", "dashboard_refresh"}
    for name, module in CASES:
        kwargs = {"salt": SALT} if name in SALTED else {}
        if name in writers:
            kwargs["target_dir"] = os.path.join(scratch, name)
        p = plan(getattr(module, name)(spark, folder, **kwargs))
        assert "Python" not in p and "ArrowEval" not in p, name


def test_null_filters_reach_the_scan(spark, data_dir):
    p = plan(portfolio.score_distribution(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line]
    credit = [line for line in scans if "dim_credit_history" in line][0]
    fact = [line for line in scans if "fact_loan_applications" in line][0]
    assert "PushedFilters: [IsNotNull(bureau_score), IsNotNull(credit_history_id)]" in credit
    assert "FileScan parquet [customer_id#" in fact and "loan_amount" not in fact


def test_current_versions_take_one_scan_and_one_shuffle(spark, data_dir):
    from riskline.plans import star
    from tests.conftest import SALT
    folder = os.path.join(data_dir, "sf0.001")
    for df in (star.build_fact_loan_applications(spark, folder, SALT), scoring.underwrite_applications(spark, folder)):
        p = plan(df)
        assert p.count("FileScan parquet") == 1 and p.count("Exchange hashpartitioning") == 1
