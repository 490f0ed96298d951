"""Every job that has reference SQL returns exactly what that SQL returns in DuckDB,
on the small tables and on the odd tables (nulls, repeats, hot keys)."""

import os

import duckdb
import pytest

from riskline.plans import approx, customers, intake, modeling, portfolio, quality, scoring, star, warehouse
from tests.compare import diff
from tests.conftest import SALT

TABLES = ("loan_applications", "loan_defaults", "underwriting_requests", "dim_customers",
          "dim_credit_history", "fact_loan_applications")

SALTED = {"pseudonymize_ids", "anonymize_table", "build_dim_customers", "build_dim_credit_history",
          "build_fact_loan_applications", "attach_credit_keys", "etl_load_star", "flagship_portfolio_summary",
          "merge_star_incremental", "customer_history", "applicant_track_record"}

MODULES = (intake, star, scoring, portfolio, quality, warehouse, modeling, customers)
CASES = sorted(
    (name[:-4].lower(), module)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())
)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, module", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, scratch, scale, name, module):
    folder = os.path.join(data_dir, scale)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL").replace(":salt", f"'{SALT}'")
    kwargs = {"salt": SALT} if name in SALTED else {}
    if name in {"etl_load_star", "truncate_reload", "merge_star_incremental", "dashboard_refresh",
                "apply_default_reports"}:
        kwargs["target_dir"] = os.path.join(scratch, "target")
    got = job(spark, folder, **kwargs).collect()
    want = duck(folder).execute(sql).fetchall()
    assert diff(got, want) is None, diff(got, want)


def test_every_sql_job_is_covered():
    assert len(CASES) >= 50
    assert approx.ACCURACY >= 1000
