"""Loading invariants: reruns are identical, failed loads write nothing, merges are
idempotent, and no raw personal data reaches the warehouse."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskline import schemas
from riskline.operators import loading
from riskline.plans import quality, warehouse
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore
from tests.conftest import SALT


def snapshot(store, table):
    return sorted((tuple(r) for r in store.read(table).collect()), key=repr)


def test_etl_rerun_writes_identical_tables(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "wh")
    first = {r["table_name"]: r["row_count"] for r in warehouse.etl_load_star(spark, folder, SALT, target).collect()}
    store = TableStore(spark, target)
    before = {t: snapshot(store, t) for t in warehouse.LOAD_TABLES}
    second = {r["table_name"]: r["row_count"] for r in warehouse.etl_load_star(spark, folder, SALT, target).collect()}
    assert first == second
    assert before == {t: snapshot(store, t) for t in warehouse.LOAD_TABLES}
    keys = [r[0] for r in store.read("dim_credit_history").select("credit_history_id").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_etl_writes_no_raw_personal_data(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    target = os.path.join(scratch, "wh")
    warehouse.etl_load_star(spark, folder, SALT, target)
    store = TableStore(spark, target)
    from riskline.operators.quality import pii_leaks
    from riskline.sources import feeds
    tables = {t: store.read(t) for t in ("dim_customers", "dim_credit_history", "fact_loan_applications")}
    leaks = pii_leaks(feeds.applications(spark, folder), tables).where(F.col("leaked_values") > 0)
    assert leaks.count() == 0
    for t, df in tables.items():
        assert not {"nik", "name", "email"} & set(df.columns)


def test_etl_requires_a_salt(spark, data_dir, scratch, monkeypatch):
    monkeypatch.delenv("RISKLINE_SALT", raising=False)
    with pytest.raises(ValueError):
        warehouse.etl_load_star(spark, os.path.join(data_dir, "sf0.001"), None, os.path.join(scratch, "wh"))


def test_reload_is_all_or_nothing(spark, data_dir, scratch):
    target = os.path.join(scratch, "reload")
    clean = os.path.join(scratch, "clean")
    # A clean load: the star written by the ETL job.
    warehouse.etl_load_star(spark, os.path.join(data_dir, "sf0.001"), SALT, os.path.join(scratch, "wh"))
    src = TableStore(spark, os.path.join(scratch, "wh"))
    os.makedirs(clean)
    for t in ("dim_customers", "dim_credit_history", "fact_loan_applications"):
        src.read(t).write.parquet(os.path.join(clean, f"{t}.parquet"))
    ok = {r["table_name"]: r for r in warehouse.truncate_reload(spark, clean, target).collect()}
    assert all(r["loaded"] and r["violations"] == 0 for r in ok.values())
    store = TableStore(spark, target)
    loaded = {t: snapshot(store, t) for t in ok}
    # The given tables repeat keys: nothing is written and the clean load stays.
    bad = {r["table_name"]: r for r in warehouse.truncate_reload(spark, os.path.join(data_dir, "sf0.001"), target).collect()}
    assert not any(r["loaded"] for r in bad.values())
    assert sum(r["violations"] for r in bad.values()) > 0
    assert {t: r["row_count"] for t, r in bad.items()} == {t: r["row_count"] for t, r in ok.items()}
    assert loaded == {t: snapshot(store, t) for t in ok}
    again = {r["table_name"]: tuple(r) for r in warehouse.truncate_reload(spark, clean, target).collect()}
    assert again == {t: tuple(r) for t, r in ok.items()}


def application(seq, app, amount, day=dt.datetime(2025, 1, 1), nik="1234567890123456", job="Full-time"):
    """A made-up application of the feed."""
    return (seq, app, nik, "Test Person", None, 30, 1e8, job, "Rent", 700, 1, 0.0, 0, amount, 0.1, 12,
            "Personal", 0, dt.date(2025, 1, 1), "web", day)


def write_feed(spark, folder, rows):
    os.makedirs(folder)
    spark.createDataFrame(rows, schemas.LOAN_APPLICATIONS).write.parquet(os.path.join(folder, "loan_applications.parquet"))
    for table in schemas.STAR_TABLES:
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_merge_twice_equals_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    target = os.path.join(scratch, "merge")
    store = TableStore(spark, target)
    once = sorted((tuple(r) for r in warehouse.merge_star_incremental(spark, folder, SALT, target).collect()), key=repr)
    tables = {t: snapshot(store, t) for t in schemas.STAR_TABLES}
    twice = sorted((tuple(r) for r in warehouse.merge_star_incremental(spark, folder, SALT, target).collect()), key=repr)
    assert once == twice
    assert tables == {t: snapshot(store, t) for t in schemas.STAR_TABLES}


def test_merge_joins_whole_applications_once(spark, data_dir):
    base = dict(zip(schemas.STAR_TABLES, feeds.star(spark, os.path.join(data_dir, "odd"))))
    current = warehouse.current_for_load(spark, os.path.join(data_dir, "odd"), SALT)
    tables = dict(loading.merge_star(base, current, warehouse.load_time_of(current)))
    for name in ("dim_credit_history", "fact_loan_applications"):
        plan = tables[name]._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1   # leaves out replaced rows; keys are known by then


def test_merge_into_a_loaded_warehouse(spark, scratch):
    target = os.path.join(scratch, "wh")
    first = write_feed(spark, os.path.join(scratch, "first"), [application(1, "A", 10.0), application(2, "B", 20.0)])
    warehouse.etl_load_star(spark, first, SALT, target)
    later = dt.datetime(2025, 2, 1)
    second = write_feed(spark, os.path.join(scratch, "second"), [
        application(3, "B", 21.0, later), application(4, "C", 30.0, later, nik="6543210987654321")])
    got = {r["application_id"]: (r["origin"], float(r["loan_amount"]))
           for r in warehouse.merge_star_incremental(spark, second, SALT, target).collect()}
    assert got == {"A": ("existing", 10.0), "B": ("feed", 21.0), "C": ("feed", 30.0)}
    store = TableStore(spark, target)
    facts = {r["application_id"]: r for r in store.read("fact_loan_applications").collect()}
    assert {a: r["credit_history_id"] for a, r in facts.items()} == {"A": 1, "B": 2, "C": 3}
    assert facts["B"]["loan_purpose"] == "Personal" and facts["B"]["customer_id"] == facts["A"]["customer_id"]
    assert sorted(r[0] for r in store.read("dim_credit_history").select("credit_history_id").collect()) == [1, 2, 3]
    assert store.read("dim_customers").count() == 2


def test_dashboard_tables_equal_their_queries(spark, data_dir, scratch):
    from riskline.plans import portfolio
    folder = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "dash")
    warehouse.dashboard_refresh(spark, folder, target)
    store = TableStore(spark, target)
    assert sorted(tuple(r) for r in store.read("score_distribution").collect()) == \
        sorted(tuple(r) for r in portfolio.score_distribution(spark, folder).collect())
    assert store.read("portfolio_kpis").collect() == portfolio.portfolio_kpis(spark, folder).collect()


def test_integrity_report_flags_dirty_star(spark, data_dir):
    rows = quality.star_integrity_report(spark, os.path.join(data_dir, "odd")).collect()
    assert {r["table_name"] for r in rows} == {"dim_customers", "dim_credit_history", "fact_loan_applications"}
    assert all(r["ok"] == (r["constraint_violations"] == 0 and r["orphan_rows"] == 0) for r in rows)


def test_create_warehouse_leaves_existing_load_alone(spark, data_dir, scratch):
    target = os.path.join(scratch, "wh")
    assert warehouse.create_warehouse(spark, target) is True
    store = TableStore(spark, target)
    assert store.read("fact_loan_applications").count() == 0
    assert store.read("dim_customers").schema["income_annual"].dataType.simpleString() == "decimal(15,2)"
    warehouse.etl_load_star(spark, os.path.join(data_dir, "sf0.001"), SALT, target)
    assert warehouse.create_warehouse(spark, target) is False
    assert store.read("fact_loan_applications").count() > 0


def test_rows_that_break_a_rule_are_quarantined_and_the_rest_loads(spark, scratch):
    rows = [application(1, "A", 10.0), application(2, "B", 20.0, job="x" * 51), application(3, "C", None)]
    undated = list(application(4, "D", 40.0))
    undated[18] = None
    folder = write_feed(spark, os.path.join(scratch, "feed"), [*rows, tuple(undated)])
    target = os.path.join(scratch, "wh")
    warehouse.etl_load_star(spark, folder, SALT, target)
    store = TableStore(spark, target)
    assert [r["application_id"] for r in store.read("fact_loan_applications").collect()] == ["A"]
    assert {r["application_id"]: r["reasons"] for r in store.read("quarantine").collect()} == {
        "B": ["employment_type_too_long"], "C": ["loan_amount_missing"], "D": ["application_date_missing"]}


def test_load_of_an_invalid_star_is_not_committed(spark, scratch):
    folder = write_feed(spark, os.path.join(scratch, "feed"), [application(1, "A", 10.0)])
    target = os.path.join(scratch, "wh")
    warehouse.etl_load_star(spark, folder, SALT, target)
    store = TableStore(spark, target)
    before = store.current_load()
    current = warehouse.current_for_load(spark, folder, SALT)
    load = loading.split_star(current, warehouse.load_time_of(current))
    load.customers = load.customers.unionByName(load.customers)
    with pytest.raises(ValueError, match="unique"):
        warehouse.publish_validated(store, load)
    assert store.current_load() == before


def test_checked_applications_load_the_same_without_a_second_check(spark, data_dir, monkeypatch):
    current = warehouse.current_for_load(spark, os.path.join(data_dir, "odd"), SALT)
    load_time = warehouse.load_time_of(current)
    plain = loading.split_star(current, load_time)
    marked = loading.checked(current)
    monkeypatch.setattr(loading, "quarantine_reasons", lambda: pytest.fail("checked again"))
    for (name, want), (_, got) in zip(plain.tables(), loading.split_star(marked, load_time).tables()):
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_keys_are_given_to_rows_without_customer_details(spark, data_dir):
    current = warehouse.current_for_load(spark, os.path.join(data_dir, "odd"), SALT)
    (keyed,) = loading.split_star(current, warehouse.load_time_of(current)).cached
    assert not {"age", "employment_type", "housing_status", "reasons"} & set(keyed.columns)
