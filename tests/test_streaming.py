"""Streams equal their batch forms, across a stop and restart, with the feed split into
several files that arrive one trigger at a time."""

import os

import pytest
from pyspark.sql import functions as F

from riskline.plans import portfolio, scoring, warehouse
from riskline.sources import feeds
from riskline.streaming.common import feed_stream
from riskline.streaming import portfolio as sp
from riskline.streaming import star as ss
from riskline.streaming import underwrite as su
from tests.compare import diff
from tests.conftest import SALT


def split_feed(spark, source_dir, table, target_dir, order_by, parts=3):
    """Write ``table`` as ``parts`` files in ``order_by`` order; return their paths."""
    df = feeds.read_table(spark, source_dir, table)
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order_by)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(target_dir, f"chunk{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(path, folder, table, n):
    """Move the one data file of ``path`` into ``folder`` as ``<table>-<n>.parquet``."""
    data = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(path, data), os.path.join(folder, f"{table}-{n:03d}.parquet"))


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def test_stream_underwrite_restart(spark, tables, scratch):
    chunks = split_feed(spark, tables, "underwriting_requests", scratch, ["request_id", "submitted_at"])
    inbox, out, ck = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    arrive(chunks[0], inbox, "underwriting_requests", 0)
    su.start_underwrite(spark, inbox, out, ck, max_files_per_trigger=1)
    for i, c in enumerate(chunks[1:], 1):
        arrive(c, inbox, "underwriting_requests", i)
    su.start_underwrite(spark, inbox, out, ck, max_files_per_trigger=1)   # restart
    su.start_underwrite(spark, inbox, out, ck, max_files_per_trigger=1)   # nothing new
    got = spark.read.schema(su.ASSESSMENT).parquet(out).collect()
    want = scoring.underwrite(spark, tables).collect()
    assert diff(got, want) is None


def test_stream_cohort_originations_with_corrections(spark, tables, scratch):
    chunks = split_feed(spark, tables, "loan_applications", scratch, ["ingested_at", "row_seq"])
    inbox = os.path.join(scratch, "in")
    store = sp.TableStore(spark, os.path.join(scratch, "result"))
    ck = os.path.join(scratch, "ck")
    for i, c in enumerate(chunks):
        arrive(c, inbox, "loan_applications", i)
        sp.start_cohort_originations(spark, inbox, store, ck, max_files_per_trigger=1)
    got = store.read("report").collect()
    want = portfolio.cohort_originations(spark, tables).collect()
    assert diff(got, want) is None


def test_stream_vintage_with_late_and_repeated_reports(spark, tables, scratch):
    from riskline.operators.intake import current_versions
    chunks = split_feed(spark, tables, "loan_defaults", scratch, ["reported_at", "application_id"])
    inbox = os.path.join(scratch, "in")
    store = sp.TableStore(spark, os.path.join(scratch, "result"))
    current = current_versions(feeds.applications(spark, tables))
    ck = os.path.join(scratch, "ck")
    for i, c in enumerate(chunks):
        arrive(c, inbox, "loan_defaults", i)
        sp.start_vintage_curve(spark, lambda: current, inbox, store, ck, max_files_per_trigger=1)
    got = store.read("report").collect()
    want = portfolio.vintage_curve(spark, tables).collect()
    assert diff(got, want) is None


def test_stream_kpis_restart(spark, tables, scratch):
    chunks = split_feed(spark, tables, "fact_loan_applications", scratch, ["application_id", "created_at"])
    inbox = os.path.join(scratch, "in")
    store = sp.TableStore(spark, os.path.join(scratch, "result"))
    ck = os.path.join(scratch, "ck")
    for i, c in enumerate(chunks):
        arrive(c, inbox, "fact_loan_applications", i)
        sp.start_portfolio_kpis(spark, tables, inbox, store, ck, refresh=None, max_files_per_trigger=1)
    got = store.read("portfolio_kpis").collect()
    want = portfolio.portfolio_kpis(spark, tables).collect()
    assert diff(got, want) is None


def test_changes_when_the_clock_was_set_back(spark):
    rows = spark.sql("""SELECT timestamp'2026-01-01 10:00:00' AS now, array(
        named_struct('t', timestamp'2026-01-01 11:00:00', 'seq', 1, 'amount', 10),
        named_struct('t', timestamp'2026-01-01 10:00:00', 'seq', 2, 'amount', 20)) AS versions""")
    assert sorted(tuple(r) for r in sp._changes(rows, ["seq"], ["amount"]).collect()) == [(-1, 10), (1, 20)]


def test_stream_load_star_matches_batch_counts(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    chunks = split_feed(spark, tables, "loan_applications", scratch, ["ingested_at", "row_seq"], parts=2)
    inbox = os.path.join(scratch, "in")
    store = sp.TableStore(spark, os.path.join(scratch, "wh"))
    for i, c in enumerate(chunks):
        arrive(c, inbox, "loan_applications", i)
        ss.start_load_star(spark, inbox, store, os.path.join(scratch, "log"), os.path.join(scratch, "ck"), SALT,
                           max_files_per_trigger=1)
    got = sorted(tuple(r) for r in store.row_counts(warehouse.LOAD_TABLES).collect())
    want = sorted(tuple(r) for r in warehouse.etl_load_star(spark, tables, SALT, os.path.join(scratch, "b")).collect())
    assert got == want


def test_stream_load_star_job_logs_batches_then_publishes_once(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in ss.stream_load_star(spark, tables, SALT, os.path.join(scratch, "job"),
                                                       max_files_per_trigger=1).collect())
    again = sorted(tuple(r) for r in ss.stream_load_star(spark, tables, SALT, os.path.join(scratch, "job")).collect())
    want = sorted(tuple(r) for r in warehouse.etl_load_star(spark, tables, SALT, os.path.join(scratch, "b")).collect())
    assert got == want and again == want


def test_stream_reads_tables_stored_as_folders(spark, tables, scratch):
    source = os.path.join(scratch, "in")
    requests = spark.read.parquet(f"{tables}/underwriting_requests.parquet")
    requests.repartition(3).write.parquet(f"{source}/underwriting_requests.parquet")
    read = feed_stream(spark, source, "underwriting_requests").writeStream.format("memory").queryName("from_folder")
    read.option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table("from_folder").count() == requests.count()


def test_stream_vintage_counts_reports_that_precede_their_application(spark, tables, scratch):
    half, whole, work = (os.path.join(scratch, name) for name in ("half", "whole", "work"))
    for folder, share in ((half, F.col("row_seq") % 2 == 0), (whole, F.lit(True))):
        feeds.applications(spark, tables).where(share).write.parquet(os.path.join(folder, "loan_applications.parquet"))
    for folder in (half, whole):
        feeds.defaults(spark, tables).coalesce(1).write.parquet(os.path.join(folder, "loan_defaults.parquet"))
    store = sp.TableStore(spark, work)
    for folder in (half, whole):
        known = feeds.applications(spark, folder)
        sp.start_vintage_curve(spark, lambda: sp.current_versions(known, "application_date"), half, store,
                               os.path.join(scratch, "ck"))
        assert diff(store.read("report").collect(), portfolio.vintage_curve(spark, folder).collect()) is None


def test_stream_star_log_holds_no_personal_data(spark, tables, scratch):
    ss.stream_load_star(spark, tables, SALT, work_dir=scratch)
    assert not {"nik", "name", "email"} & set(spark.read.parquet(os.path.join(scratch, "log", "*")).columns)
