"""The merged star against its definition, with the feed arriving in pieces, out of order and twice."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from riskline import schemas
from riskline.operators import merging
from riskline.operators.star import SOURCE_COLUMNS, pseudonymised
from riskline.plans import reference_sql as q
from riskline.sources import buckets as bk
from riskline.sources import feeds
from riskline.streaming.merge import start_merge_star, stream_merge_star
from tests.compare import diff
from tests.conftest import SALT

# Facts without their keys and load time: each application's newest loadable version, and the
# given facts of all other applications.
MERGED_FACTS_SQL = q.APPS + """,
typed AS (SELECT application_id, """ + q.pseudonym("nik").replace(":salt", f"'{SALT}'") + """ AS customer_id,
    """ + q.money("loan_amount") + " AS loan_amount, " + q.money("interest_rate", "DECIMAL(5,2)") + """ AS interest_rate,
    loan_term_months, loan_purpose, application_date, CASE WHEN is_default = 1 THEN 'Default' ELSE 'Approved' END AS loan_status,
    is_default, bureau_score, total_debt, ingested_at, row_seq FROM apps WHERE income_annual IS NOT NULL),
newest AS (SELECT * FROM typed
  WHERE customer_id IS NOT NULL AND loan_amount IS NOT NULL AND interest_rate IS NOT NULL AND loan_term_months IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, row_seq DESC) = 1)
SELECT application_id, customer_id, loan_amount, interest_rate, loan_term_months, loan_purpose, application_date, loan_status, is_default
FROM newest
UNION ALL SELECT application_id, customer_id, loan_amount, interest_rate, loan_term_months, loan_purpose, application_date, loan_status, is_default
FROM fact_loan_applications WHERE application_id IS NULL OR application_id NOT IN (SELECT application_id FROM newest)"""


def expected(folder):
    con = duckdb.connect()
    for t in ("loan_applications", "fact_loan_applications"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(MERGED_FACTS_SQL).fetchall()


def without_keys(facts):
    return facts.drop("credit_history_id", "created_at").collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_merge_equals_newest_loadable_versions(spark, data_dir, scratch, scale):
    tables = os.path.join(data_dir, scale)
    facts = stream_merge_star(spark, tables, SALT, scratch, buckets=4)
    assert facts.dtypes == spark.createDataFrame([], schemas.FACT_LOAN_APPLICATIONS).dtypes
    assert diff(without_keys(facts), expected(tables)) is None
    assert diff(stream_merge_star(spark, tables, SALT, scratch).collect(), facts.collect()) is None


def test_new_keys_are_numbered_without_whole_applications(spark, data_dir, scratch, monkeypatch):
    numbered = []
    ordinal = merging.ordinal
    monkeypatch.setattr(merging, "ordinal", lambda rows, *a, **k: numbered.append(rows.columns) or ordinal(rows, *a, **k))
    stream_merge_star(spark, os.path.join(data_dir, "odd"), SALT, scratch, buckets=4)
    assert numbered and all("loan_amount" not in columns for columns in numbered)


def test_pieces_in_any_order_repeats_and_stops(spark, data_dir, scratch, monkeypatch):
    tables, inbox = os.path.join(data_dir, "odd"), os.path.join(scratch, "in")
    monkeypatch.setattr(bk, "MAX_PIECES", 2)
    store = bk.BucketStore(spark, os.path.join(scratch, "warehouse"), merging.TABLES)
    given = dict(zip(schemas.STAR_TABLES, feeds.star(spark, tables)))
    merging.take_over(store, given, 4)
    feed = feeds.applications(spark, tables)
    # The newest versions come first; the third piece repeats the first.
    parts = [feed.where("row_seq % 3 = 2"), feed.where("row_seq % 3 = 1"), feed.where("row_seq % 3 = 2"), feed.where("row_seq % 3 = 0")]
    commit = store.commit

    def fail(version):
        raise RuntimeError("stopped before the commit")

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(inbox, f"loan_applications-{i}.parquet"))
        if i == 1:
            store.commit = fail
            with pytest.raises(Exception, match="stopped before the commit"):
                start_merge_star(spark, inbox, store, os.path.join(scratch, "ck"), SALT)
            store.commit = commit
        start_merge_star(spark, inbox, store, os.path.join(scratch, "ck"), SALT)
    version = store.current()
    facts, credit, customers = (store.read(t, version) for t in (merging.FACTS, merging.CREDIT, merging.CUSTOMERS))
    assert diff(without_keys(facts.drop("held_since", "held_seq")), expected(tables)) is None

    merged = facts.where("held_seq IS NOT NULL")
    assert merged.where("credit_history_id IS NULL").count() == 0
    shared = facts.groupBy("credit_history_id").agg(F.count("*").alias("n"), F.count("held_seq").alias("merged"))
    assert shared.where("merged > 0 AND n > 1").count() == 0
    snapshot = ["bureau_score", "number_of_existing_loans", "past_due_days_max"]
    named = merged.select("credit_history_id", F.col("held_seq").alias("row_seq")).join(credit, "credit_history_id").select("row_seq", *snapshot)
    versions = feed.select("row_seq", *snapshot).distinct().join(merged.select(F.col("held_seq").alias("row_seq")), "row_seq")
    assert diff(named.collect(), versions.collect()) is None
    assert credit.groupBy("credit_history_id").count().where("count > 1").count() == 0

    added = customers.join(given["dim_customers"], "customer_id", "left_anti")
    assert added.count() == added.select("customer_id").distinct().count() > 0
    assert merged.join(customers, "customer_id", "left_anti").count() == 0
    rejected = store.read(merging.QUARANTINE, version)
    assert rejected.where(F.size("reasons") == 0).count() == 0 < rejected.count()


def test_a_batch_writes_only_its_buckets(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    stream_merge_star(spark, tables, SALT, scratch, buckets=16)
    store = bk.BucketStore(spark, os.path.join(scratch, "warehouse"), merging.TABLES)
    before = store.current()
    one = feeds.applications(spark, tables).where("nik IS NOT NULL AND income_annual > 0 AND loan_amount > 0").limit(1)
    one = one.withColumns({"ingested_at": F.expr("ingested_at + INTERVAL 900 DAYS"), "row_seq": F.lit(10**9).cast("long"), "loan_term_months": F.lit(12),
                           "interest_rate": F.lit(0.1), "nik": F.lit("1")}).select("application_id", *SOURCE_COLUMNS, "ingested_at")
    merging.merge_applications(store, pseudonymised(one, SALT), 10**6)
    after = store.current()
    assert len([key for key in after.pieces if key[0] == merging.FACTS and after.pieces[key] != before.pieces.get(key)]) == 1
    merging.merge_applications(store, pseudonymised(one, SALT), 10**6 + 1)   # the same version again
    assert store.current().pieces == after.pieces


def test_taking_over_a_star_reads_its_rows_once(spark, data_dir, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        read.add(1)
        return key

    given = dict(zip(schemas.STAR_TABLES, feeds.star(spark, os.path.join(data_dir, "odd"))))
    customers = given["dim_customers"]
    given["dim_customers"] = customers.withColumn("customer_id", counted("customer_id"))
    store = bk.BucketStore(spark, os.path.join(scratch, "warehouse"), merging.TABLES)
    version = merging.take_over(store, given, 4)
    assert read.value == customers.count() > 0
    assert diff(store.read(merging.CUSTOMERS, version).collect(), customers.collect()) is None


def test_buckets_without_rows_get_no_folder(spark, scratch):
    store = bk.BucketStore(spark, scratch, {"t": spark.range(0).schema})
    version = bk.Version(4)
    store.replace("t", version, spark.range(0).withColumn("bucket", F.lit(0)), range(4))
    assert store.read("t", version).count() == 0
    store.append("t", version, spark.range(6).withColumn("bucket", (F.col("id") % 2).cast("int")), range(4))
    assert sorted(b for (_, b), loads in version.pieces.items() if loads) == [0, 1]
    assert sorted(r.id for r in store.read("t", version).collect()) == [*range(6)]
