"""Merge received applications into a star that is kept in buckets.

Facts lie in buckets by application, so that no customer can fill one, and remember which
version of the application they hold.  Merging rows therefore reads and writes only the
buckets of their applications; the same rows again, or older ones, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from riskline import schemas
from riskline.operators import loading
from riskline.operators.intake import current_versions
from riskline.operators.ordering import ordinal
from riskline.session import size_shuffles, work_root
from riskline.sources.buckets import BucketStore, Version

FACTS, CUSTOMERS, CREDIT, QUARANTINE = "fact_loan_applications", "dim_customers", "dim_credit_history", "quarantine"
# The version that a fact holds; null for facts that were there before the first merge.
_HELD = StructType().add("held_since", TimestampNTZType()).add("held_seq", LongType())
TABLES = {
    FACTS: StructType([*schemas.FACT_LOAN_APPLICATIONS.fields, *_HELD.fields]),
    CUSTOMERS: schemas.DIM_CUSTOMERS,
    CREDIT: schemas.DIM_CREDIT_HISTORY,
    QUARANTINE: schemas.QUARANTINE,
}
_BUCKET_KEYS = {FACTS: "application_id", CUSTOMERS: "customer_id", CREDIT: "credit_history_id"}


def take_over(store: BucketStore, tables: dict[str, DataFrame], buckets: int) -> Version:
    """Commit an existing star as the first version of an empty store."""
    version = Version(buckets)
    for table, key in _BUCKET_KEYS.items():
        rows = tables[table]
        if table == FACTS:
            rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in _HELD.fields})
        rows = rows.withColumn("bucket", store.bucket_of(F.col(key), buckets))
        store.replace(table, version, rows, range(buckets))
    # Facts may name credit rows that do not exist; a new key must not meet those either.
    keys = tables[CREDIT].select("credit_history_id").unionByName(tables[FACTS].select("credit_history_id"))
    version.notes = {"last_credit_key": keys.agg(F.max("credit_history_id")).first()[0] or 0, "last_batch": -1}
    store.commit(version)
    return version


def _buckets_of(rows: DataFrame) -> list[int]:
    return [row.bucket for row in rows.select("bucket").distinct().collect()]


def merge_applications(store: BucketStore, received: DataFrame, batch_id: int) -> None:
    """Merge pseudonymised application versions, in any order, as batch ``batch_id``.

    An application's newest loadable version replaces all its facts and gets a credit row
    of its own.  Customers not yet known are added; versions that cannot be loaded go to
    quarantine with their reasons and replace nothing.  A batch that was committed before
    is left out, so that a stream may repeat its last one after a stop.
    """
    version = store.current()
    if version is None:
        raise ValueError("merge into an existing star: take one over first")
    if batch_id <= version.notes["last_batch"]:
        return
    work_root(store.spark)
    rows = loading.checked(received).persist()
    try:
        count, newest, rejected = rows.agg(
            F.count("*"), F.max("ingested_at"), F.count_if(F.size("reasons") > 0)).first()
        for session in (store.spark, received.sparkSession):   # a stream's batches have their own
            size_shuffles(session, count)
        loadable = rows.where(F.size("reasons") == 0)
        load_time = F.lit(newest).cast("timestamp_ntz")
        _merge_facts(store, version, loadable, load_time)
        _add_customers(store, version, rows, load_time)
        if rejected:
            reasons = rows.where(F.size("reasons") > 0).select("row_seq", "application_id", "reasons").distinct()
            store.append(QUARANTINE, version, reasons.withColumn("bucket", F.lit(0)), [0])
    finally:
        rows.unpersist()
    version.notes["last_batch"] = batch_id
    store.commit(version)


def _merge_facts(store: BucketStore, version: Version, loadable: DataFrame, load_time) -> None:
    # Which applications are new, and their keys, is found on three columns.  Whole versions
    # are then shuffled only once, by application.
    newest = current_versions(loadable, "row_seq", "ingested_at")
    newest = newest.withColumn("bucket", store.bucket_of(F.col("application_id"), version.buckets)).checkpoint(eager=True)
    known = store.read(FACTS, version, _buckets_of(newest)).groupBy("application_id").agg(
        F.max(F.struct(*_HELD.names)).alias("_held"))
    newer = F.col("_held").isNull() | (F.struct("ingested_at", "row_seq") > F.col("_held"))
    fresh = newest.join(known, "application_id", "left").where(newer).drop("_held").checkpoint(eager=True)
    touched = {row["bucket"]: row["count"] for row in fresh.groupBy("bucket").count().collect()}
    if not touched:
        return

    last_key = version.notes["last_credit_key"]
    keys = ordinal(fresh, ["row_seq"], name="_place", materialize=False).select(
        "application_id", "bucket", (F.col("_place") + last_key).alias("credit_history_id"))
    versions = current_versions(loadable, *[c for c in loadable.columns if c not in ("application_id", "reasons")])
    keyed = versions.join(keys, "application_id").withColumns({
        "held_since": F.col("ingested_at"), "held_seq": F.col("row_seq")}).checkpoint(eager=True)
    replaced = keyed.select("application_id")
    kept = store.read(FACTS, version, touched).join(replaced, "application_id", "left_anti")
    kept = kept.withColumn("bucket", store.bucket_of(F.col("application_id"), version.buckets))
    store.replace(FACTS, version, kept.unionByName(loading.fact_table(keyed, load_time, *_HELD.names, "bucket")), touched)
    store.append(CREDIT, version, loading.credit_table(keyed, load_time, "bucket"), touched)
    version.notes["last_credit_key"] = last_key + sum(touched.values())


def _add_customers(store: BucketStore, version: Version, received: DataFrame, load_time) -> None:
    arrived = loading.new_customers(received, load_time).withColumn(
        "bucket", store.bucket_of(F.col("customer_id"), version.buckets)).checkpoint(eager=True)
    buckets = _buckets_of(arrived)
    known = store.read(CUSTOMERS, version, buckets).select("customer_id")
    if buckets:
        store.append(CUSTOMERS, version, arrived.join(known, "customer_id", "left_anti"), buckets)
