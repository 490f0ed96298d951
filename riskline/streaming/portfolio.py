"""Streaming portfolio reports: KPIs over arriving facts, cohort originations over
a feed with late and corrected versions, and vintage curves over default reports.

Corrections change rows already counted, which a plain streaming aggregate cannot retract.
The cohort stream therefore keeps, per application, the short list of its versions in the
state store (a native update-mode aggregate; rows are tagged with their micro-batch
timestamp).  For every application touched by a micro-batch, the version counted now and
the one counted before that batch give exact signed deltas (-1 / +1), which are folded into
a small totals table per cohort.  The work per batch grows with the batch and not with the
history, and money deltas are summed as decimals so that a retraction cancels exactly.
Totals record the last batch they include, so a replayed batch is not applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators import portfolio as pf
from riskline.operators import views
from riskline.operators.intake import current_versions
from riskline.session import job_dir, work_root
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore
from riskline.streaming.common import feed_stream, finish, publish_batch, use_rocksdb_state, with_trigger

EXACT = "decimal(38,10)"


# ---------------------------------------------------------------- portfolio KPIs
def start_portfolio_kpis(spark: SparkSession, tables_dir: str, fact_source: str, store: TableStore,
                         checkpoint: str, refresh: str | None = "60 seconds",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Facts stream in; the dimensions are read as tables.  The running aggregate holds
    one row of state, so late facts simply count and no watermark is needed."""
    customers, credit, _ = feeds.star(spark, tables_dir)
    facts = feed_stream(spark, fact_source, "fact_loan_applications", max_files_per_trigger)
    view = views.portfolio_view(customers, credit, facts)
    totals = view.agg(
        F.count("*").alias("applications"),
        F.sum(F.when(F.col("is_default") == 1, 1).otherwise(0)).alias("_defaults"),
        F.sum(F.col("loan_amount").cast("decimal(38,2)")).alias("_amount"),
        F.count("loan_amount").alias("_amounts"),
    )
    report = totals.select(
        "applications",
        F.when(F.col("applications") == 0, F.lit(0.0))
        .otherwise(F.col("_defaults").cast("double") * 100.0 / F.col("applications")).alias("npl_rate_pct"),
        F.when(F.col("applications") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("_amount").cast("double"), F.col("_amounts").cast("double")))
        .alias("avg_loan_amount"),
    )
    writer = (report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_batch(store, "portfolio_kpis")))
    return finish(with_trigger(writer, refresh).start(), refresh)


def stream_portfolio_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the facts available now and return the current KPI row."""
    base = work_dir or job_dir(spark, "stream_portfolio_kpis", tables_dir)
    store = TableStore(spark, f"{base}/result")
    start_portfolio_kpis(spark, tables_dir, tables_dir, store, f"{base}/checkpoint", None, max_files_per_trigger)
    result = store.read("portfolio_kpis")
    if result is None:  # no fact ever arrived
        return pf.kpis(views.portfolio_view(*feeds.star(spark, tables_dir)).limit(0))
    return result


# ---------------------------------------------------------------- shared delta logic
def _versions_by(df: DataFrame, key: str, fields: dict) -> DataFrame:
    """Per key, the set of its version records, each tagged with the timestamp of the
    micro-batch it arrived in (``current_timestamp`` is constant within a batch and
    recorded in the offset log, so a replayed batch gets the same tag), and as ``now``
    the tag of the batch at hand.  Exact copies arriving in one batch are one entry."""
    tagged = df.select(key, F.struct(F.current_timestamp().alias("t"),
                                     *[c.alias(n) for n, c in fields.items()]).alias("_version"))
    return tagged.groupBy(key).agg(F.collect_set("_version").alias("versions")).withColumn("now", F.current_timestamp())


def _changes(updated: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """(sign, version fields) rows: +1 for the version counted after this batch and -1
    for the one counted before it, for every key in ``updated`` whose counted version
    changed.  Versions of earlier batches are those with another tag, be it a later one:
    clocks are set back at times."""

    def ranked(v):
        return F.struct(*[v[c].alias(c) for c in order + payload])

    new = F.array_max(F.transform("versions", ranked))
    old = F.array_max(F.transform(F.filter("versions", lambda v: v["t"] != F.col("now")), ranked))
    same = F.struct(*[old[c] for c in order]) == F.struct(*[new[c] for c in order])
    moves = F.array(
        F.struct(F.lit(1).alias("sign"), new.alias("v")),
        F.struct(F.lit(-1).alias("sign"), old.alias("v")),
    )
    changed = updated.select(F.when(old.isNull() | ~same, moves).alias("moves"))
    return changed.select(F.explode("moves").alias("m")).where(F.col("m.v").isNotNull()).select(
        "m.sign", *[F.col(f"m.v.{c}").alias(c) for c in payload])


def _fold(store: TableStore, batch_id: int, deltas: DataFrame, keys: list[str], sums: dict,
          report) -> None:
    """Add this batch's deltas to the stored totals and publish totals, progress and
    the report together.  A batch at or below the recorded progress is skipped.  The
    totals hold one row per cohort, so rereading them each batch costs little."""
    spark = deltas.sparkSession
    progress = store.read("progress")
    if progress is not None and progress.first()["batch_id"] >= batch_id:
        return
    batch_sums = deltas.groupBy(*keys).agg(*[expr.alias(n) for n, expr in sums.items()])
    previous = store.read("totals")
    merged = batch_sums if previous is None else previous.unionByName(batch_sums)
    totals = merged.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums])
    done = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    store.publish([("totals", totals), ("progress", done), ("report", report(store, totals))])


# ---------------------------------------------------------------- cohort originations
def _cohort_sums() -> dict:
    return {
        "loans": F.sum("sign"),
        "exposure": F.sum(F.col("sign") * F.col("amount").cast(EXACT)),
        "amounts": F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)),
        "defaults": F.sum(F.col("sign") * F.col("dflt")),
    }


def _cohort_report(store: TableStore, totals: DataFrame) -> DataFrame:
    return totals.where(F.col("loans") > 0).select(
        "cohort_month",
        F.col("loans").cast("long").alias("loans"),
        F.when(F.col("amounts") > 0, F.col("exposure").cast("double")).alias("exposure"),
        F.col("defaults").cast("long").alias("defaults"),
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
    )


def start_cohort_originations(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                              refresh: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    feed = feed_stream(spark, source, "loan_applications", max_files_per_trigger)
    # A row sent again in a later batch must not enter its application's state once more.
    versions = _versions_by(feed.dropDuplicates(["row_seq"]), "application_id", {
        "ing": F.col("ingested_at"), "seq": F.col("row_seq"),
        "cohort_month": F.trunc("application_date", "month"), "amount": F.col("loan_amount"),
        "dflt": F.when(F.col("is_default") == 1, 1).otherwise(0),
    })

    def sink(updated: DataFrame, batch_id: int) -> None:
        updated.persist()
        try:
            deltas = _changes(updated, ["ing", "seq"], ["cohort_month", "amount", "dflt"])
            _fold(store, batch_id, deltas, ["cohort_month"], _cohort_sums(), _cohort_report)
        finally:
            updated.unpersist()

    writer = (versions.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return finish(with_trigger(writer, refresh).start(), refresh)


def stream_cohort_originations(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the application feed available now; return the cohort report."""
    base = work_dir or job_dir(spark, "stream_cohort_originations", tables_dir)
    store = TableStore(spark, f"{base}/result")
    start_cohort_originations(spark, tables_dir, store, f"{base}/checkpoint", None, max_files_per_trigger)
    report = store.read("report")
    if report is None:
        return pf.cohort_originations(feeds.applications(spark, tables_dir).limit(0))
    return report


# ---------------------------------------------------------------- vintage curve
def start_vintage_curve(spark: SparkSession, applications: Callable[[], DataFrame], source: str, store: TableStore,
                        checkpoint: str, max_mob: int = 4, refresh: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Default reports stream in and are kept, whether or not their application is known
    yet: (application_id, default_date) in one folder per micro-batch, which a replayed
    batch overwrites.  The curves are computed from all kept reports and the current
    ``applications()``: after every micro-batch when the stream runs continuously, and
    once at the end of a run that processes what is available."""
    kept = f"{store.root}/reports"

    def publish() -> None:
        try:
            reports = spark.read.parquet(f"{kept}/*").distinct()
        except AnalysisException:  # no report has arrived yet
            reports = spark.createDataFrame([], "application_id string, default_date date")
        current = applications()
        store.publish([("report", pf.vintage_curve(current, pf.default_mob(reports, current), max_mob))])

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("application_id", "default_date").distinct()
        arrived.write.mode("overwrite").parquet(f"{kept}/{batch_id:012d}")
        if refresh is not None:
            publish()

    reports = feed_stream(spark, source, "loan_defaults", max_files_per_trigger)
    writer = reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    query = finish(with_trigger(writer, refresh).start(), refresh)
    if refresh is None:
        publish()
    return query


def stream_vintage_curve(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_mob: int = 4, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the default reports available now; return the vintage curves."""
    base = work_dir or job_dir(spark, "stream_vintage_curve", tables_dir)

    def applications() -> DataFrame:
        work_root(spark)
        return current_versions(feeds.applications(spark, tables_dir), "application_date").checkpoint(eager=True)

    store = TableStore(spark, f"{base}/result")
    start_vintage_curve(spark, applications, tables_dir, store, f"{base}/checkpoint", max_mob, None,
                        max_files_per_trigger)
    return store.read("report")
