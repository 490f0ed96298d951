"""Keep the star schema loaded from the application feed read as a stream.

Each micro-batch appends its rows, pseudonymised, to a landing log (one folder per batch
id, so a replayed batch overwrites itself instead of duplicating).  The star is rebuilt from
the log with the batch job's own logic (latest version per application, quarantine,
pseudonymised dimensions and facts) and published all-or-nothing: after every
micro-batch when the stream runs continuously, and once at the end when a run processes
what is available and stops.  Progress lives in the checkpoint, so a restart resumes
after the last committed batch, and the end-of-run rebuild also repairs a run that
stopped between logging and publishing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline.operators import loading, star
from riskline.operators.intake import current_versions
from riskline.plans.warehouse import LOAD_TABLES, load_time_of, publish_validated
from riskline.session import job_dir, resolve_salt, size_shuffles, work_root
from riskline.sources.warehouse import TableStore
from riskline.streaming.common import feed_stream, finish, with_trigger


def rebuild_star(spark: SparkSession, log_dir: str) -> loading.StarLoad:
    columns = ["customer_id" if c == "nik" else c for c in star.SOURCE_COLUMNS]
    logged = spark.read.parquet(f"{log_dir}/*")
    work_root(spark)
    size_shuffles(spark, logged.count())
    current = loading.checked(current_versions(logged, *columns, "ingested_at")).checkpoint(eager=True)
    return loading.split_star(current, load_time_of(current))


def start_load_star(spark: SparkSession, source: str, store: TableStore, log_dir: str, checkpoint: str,
                    salt: str | None = None, refresh: str | None = None,
                    max_files_per_trigger: int | None = None,
                    rebuild_each_batch: bool = True) -> StreamingQuery:
    salt = resolve_salt(salt)
    feed = feed_stream(spark, source, "loan_applications", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        star.pseudonymised(batch, salt).write.mode("overwrite").parquet(f"{log_dir}/{batch_id:012d}")
        if rebuild_each_batch:
            publish_validated(store, rebuild_star(spark, log_dir))

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return finish(with_trigger(writer, refresh).start(), refresh)


def stream_load_star(spark: SparkSession, tables_dir: str, salt: str | None = None,
                     work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the feed available now; return (table_name, row_count) of the star."""
    salt = resolve_salt(salt)
    base = work_dir or job_dir(spark, "stream_load_star", tables_dir)
    store = TableStore(spark, f"{base}/warehouse")
    start_load_star(spark, tables_dir, store, f"{base}/log", f"{base}/checkpoint", salt, None,
                    max_files_per_trigger, rebuild_each_batch=False)
    try:
        load = rebuild_star(spark, f"{base}/log")
    except AnalysisException:  # nothing logged yet
        return store.row_counts(LOAD_TABLES)
    publish_validated(store, load)
    return store.row_counts(LOAD_TABLES)
