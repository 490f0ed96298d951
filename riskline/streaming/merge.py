"""Keep an existing star current while applications arrive as a stream.

Each micro-batch is merged into the buckets it touches and committed with its number, so
the work of a batch follows the batch, and a batch repeated after a stop changes nothing.
Only pseudonymised rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline import schemas
from riskline.operators import merging, star
from riskline.session import job_dir, resolve_salt
from riskline.sources import feeds
from riskline.sources.buckets import BucketStore
from riskline.streaming.common import feed_stream, finish, with_trigger


def start_merge_star(spark: SparkSession, source: str, store: BucketStore, checkpoint: str, salt: str | None = None,
                     refresh: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the applications arriving in folder ``source`` into ``store``."""
    salt = resolve_salt(salt)
    feed = feed_stream(spark, source, "loan_applications", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        received = batch.select("application_id", *star.SOURCE_COLUMNS, "ingested_at")
        merging.merge_applications(store, star.pseudonymised(received, salt), batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return finish(with_trigger(writer, refresh).start(), refresh)


def stream_merge_star(spark: SparkSession, tables_dir: str, salt: str | None = None, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Merge the feed available now into the star of ``tables_dir``; return all facts.

    The star is taken over once, into ``buckets`` buckets: choose as many as keep one at a
    few hundred MB.  Later runs go on where the last one stopped.
    """
    base = work_dir or job_dir(spark, "stream_merge_star", tables_dir)
    store = BucketStore(spark, f"{base}/warehouse", merging.TABLES)
    if store.current() is None:
        merging.take_over(store, dict(zip(schemas.STAR_TABLES, feeds.star(spark, tables_dir))), buckets)
    start_merge_star(spark, tables_dir, store, f"{base}/checkpoint", salt, None, max_files_per_trigger)
    return store.read(merging.FACTS, store.current()).select(schemas.FACT_LOAN_APPLICATIONS.names)
