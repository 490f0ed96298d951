"""Stream sources, triggers and result publishing shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskline import schemas
from riskline.sources import feeds
from riskline.sources.warehouse import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk (spilling, checkpointed to the
    shared folder) instead of executor memory: dedupe and version state grow with the
    number of keys ever seen."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def feed_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<table>*.parquet`` of ``folder``, single files or folders of part files, in
    arrival order, under the table's declared schema (NaN read as null)."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feeds.clean_doubles(reader.parquet(f"{folder}/{table}*.parquet"), table)


def with_trigger(writer: DataStreamWriter, refresh: str | None) -> DataStreamWriter:
    """``refresh=None`` processes what is available now and stops; otherwise a
    processing-time trigger such as '60 seconds' keeps the query running."""
    return writer.trigger(availableNow=True) if refresh is None else writer.trigger(processingTime=refresh)


def finish(query: StreamingQuery, refresh: str | None) -> StreamingQuery:
    if refresh is None:
        query.awaitTermination()
    return query


def publish_batch(store: TableStore, table: str):
    """A foreachBatch sink that publishes each micro-batch's complete result as the
    table's new version (replaying a batch republishes the same content)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.publish([(table, batch)])
    return sink
