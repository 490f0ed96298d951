"""Assess assessment requests as they arrive, each request_id exactly once.

Double submissions are dropped by streaming deduplication on ``request_id`` (no
watermark: a request is assessed however late it arrives, so the key state is kept in
RocksDB).  The assessment is the same projection as the batch ``underwrite`` job, and
the Parquet file sink with its checkpoint writes every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.underwriting import underwrite_requests
from riskline.session import job_dir
from riskline.streaming.common import feed_stream, finish, use_rocksdb_state, with_trigger
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

ASSESSMENT = StructType([
    StructField("request_id", LongType()), StructField("valid", BooleanType()),
    StructField("reasons", ArrayType(StringType())), StructField("score", DoubleType()),
    StructField("pd", DoubleType()), StructField("risk_tier", StringType()),
    StructField("decision", StringType()), StructField("max_limit", DoubleType()),
    StructField("offered_rate", DoubleType()), StructField("past_due_contribution", DoubleType()),
    StructField("bureau_contribution", DoubleType()), StructField("exposure_contribution", DoubleType()),
])


def start_underwrite(spark: SparkSession, source: str, output: str, checkpoint: str,
                     refresh: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    requests = feed_stream(spark, source, "underwriting_requests", max_files_per_trigger)
    assessed = underwrite_requests(requests.dropDuplicates(["request_id"]))
    writer = (assessed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return finish(with_trigger(writer, refresh).start(), refresh)


def stream_underwrite(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the request feed available now and return every assessment written."""
    base = work_dir or job_dir(spark, "stream_underwrite", tables_dir)
    start_underwrite(spark, tables_dir, f"{base}/output", f"{base}/checkpoint",
                     max_files_per_trigger=max_files_per_trigger)
    return spark.read.schema(ASSESSMENT).parquet(f"{base}/output")

