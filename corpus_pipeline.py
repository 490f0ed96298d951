"""Prepare documents for training a language model, from quality filter to packed sequences.

``run(spark, tables)`` applies the stages in order to ``<tables>/documents.parquet``.  A stage
takes the documents that the one before kept and returns those that it keeps, with the same
columns; the last returns the packed sequences.  Every stage's result is written as Parquet
under the session's ``spark.checkpoint.dir`` and read again, so a lost executor repeats the
work of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.exact_dedup import exact_duplicates, text_digest
from riskline.llm.lookup import row_key
from riskline.llm.near_duplicates import near_duplicates
from riskline.llm.packing import pack_documents
from riskline.llm.quality import quality_model, score_quality
from riskline.llm.repeats import remove_repeats
from riskline.session import work_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the labelled ones in ``labels`` do not speak against."""
    model = quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"), F.lit(True))
    return score_quality(docs, model).where("predicted = 1").select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "digest", F.col("n_chars").alias("chars"))
    own = docs.withColumn("own_digest", text_digest())
    same = (F.col("own_digest") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("id"))
    same &= F.coalesce(F.length("text"), F.lit(0)) == F.col("chars")
    return own.join(kept, same).dropDuplicates(["own_digest"]).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    kept = near_duplicates(docs).where("first").select("row_key").distinct()
    return docs.withColumn("row_key", row_key()).join(kept, "row_key", "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    kept = remove_repeats(docs).where("n_removed > 0").select("row_key", "rest").dropDuplicates(["row_key"])
    both = docs.withColumn("row_key", row_key()).join(kept, "row_key", "left")
    text = F.coalesce("rest", "text")
    return both.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of all documents in ``tables`` that pass the filters."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
