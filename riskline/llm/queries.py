"""The operators of this package over a folder of tables (``<table>.parquet``)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import (
    byte_bpe,
    compression_rules,
    conversation_trie,
    exact_dedup,
    fingerprints,
    language_id,
    language_model,
    near_duplicates,
    packing,
    periodic_runs as periodic,
    quality,
    repeats,
    token_counts,
)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A stable part of the documents, by the CRC-32 of the id's digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def encode_and_decode(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and digest of the decoded text."""
    encoded = byte_bpe.encode_documents(_documents(spark, tables), _tokenizer("byte_bpe_50k.tiktoken", tokenizers))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_of_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-casing word BPE, and which exceed 2048."""
    return token_counts.count_tokens(_documents(spark, tables), _tokenizer("word_bpe_49k.json", tokenizers))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out."""
    return language_id.identify_languages(_documents(spark, tables), _fold(4) != 2)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    documents = _documents(spark, tables)
    model = quality.quality_model(documents, spark.read.parquet(f"{tables}/labels.parquet"), _fold(5) != 0)
    return quality.score_quality(documents.select("doc_id", "text", (_fold(5) == 0).alias("held_out")), model).drop("text")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one of each stays."""
    copies = exact_dedup.exact_duplicates(_documents(spark, tables))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def fingerprints_after_edit(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document before and after half of it is replaced, and their likeness."""
    compared = fingerprints.compare_with_edited(_documents(spark, tables))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_documents(spark, tables), _tokenizer("byte_bpe_50k.json", tokenizers))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats an earlier passage of 100 bytes, and a digest of the rest."""
    removed = repeats.remove_repeats(_documents(spark, tables))
    return removed.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them."""
    return language_model.score_texts(_documents(spark, tables), _fold(10) != 0)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their runs of five words."""
    return near_duplicates.near_duplicates(_documents(spark, tables)).select("doc_id", "n_shingles", "component_id")


def documents_by_compression(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents simple counts and their compression ratios speak against."""
    return compression_rules.apply_compression_rules(_documents(spark, tables))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Of every document the number of periodic runs, the longest, and digests of all runs and
    of the text with one period left of each."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic.collapse_runs(documents).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ascending numbers of the conversations that end there.

    A digest needs its text in order.  Lists of up to 65,536 numbers are made side by side;
    one task then reads those of a node one after the other, however many there are.
    """
    part = F.shiftright("conv_id", 16).alias("part")
    numbers = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("numbers")
    lists = ends.groupBy("key", "key2", part).agg(numbers)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for key, key2, text in zip(batch["key"].tolist(), batch["key2"].tolist(), batch["numbers"], strict=True):
                if (key, key2) == node:
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (key, key2), hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(out, columns=["key", "key2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["key", "key2", "ends_sha256"])

    ordered = lists.repartition("key", "key2").sortWithinPartitions("key", "key2", "part")
    return ordered.select("key", "key2", "numbers").mapInPandas(digest, "key long, key2 long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with the totals of its subtree and a
    digest of the conversations that it is the whole of."""
    trie = conversation_trie.build_trie(turns, conversations)
    nodes = trie.nodes.join(_digests_of_ends(trie.ends), ["key", "key2"], "left").drop("key", "key2")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
