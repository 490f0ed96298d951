"""Distributed ranks and running totals against a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from riskline.operators import ordering
from riskline.operators.ordering import numbered, ordinal, running_totals
from riskline.session import FIRST_PARTS_KEY, size_shuffles


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_ordinal_matches_sorted_positions(spark, buckets):
    rng = random.Random(buckets)
    keys = rng.sample(range(-10_000, 10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r["k"]: r["pos"] for r in ordinal(df, ["k"], "pos", buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_ordinal_within_groups(spark):
    rows = [(g, k) for g in ("x", "y") for k in range(50)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    got = ordinal(df, ["k"], "pos", groups=["g"], buckets=4).collect()
    assert all(r["pos"] == r["k"] + 1 for r in got)


def test_running_totals_with_heavy_ties(spark):
    values = [(s, w) for s in [0.1] * 40 + [0.5] * 3 + [0.9] * 57 for w in [1]]
    df = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(values)], "i long, s double, w long")
    out = running_totals(df, ["s", "i"], {"cum": F.col("w")}, buckets=8).collect()
    assert sorted(r["cum"] for r in out) == list(range(1, 101))


def test_empty_input_gives_empty_result(spark):
    rows = spark.createDataFrame([], "id long, amount double")
    assert ordinal(rows, ["id"]).collect() == []


def test_numbered_orders_texts_over_many_ranges(spark):
    words = [f"w{(i * 7919) % 1000:03d}" for i in range(1000)]
    df = spark.createDataFrame([(i % 2, w) for i, w in enumerate(words)], "part int, word string").repartition(5)
    got = {(r.part, r.word): r.place for r in numbered(df, ["part", "word"], "place").collect()}
    assert [got[key] for key in sorted(got)] == list(range(1000))
    assert numbered(df.limit(0), ["word"], "place").count() == 0


def test_more_rows_give_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 50)
    rows = ordinal(spark.range(4000), ["id"], "pos").withColumn("task", F.spark_partition_id())
    found = rows.groupBy("task").agg(F.count("*").alias("rows"), F.count_if(F.col("pos") != F.col("id") + 1).alias("wrong")).collect()
    assert sum(r["rows"] for r in found) == 4000 and not any(r["wrong"] for r in found)
    assert max(r["rows"] for r in found) <= 500


def test_large_tables_start_with_more_shuffle_parts(spark):
    own = spark.newSession()
    size_shuffles(own, 1_000)
    assert own.conf.get(FIRST_PARTS_KEY, None) is None
    size_shuffles(own, 5_000_000)
    assert own.conf.get(FIRST_PARTS_KEY) == "51"
    size_shuffles(own, 2_000_000)
    assert own.conf.get(FIRST_PARTS_KEY) == "51"
