"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.lookup import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) of all ends of ``links``.

    ``links`` has two columns of numbers.  Alternates two steps until nothing changes: every
    node links its larger neighbours, then its smaller ones, to the smallest of all.  The
    number of steps grows with the logarithm of the graph's size, and a node with very many
    links is only ever aggregated or joined, never gathered.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = materialized(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialized(least.toDF("high", "low").unionAll(moved).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots).distinct()
