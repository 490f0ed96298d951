"""Exact global order statistics without a single-partition window.

An unpartitioned window (or one partitioned by a two-valued label) runs in one or two
tasks.  Instead rows are cut into range buckets at approximate quantiles of the order
key, each bucket is numbered by a window partitioned by the bucket, and the sizes of
earlier buckets are added as an offset.  Buckets grow in number with the rows, not in
size, and so do the tasks that sort them.  Only the bucket boundaries (at most
``buckets`` numbers) reach the driver, and the offset table has one row per
(group, bucket), so its broadcast is bounded by ``groups x buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"
_KEY = "_order_key"
ROWS_PER_BUCKET = 100_000


def buckets_for(spark: SparkSession, rows: int) -> int:
    """How many buckets ``rows`` are cut into: one for each core at least."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_BUCKET + 1)


def with_buckets(df: DataFrame, key: Column, n: int) -> DataFrame:
    """Cut rows into ``n`` range buckets of ``key`` for :func:`bucketed_totals`."""
    keyed = df.withColumn(_KEY, F.coalesce(key.cast("double"), F.lit(float("-inf"))))
    if n == 1:
        return keyed.withColumn(BUCKET, F.lit(0))
    probs = [i / n for i in range(1, n)]
    cuts = keyed.approxQuantile(_KEY, probs, 1.0 / (4 * n))
    splits = [float("-inf")] + sorted(set(c for c in cuts if c == c)) + [float("inf")]
    if len(splits) < 3:  # no rows, or no key to cut at
        return keyed.withColumn(BUCKET, F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY, outputCol=BUCKET, handleInvalid="keep")
    # A window deals whole numbers as repartition does, and need not shuffle the rows again.
    return bucketizer.transform(keyed).withColumn(BUCKET, F.col(BUCKET).cast("int"))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: dict[str, Column],
    groups: Sequence[str] = (),
    buckets: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add, for each name in ``totals``, the running sum of its column over rows ordered
    by ``order_by`` (within each group), current row included.

    The first ``order_by`` column must be numeric; further columns only break ties.
    Rows with equal order keys are summed in an arbitrary but complete order, so use a
    unique key when the running total must be the same on every run.

    The input is read four times (count, quantiles, bucket sizes, numbering); unless it is
    already materialized, it is checkpointed once to the shared checkpoint folder so
    that an expensive upstream plan runs only once.
    """
    groups = list(groups)
    source = df.withColumns(totals)
    if materialize:
        from riskline.session import work_root
        work_root(df.sparkSession)
        source = source.checkpoint(eager=True)
    n = buckets or buckets_for(df.sparkSession, source.count())
    staged = with_buckets(source, F.col(order_by[0]), n)
    return bucketed_totals(staged, order_by, list(totals), n, groups).drop(BUCKET, _KEY)


def bucketed_totals(staged: DataFrame, order_by: Sequence[str], totals: Sequence[str], tasks: int,
                    groups: Sequence[str] = (), sizes_of: DataFrame | None = None) -> DataFrame:
    """Replace each column of ``totals`` by its running sum, over rows that
    :func:`with_buckets` has cut by the first ``order_by`` column.  The buckets are dealt
    to ``tasks`` tasks; they stay, so that further totals can use them.

    The rows are read twice, first for the sizes of the buckets.  Where that is costly, as
    after another total, ``sizes_of`` names the same rows in an earlier, cheaper state."""
    sizes = (staged if sizes_of is None else sizes_of).groupBy(*groups, BUCKET).agg(
        *[F.sum(name).alias(f"_size_{name}") for name in totals]
    )
    before = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *groups,
        BUCKET,
        *[F.coalesce(F.sum(f"_size_{name}").over(before), F.lit(0)).alias(f"_offset_{name}")
          for name in totals],
    )
    inside = Window.partitionBy(*groups, BUCKET).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = staged.join(F.broadcast(offsets), [*groups, BUCKET]).repartition(tasks, *groups, BUCKET)
    return joined.withColumns(
        {name: F.col(f"_offset_{name}") + F.sum(name).over(inside) for name in totals}
    ).drop(*[f"_offset_{name}" for name in totals])


def ordinal(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "ordinal",
    groups: Sequence[str] = (),
    buckets: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """1-based position of each row in ``order_by`` order (within each group)."""
    return running_totals(df, order_by, {name: F.lit(1).cast("long")}, groups, buckets, materialize)


def numbered(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order, for keys of any type.

    Rows are sorted in ranges side by side.  Their places inside a range become positions
    once the sizes of the ranges before it are known: one number for each range.
    """
    from riskline.session import work_root
    work_root(df.sparkSession)
    # The generated id holds the number of the range above 33 bits for the place in it.
    ranges = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = ranges.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + place).drop("_id", "_range", "_start")
