"""Feature engineering for the default model: one-hot levels, the feature matrix,
the stratified split and balanced class weights.

Category levels are distinct non-null values ordered by code point; each column's
first level is dropped (it is the baseline) and a null sets all of the column's
indicators to 0.  Rows find their levels by joins, so the vocabulary may have any size;
only the number of indicators reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.ordering import numbered, ordinal

NUMERIC_FEATURES = (
    "loan_amount", "interest_rate", "loan_term_months", "age", "income_annual",
    "bureau_score", "number_of_existing_loans", "total_debt", "past_due_days_max",
)
CATEGORICAL_FEATURES = ("loan_purpose", "employment_type", "housing_status")


def labelled(view: DataFrame) -> DataFrame:
    """Training rows with a known label."""
    return view.where(F.col("is_default").isNotNull())


def level_counts(rows: DataFrame) -> DataFrame:
    """(column_name, col_order, level, rows) for every non-null category level.
    One pass and one shuffle for all three columns."""
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_order"), F.col(c).alias("level"))
        for i, c in enumerate(CATEGORICAL_FEATURES)
    ])).alias("p")).select("p.*").where(F.col("level").isNotNull())
    return pairs.groupBy("column_name", "col_order", "level").agg(F.count("*").alias("rows"))


def one_hot_table(levels: DataFrame) -> DataFrame:
    """Indicator name, dropped flag and 0-based position of every level."""
    first = levels.groupBy("column_name").agg(F.min("level").alias("_first"))
    marked = levels.join(F.broadcast(first), "column_name").withColumn("dropped", F.col("level") == F.col("_first"))
    # Each column before a level's own has one dropped level, and so has its own.
    columns = Window.orderBy("col_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dropped = levels.groupBy("col_order").agg(F.lit(1).alias("_one")).select("col_order", F.sum("_one").over(columns).alias("_dropped"))
    ranked = numbered(marked, ["col_order", "level"], "_place").join(F.broadcast(dropped), "col_order")
    return ranked.select(
        "column_name", "level",
        F.concat_ws("_", "column_name", "level").alias("indicator"),
        "dropped",
        F.when(~F.col("dropped"), F.col("_place") - F.col("_dropped")).cast("int").alias("position"),
        "rows",
    )


@dataclass(frozen=True)
class Encoding:
    """The levels that have an indicator (column_name, level, position), and how many."""

    levels: DataFrame
    width: int

    @staticmethod
    def of(levels: DataFrame) -> "Encoding":
        """From materialized levels, as they are read once for each categorical column."""
        last = levels.agg(F.max("position")).first()[0]
        return Encoding(levels, 0 if last is None else last + 1)


def with_indicators(rows: DataFrame, encoding: Encoding, name: str = "indicators") -> DataFrame:
    """Add the 0/1 indicators as one array.  Adaptive execution broadcasts a small
    vocabulary and splits frequent levels of a large one."""
    slots = []
    for i, column in enumerate(CATEGORICAL_FEATURES):
        own = encoding.levels.where(F.col("column_name") == column).select(
            F.col("level").alias(f"_level_{i}"), F.col("position").alias(f"_slot_{i}"))
        rows = rows.join(own, F.col(column) == F.col(f"_level_{i}"), "left").drop(f"_level_{i}")
        slots.append(f"_slot_{i}")
    if encoding.width == 0:
        return rows.withColumn(name, F.array().cast("array<double>")).drop(*slots)
    own_slots = F.array_compact(F.array(*slots))
    flags = F.transform(F.sequence(F.lit(0), F.lit(encoding.width - 1)),
                        lambda k: F.array_contains(own_slots, k).cast("double"))
    return rows.withColumn(name, flags).drop(*slots)


def numeric_values() -> list[Column]:
    """The numeric features as doubles, null as NaN."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in NUMERIC_FEATURES]


def with_features(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``features``: nine numeric values (null as NaN) followed by the indicators."""
    rows = with_indicators(rows, encoding, "_indicators")
    return rows.withColumn("features", F.concat(F.array(*numeric_values()), "_indicators")).drop("_indicators")


def model_columns(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Columns of the MLlib pipeline: ``num_<i>`` (null kept, imputed by the pipeline) and
    the vector ``indicators``."""
    nums = {f"num_{i}": F.col(c).cast("double") for i, c in enumerate(NUMERIC_FEATURES)}
    rows = with_indicators(rows, encoding).withColumns(nums)
    return rows.withColumn("indicators", array_to_vector("indicators"))


def stratified_split(rows: DataFrame, label: str = "label", seed: int = 42,
                     test_share: float = 0.2) -> DataFrame:
    """Add ``split``: per label with n rows, the round(test_share * n) rows with the
    smallest seeded hash of their own values are 'test', the rest 'train'.

    The hash covers every column, so the split does not depend on partitioning or row
    order; ranks come from the bucketed ordinal, not a window over one class.
    """
    from riskline.session import work_root
    work_root(rows.sparkSession)
    hashed = rows.withColumn("_split_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    hashed = hashed.checkpoint(eager=True)
    ranked = ordinal(hashed, ["_split_key"], name="_split_rank", groups=[label], materialize=False)
    sizes = hashed.groupBy(label).agg(F.count("*").alias("_n"))
    test_rows = F.round(F.lit(test_share) * F.col("_n"))
    return (
        ranked.join(F.broadcast(sizes), label)
        .withColumn("split", F.when(F.col("_split_rank") <= test_rows, F.lit("test")).otherwise(F.lit("train")))
        .drop("_split_key", "_split_rank", "_n")
    )


def split_sizes(rows: DataFrame, label: str = "label", test_share: float = 0.2) -> DataFrame:
    """(split, label, rows) as ``stratified_split`` deals them; they follow from the
    number of rows per label, without ranking any."""
    n = F.count("*")
    test = F.round(F.lit(test_share) * n).cast("long")
    sizes = rows.groupBy(label).agg(test.alias("_test"), (n - test).alias("_train"))
    parts = F.array(F.struct(F.lit("test").alias("split"), F.col("_test").alias("rows")),
                    F.struct(F.lit("train").alias("split"), F.col("_train").alias("rows")))
    return sizes.select(label, F.inline(parts)).where("rows > 0").select("split", label, "rows")


def class_weights(counts: DataFrame, label: str = "label") -> DataFrame:
    """(label, rows, weight) with weight = n_train / (labels present * rows), from the
    number of training rows per label."""
    everything = Window.partitionBy()
    return counts.select(
        label, "rows",
        (F.sum("rows").over(everything) / (F.count("*").over(everything) * F.col("rows"))).alias("weight"),
    )
