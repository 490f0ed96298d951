"""The class-weighted random-forest default model as an MLlib pipeline.

The pipeline imputes missing numeric features with their training medians (MLlib
rejects NaN in feature vectors), assembles the numeric and indicator columns and fits
a random forest.  The fitted pipeline and its category vocabulary are saved together
so that any later table can be encoded exactly as the training rows were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, Encoding, model_columns


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 8
    seed: int = 42
    feature_subset: str = "sqrt"
    # Memory for split statistics per pass: more nodes per pass means fewer passes over
    # the data for deep trees.  Node-id caching avoids re-walking trees every pass.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True
    # Partitions of the training rows (None: as the split left them).  Each pass runs one
    # task per partition, and row sampling follows partitions: set it for equal trees on
    # clusters of different size.
    partitions: int | None = None


def build_pipeline(encoding: Encoding, settings: ForestSettings) -> Pipeline:
    nums = [f"num_{i}" for i in range(len(NUMERIC_FEATURES))]
    filled = [f"filled_{i}" for i in range(len(NUMERIC_FEATURES))]
    imputer = Imputer(inputCols=nums, outputCols=filled, strategy="median")
    sized = VectorSizeHint(inputCol="indicators", size=encoding.width, handleInvalid="optimistic")
    assembler = VectorAssembler(inputCols=[*filled, "indicators"], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", weightCol="weight",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, seed=settings.seed,
        featureSubsetStrategy=settings.feature_subset, maxMemoryInMB=settings.max_memory_mb,
        cacheNodeIds=settings.cache_node_ids, probabilityCol="probability_vector",
        rawPredictionCol="raw_prediction", predictionCol="forest_prediction",
    )
    return Pipeline(stages=[imputer, sized, assembler, forest])


@dataclass
class FittedForest:
    model: PipelineModel
    encoding: Encoding
    path: str | None = None   # where it is saved

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) and ``prediction`` (probability > 0.5)."""
        out = self.model.transform(model_columns(rows, self.encoding))
        prob = vector_to_array("probability_vector").getItem(1)
        return out.withColumn("probability", prob).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        ).drop("features", "probability_vector", "raw_prediction", "forest_prediction", "indicators",
               *[c for c in out.columns if c.startswith(("num_", "filled_"))])

    def trees(self) -> list[tuple[int, int, int]]:
        forest = self.model.stages[-1]
        return [(i, t.depth, t.numNodes) for i, t in enumerate(forest.trees)]

    def save(self, path: str) -> None:
        """Write the pipeline, then the vocabulary, whose presence marks a whole model."""
        self.model.write().overwrite().save(f"{path}/pipeline")
        self.encoding.levels.write.mode("overwrite").parquet(f"{path}/levels")
        self.path = path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedForest":
        levels = spark.read.parquet(f"{path}/levels")
        return FittedForest(PipelineModel.load(f"{path}/pipeline"), Encoding.of(levels), path)

    def _leaf_shares(self) -> tuple[float, list[np.ndarray]]:
        """The mean root value, and for each tree its leaves' shares per predictor.

        A node's value is the share of class 1 in the weighted training rows that reach it.
        On the way to a leaf each split credits the change in value to its predictor.
        Reads the saved trees: 2^(depth + 1) nodes each at most.
        """
        spark = self.encoding.levels.sparkSession
        nodes = spark.read.parquet(f"{self.path}/pipeline/stages/*_RandomForestClassifier_*/data").select("treeID", "nodeData.*")
        trees: list[dict] = [{} for _ in range(self.model.stages[-1].getNumTrees)]
        for node in nodes.collect():
            trees[node.treeID][node.id] = node
        last = {row.column_name: row.last for row in
                self.encoding.levels.groupBy("column_name").agg(F.max("position").alias("last")).collect()}
        # Indicators follow the numbers, column by column.
        columns = [(len(NUMERIC_FEATURES) + last[c], len(NUMERIC_FEATURES) + i) for i, c in enumerate(CATEGORICAL_FEATURES) if c in last]

        def predictor(feature: int) -> int:
            return feature if feature < len(NUMERIC_FEATURES) else next(i for end, i in columns if feature <= end)

        def value(node) -> float:
            return node.impurityStats[1] / sum(node.impurityStats)

        def leaves(tree: dict, node, credits: np.ndarray) -> Iterator[np.ndarray]:
            if node.leftChild < 0:
                yield credits
                return
            for child in (tree[node.leftChild], tree[node.rightChild]):   # leaves are numbered from left to right
                own = credits.copy()
                own[predictor(node.split.featureIndex)] += value(child) - value(node)
                yield from leaves(tree, child, own)

        width = len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)
        return (sum(value(tree[0]) for tree in trees) / len(trees),
                [np.stack(list(leaves(tree, tree[0], np.zeros(width)))) for tree in trees])

    def explain(self, rows: DataFrame) -> DataFrame:
        """One row per input row and predictor: the columns of ``rows`` named ``application_id``,
        ``feature``, ``baseline``, ``contribution`` and ``pd``, where ``baseline`` plus a row's
        contributions is ``pd``.  The forest itself tells which leaf a row reaches in each tree;
        the shares of these leaves are added up."""
        baseline, shares = self._leaf_shares()

        @F.pandas_udf("array<double>")
        def contributions(leaves: pd.Series) -> pd.Series:
            reached = np.stack(leaves.to_numpy()).astype(np.int64) if len(leaves) else np.zeros((0, len(shares)), np.int64)
            total = np.zeros((len(reached), shares[0].shape[1]))
            for tree, own in enumerate(shares):
                total += own[reached[:, tree]]
            return pd.Series(list(total / len(shares)))

        forest = self.model.stages[-1]
        out = self.model.transform(model_columns(rows, self.encoding), {forest.leafCol: "leaves"})
        found = out.select("application_id", vector_to_array("probability_vector").getItem(1).alias("pd"),
                           contributions(vector_to_array("leaves")).alias("shares"))
        names = F.array(*[F.lit(c) for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)])
        cells = found.select("application_id", "pd", F.inline(F.arrays_zip(names.alias("feature"), F.col("shares").alias("contribution"))))
        return cells.toDF("application_id", "pd", "feature", "contribution").select(
            "application_id", "feature", F.lit(baseline).alias("baseline"), "contribution", "pd")


def fit(train: DataFrame, encoding: Encoding, settings: ForestSettings = ForestSettings()) -> FittedForest:
    """Fit on rows carrying the raw feature columns, ``label`` (double) and ``weight``."""
    rows = model_columns(train, encoding)
    if settings.partitions:
        rows = rows.repartition(settings.partitions)
    rows.persist()   # imputation, split finding and bagging each read them
    try:
        model = build_pipeline(encoding, settings).fit(rows)
    finally:
        rows.unpersist()
    return FittedForest(model, encoding)
