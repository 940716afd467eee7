"""Spark ML models trained across the cluster on all labelled rows rather than on a sample."""

import math
from dataclasses import dataclass
from statistics import fmean
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.models.base import Classifier, Learner, Vote
from landloom.models.examples import MAX_ROWS_PER_TASK, Examples
from landloom.schema import MAJORITY_SAMPLE_PERCENT
from landloom.session import MAX_CONCURRENT_ACTIONS, map_concurrently
from landloom.storage import Folder, materialize

# Column params an estimator must use for its fitted model to be wrapped in a `SparkModel`.
COLUMNS = {
    "weightCol": "weight",
    "probabilityCol": "_probability",
    "predictionCol": "_class",
    "rawPredictionCol": "",
}
# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30


@dataclass(frozen=True)
class SparkModel(Classifier):
    """Wrapper around a fitted Spark ML classifier of type `kind`."""

    kind: ClassVar[type]
    model: Model
    classes: int

    def predict(self, df: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add a column of class probabilities."""
        probabilities = F.slice(vector_to_array("_probability"), 1, self.classes)
        scored_df = self.model.transform(df).withColumn(output_col, probabilities)
        return scored_df.drop("_probability", "_class")

    def _write(self, folder: Folder) -> dict:
        self.model.write().overwrite().save(folder.path_of("coefficients"))
        return {"classes": self.classes}

    @classmethod
    def _read(cls, folder: Folder, metadata: dict) -> "SparkModel":
        return cls(cls.kind.load(folder.path_of("coefficients")), **metadata)


class DistributedForestModel(SparkModel):
    """A fitted Spark ML random forest."""

    kind = RandomForestClassificationModel

    def summary(self) -> dict[str, float]:
        """Return the mean number of leaves per tree."""
        return {
            "mean_leaves": (self.model.totalNumNodes / self.model.getNumTrees + 1) / 2
        }


class ForestEnsembleModel(Vote):
    """An ensemble of Spark ML forests, each weighted by its number of trees."""

    def summary(self) -> dict[str, float]:
        """Return the mean number of leaves per tree across all forests."""
        mean_leaves = [member.summary()["mean_leaves"] for member in self.members]
        return {"mean_leaves": fmean(mean_leaves, self.weights)}


@dataclass(frozen=True)
class DistributedForest(Learner):
    """A random forest for training sets that do not fit in a single process.

    Rows stay on the executors, which aggregate class counts for the splits of many nodes per pass.
    Only the trees are collected, so memory use is bounded by `trees` and `depth` alone.
    """

    trees: int = 200
    depth: int = 12
    feature_share: float = 0.1
    min_leaf_rows: int = 1
    bins: int = 64
    balanced: bool = True
    kept_percent: int = MAJORITY_SAMPLE_PERCENT
    seed: int = 1

    def __post_init__(self):
        if self.depth > MAX_DEPTH:
            raise ValueError(f"A distributed forest is at most {MAX_DEPTH} levels deep")

    def fit(self, examples: Examples) -> Classifier:
        """Train the model.

        Each task builds and shuffles counts for every node, however few rows it has. Rows are
        therefore packed into full partitions, and the freed cores train other trees concurrently.
        """
        sample = examples.thinned(self.kept_percent, self.seed)
        df, num_tasks = sample.labelled(self.balanced), math.ceil(
            sample.size / MAX_ROWS_PER_TASK
        )
        num_forests = min(
            examples.rows.rdd.getNumPartitions() // num_tasks,
            self.trees,
            MAX_CONCURRENT_ACTIONS,
        )
        if num_forests < 2:
            return self._grow(df, self.trees, self.seed, sample.classes)
        df = materialize(df.repartition(num_tasks, "id").sortWithinPartitions("id"))
        tree_counts = [
            len(range(i, self.trees, num_forests)) for i in range(num_forests)
        ]

        def fit_subforest(i: int) -> DistributedForestModel:
            # Spark ML adds the partition index to the seed, so space the seeds `num_tasks` apart.
            return self._grow(
                df, tree_counts[i], self.seed + i * num_tasks, sample.classes
            )

        members = map_concurrently(examples.spark, fit_subforest, range(num_forests))
        return ForestEnsembleModel(members, tree_counts, sample.classes)

    def _grow(
        self, df: DataFrame, num_trees: int, seed: int, num_classes: int
    ) -> DistributedForestModel:
        forest = RandomForestClassifier(
            **COLUMNS,
            numTrees=num_trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=seed,
        )
        return DistributedForestModel(forest.fit(df), num_classes)
