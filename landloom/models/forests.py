"""Random forest, extra trees and balanced random forest, with trees trained across the cluster."""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landloom.models.base import Classifier, TreeLearner
from landloom.models.examples import Examples
from landloom.models.groves import make_subforests, compact_trees
from landloom.models.growing import TreeGrower
from landloom.models.sample import BinnedSample
from landloom.models.trees import (
    Trees,
    run_distributed,
    deserialize_arrays,
    with_probabilities,
)
from landloom.session import get_job_semaphore
from landloom.storage import LARGE_ROW_WRITE_OPTIONS, Folder, OwnTable

# Trees are trained together in subforests whose bootstrap samples total about this many rows.
ROWS_PER_SUBFOREST = 10_000


@dataclass(frozen=True)
class ForestModel(Classifier):
    """A `table` of subforests fitted on the `used` features, with class probabilities as values."""

    table: OwnTable
    used: list[int]

    @property
    def trees(self) -> Trees:
        """Load all trees into memory. Intended for inspecting small forests."""
        return make_subforests(self.table).trees()

    def predict(self, df: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add a column of class probabilities averaged over all trees."""
        return with_probabilities(
            df, self.used, make_subforests(self.table).sums, output_col
        )

    def summary(self) -> dict[str, float]:
        """Return the number of trees and the mean number of leaves per tree."""

        def count_trees_and_nodes(batches):
            for payload in (
                payload for batch in batches for payload in batch["arrays"]
            ):
                subforest = Trees(*deserialize_arrays(payload.as_py()))
                yield pa.record_batch(
                    {"trees": [len(subforest.roots)], "nodes": [len(subforest.left)]}
                )

        counts_df = self.table.rows.mapInArrow(
            count_trees_and_nodes, "trees bigint, nodes bigint"
        )
        num_trees, num_nodes = counts_df.groupBy().sum().first()
        return {"trees": num_trees, "mean_leaves": (num_nodes / num_trees + 1) / 2}

    def release(self) -> None:
        """Delete the subforest table. Saved copies are not affected."""
        self.table.remove()

    def _write(self, folder: Folder) -> dict:
        folder.write_table("groves", self.table.rows, options=LARGE_ROW_WRITE_OPTIONS)
        return {"used": self.used}

    @classmethod
    def _read(cls, folder: Folder, metadata: dict) -> "ForestModel":
        if folder.exists("groves"):
            subforests_df = folder.read_table("groves")
        else:
            # Earlier versions saved a forest as a single archive.
            subforest = compact_trees(
                Trees(*deserialize_arrays(folder.read_file("trees.npz")))
            )
            subforests_df = run_distributed(folder.spark, lambda _: subforest, 1)
        return cls(OwnTable(subforests_df, LARGE_ROW_WRITE_OPTIONS), **metadata)


@dataclass(frozen=True)
class Bootstrap:
    """Samples a `row_share` fraction of the undersampled rows for each tree, with replacement.

    If `shared_seed` is set, all trees use the same undersample; otherwise each draws its own.
    """

    sample: BinnedSample
    kept_percent: int
    shared_seed: int | None
    row_share: float
    balanced: bool

    def draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct row indices and weights of one tree's bootstrap sample."""
        undersample_rng = (
            rng if self.shared_seed is None else np.random.default_rng(self.shared_seed)
        )
        rows = self.sample.thinned(self.kept_percent, undersample_rng)
        draws = rng.integers(len(rows), size=max(round(self.row_share * len(rows)), 1))
        weights = np.bincount(draws, None, len(rows)) * self.sample.weights(
            rows, self.balanced
        )
        return rows[weights > 0], weights[weights > 0]

    def grove(
        self, grower: TreeGrower, num_trees: int, rng: np.random.Generator
    ) -> Trees:
        """Train a subforest, using a separate bootstrap sample for each tree."""
        levels, labels = self.sample.shipped.value
        rows, weights = zip(*(self.draw(rng) for _ in range(num_trees)))
        weights = np.concatenate(weights)[:, None]
        one_hot = labels[np.concatenate(rows), None] == np.arange(
            len(self.sample.class_rows)
        )
        return grower.grow(levels, rows, weights * one_hot, weights, rng)


@dataclass(frozen=True)
class Forest(TreeLearner):
    """Base class with the hyperparameters common to all forests.

    `feature_share` is the fraction of features per split, and `row_share` of rows per tree.
    """

    trees: int
    depth: int
    feature_share: float
    row_share: float
    min_leaf_rows: int = 1
    balanced: bool = True
    seed: int = 42

    random_splits: ClassVar[bool] = False
    undersamples_per_tree: ClassVar[bool] = False

    def bootstrap(self, sample: BinnedSample) -> Bootstrap:
        """Create the bootstrap sampler for this forest."""
        shared_seed = None if self.undersamples_per_tree else self.seed
        return Bootstrap(
            sample, self.kept_percent, shared_seed, self.row_share, self.balanced
        )

    def fit(self, examples: Examples) -> ForestModel:
        """Train the forest. The result does not depend on the number of Spark tasks."""
        sample = self.sample_of(examples)
        num_trees = self.trees
        seed = self.seed
        bootstrap = self.bootstrap(sample)
        grower = TreeGrower(
            self.depth,
            self.feature_share,
            self.random_splits,
            min_leaf_rows=self.min_leaf_rows,
        )
        subforest_size = math.ceil(
            ROWS_PER_SUBFOREST / len(bootstrap.draw(np.random.default_rng(seed))[0])
        )

        def fit_subforest(index: int) -> Trees:
            count = min(subforest_size, num_trees - index * subforest_size)
            subforest = bootstrap.grove(
                grower, count, np.random.default_rng([seed, 1 + index])
            )
            return compact_trees(sample.in_values(subforest))

        with get_job_semaphore(examples.spark):
            subforests_df = run_distributed(
                examples.spark, fit_subforest, math.ceil(num_trees / subforest_size)
            )
            return ForestModel(
                OwnTable(subforests_df, LARGE_ROW_WRITE_OPTIONS), sample.used
            )


@dataclass(frozen=True)
class RandomForest(Forest):
    """A class-weighted random forest trained on a single undersample of the majority class."""

    trees: int = 800
    depth: int = 19
    feature_share: float = 0.1
    row_share: float = 0.999


@dataclass(frozen=True)
class ExtraTrees(Forest):
    """Extremely randomized trees: each node draws one random threshold per candidate feature."""

    trees: int = 300
    depth: int = 120
    feature_share: float = 0.1
    row_share: float = 0.9999

    random_splits: ClassVar[bool] = True


@dataclass(frozen=True)
class BalancedForest(Forest):
    """A random forest that undersamples the majority class independently for each tree."""

    trees: int = 309
    depth: int = 34
    feature_share: float = 0.69
    row_share: float = 0.77
    balanced: bool = False

    undersamples_per_tree: ClassVar[bool] = True
