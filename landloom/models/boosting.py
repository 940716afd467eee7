"""Multi-class gradient boosting.

Boosting rounds are sequential, so scheduling overhead would dominate if thousands of them ran as
Spark jobs. Instead, each model trains in a single task on a bounded sample, while folds, bags and
trials run concurrently. Scoring and per-round evaluation on held-out plots are fully distributed.

A stack has dozens of these models, so their trees are stored in tables that tasks write and read.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.names import get_option
from landloom.models.base import Classifier, TreeLearner
from landloom.models.examples import Examples
from landloom.models.growing import TreeGrower
from landloom.models.rounds import (
    EVAL_METRICS,
    SAMPLING_METHODS,
    Booster,
    softmax,
    per_row_log_loss,
)
from landloom.models.sample import BinnedSample
from landloom.models.trees import (
    LEAF,
    MAX_VISITS_PER_BATCH,
    Trees,
    run_distributed,
    deserialize_arrays,
    serialize_arrays,
    with_probabilities,
    with_selected_features,
)
from landloom.session import get_job_semaphore
from landloom.storage import LARGE_ROW_WRITE_OPTIONS, Folder, OwnTable, TableFiles

# Each row of a model's table holds consecutive trees with about this many nodes in total.
NODES_PER_ROW = 20_000

_MODEL_PARTS_SCHEMA = "id bigint, arrays binary, figures binary"


@dataclass(frozen=True)
class BoostedModel(Classifier):
    """A fitted model that applies the first `rounds` trees in `table` to the `used` features.

    Each round adds one tree, and `losses` holds the training loss after each completed round.
    Classes absent from the training rows (`is_present` is false) get probability 0.
    """

    table: OwnTable
    rounds: int
    used: list[int]
    is_present: list[bool]
    losses: list[float]

    @property
    def trees(self) -> Trees:
        """Load the model's trees into memory for inspection."""
        return _load_trees(self.table.files(), self.rounds)

    def predict(self, rows: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the class probabilities."""
        files, rounds = self.table.files(), self.rounds
        base_scores = np.where(self.is_present, 0, -np.inf)

        def predict_proba(matrix: np.ndarray) -> np.ndarray:
            return softmax(base_scores + _load_trees(files, rounds).sums(matrix))

        return with_probabilities(rows, self.used, predict_proba, output)

    def as_of(self, round_no: int) -> "BoostedModel":
        """Return the model truncated to its first `round_no` rounds."""
        return replace(self, rounds=min(int(round_no), self.rounds))

    def summary(self) -> dict[str, float]:
        """Return the number of rounds run, the number retained and the maximum leaf count."""
        spark = self.table.folder.spark
        files = self.table.files()
        rounds = self.rounds
        leaf_counts_df = run_distributed(
            spark, lambda _: [_load_trees(files, rounds).leaf_counts()], 1
        )
        (leaf_counts,) = deserialize_arrays(leaf_counts_df.first().arrays)
        return {
            "rounds_run": len(self.losses),
            "rounds_kept": rounds,
            "most_leaves": int(leaf_counts.max()),
        }

    def feature_use(self) -> dict[int, tuple[int, float]]:
        """Return feature importances as (split count, total gain), keyed by feature vector index."""
        trees = self.trees
        is_split = trees.feature != LEAF
        split_counts, gains = (
            np.bincount(trees.feature[is_split], weights, len(self.used)).tolist()
            for weights in (None, trees.gain[is_split])
        )
        return dict(zip(self.used, zip(split_counts, gains)))

    def outcomes_by_round(self, rows: DataFrame, skip_rounds: int = 0) -> DataFrame:
        """Evaluate rows with `label` and `features` at each round after the first `skip_rounds`.

        Returns the count (`plots`) and total `loss` by `round_no` and the `clase` and `predicted` codes.
        """
        trees = self.trees
        num_features = len(self.used)
        base_scores = np.where(self.is_present, 0, -np.inf)
        shape = len(trees.roots) - skip_rounds, len(base_scores) + 1, len(base_scores)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape, int)
            loss_sums = np.zeros(shape)
            chunk_size = 1 + MAX_VISITS_PER_BATCH // len(trees.roots)
            for chunk in (
                b.slice(i, chunk_size)
                for b in batches
                for i in range(0, len(b), chunk_size)
            ):
                matrix = chunk["values"].flatten().to_numpy().reshape(-1, num_features)
                labels = chunk["label"].to_numpy()
                scores = trees.values.take(trees.leaves(matrix), axis=0).cumsum(
                    1, dtype=float
                )
                probs = softmax(base_scores + scores[:, skip_rounds:])
                indices = np.arange(shape[0]), labels[:, None], probs.argmax(axis=2)
                np.add.at(counts, indices, 1)
                # Pad so that label -1 (an unseen class) indexes a probability of 0.
                np.add.at(
                    loss_sums,
                    indices,
                    per_row_log_loss(np.pad(probs, ((0, 0), (0, 0), (0, 1))), labels),
                )
            round_indices, *class_codes = indices = counts.nonzero()
            columns = [
                skip_rounds + round_indices + 1,
                *class_codes,
                counts[indices],
                loss_sums[indices],
            ]
            yield pa.record_batch(
                columns, ["round_no", "clase", "predicted", "plots", "loss"]
            )

        schema = (
            "round_no bigint, clase bigint, predicted bigint, plots bigint, loss double"
        )
        projected = with_selected_features(rows, self.used, "values").select(
            "label", "values"
        )
        partial_aggregates = projected.mapInArrow(aggregate_partition, schema)
        totals = [F.sum(name).alias(name) for name in ("plots", "loss")]
        return partial_aggregates.groupBy("round_no", "clase", "predicted").agg(*totals)

    def release(self) -> None:
        """Delete the table of trees. Saved copies are unaffected."""
        self.table.remove()

    def _write(self, folder: Folder) -> dict:
        folder.write_table(
            "trees",
            self.table.rows.select("id", "arrays"),
            options=LARGE_ROW_WRITE_OPTIONS,
        )
        return {
            name: getattr(self, name)
            for name in ("rounds", "used", "is_present", "losses")
        }

    @classmethod
    def _read(cls, folder: Folder, metadata: dict) -> "BoostedModel":
        if "rounds" in metadata:
            return cls(
                OwnTable(folder.read_table("trees"), LARGE_ROW_WRITE_OPTIONS),
                **metadata,
            )
        # Legacy format: earlier versions saved the trees as a single archive.
        trees = Trees(*deserialize_arrays(folder.read_file("trees.npz")))
        table, _ = _stored(folder.spark, lambda: (trees, []))
        return cls(table, len(trees.roots), **metadata)


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient boosting with one tree per round, whose leaves hold a Newton step for every class.

    Each tree subsamples by `feature_share` and `row_share`; 'gradient' `sampling` favours poorly
    predicted rows. Training stops early after `patience` rounds with no improvement in `monitor` on
    a `validation_share` holdout. If `rolls_back` is set, the model is truncated to the best round.
    """

    rounds: int = 2732
    learning_rate: float = 0.0268
    leaves: int = 59
    feature_share: float = 1 / 3
    row_share: float = 0.73
    depth: int = 64
    l1_penalty: float = 0.255
    l2_penalty: float = 0.0107
    min_leaf_rows: int = 21
    min_leaf_weight: float = 6.8e-6
    min_gain: float = 0.0
    sampling: str = "uniform"
    patience: int | None = 300
    validation_share: float = 0.1
    monitor: str = "log_loss"
    rolls_back: bool = True
    balanced: bool = True
    seed: int = 100

    def __post_init__(self):
        get_option(EVAL_METRICS, self.monitor, "monitor")
        get_option(SAMPLING_METHODS, self.sampling, "sampling")
        if (
            min(self.rounds, self.min_leaf_rows) < 1
            or min(self.learning_rate, self.row_share) <= 0
        ):
            raise ValueError(
                "Rounds, leaf rows, learning rate and row share must be positive"
            )

    def fit(
        self, examples: Examples, features: np.ndarray | None = None
    ) -> BoostedModel:
        """Train the model on the given `features`, or on all features in the sample by default."""
        sample = self.sample_of(examples)
        create_booster = self._booster_draw(sample, features)
        rounds = range(self.rounds)
        patience = self.patience
        restore_best = self.rolls_back

        def train() -> tuple[Trees, list]:
            booster = create_booster()
            losses, validation_scores, _, *tree_arrays = booster.run(rounds, patience)
            use_best_round = restore_best and booster.validating.any()
            num_rounds = (
                validation_scores.argmax() + 1 if use_best_round else len(losses)
            )
            trees = sample.in_values(Trees(*tree_arrays).first(num_rounds))
            return trees, [num_rounds, booster.is_present(), losses]

        table, (num_rounds, is_present, losses) = _stored(examples.spark, train)
        return BoostedModel(
            table, int(num_rounds), sample.used, is_present.tolist(), losses.tolist()
        )

    def fit_in_stages(
        self, examples: Examples, rounds_per_stage: int
    ) -> Iterator[BoostedModel]:
        """Train without a validation split, yielding the model every `rounds_per_stage` rounds."""
        create_booster = replace(self, patience=None)._booster_draw(
            self.sample_of(examples)
        )
        booster = create_booster()
        used_features = booster.sample.used
        is_present = booster.is_present().tolist()
        previous_files, scores, losses = None, None, []

        def train_stage() -> tuple[Trees, list]:
            stage_losses, _, updated_scores, *tree_arrays = booster.run(
                stage, None, scores
            )
            previous_trees = (
                [_load_trees(previous_files, stage.start)] if previous_files else []
            )
            trees = Trees.joined(
                [*previous_trees, booster.sample.in_values(Trees(*tree_arrays))]
            )
            return trees, [stage_losses, updated_scores]

        while stage := range(self.rounds)[len(losses) : len(losses) + rounds_per_stage]:
            table, (stage_losses, scores) = _stored(examples.spark, train_stage)
            previous_files, losses = table.files(), losses + stage_losses.tolist()
            yield BoostedModel(table, len(losses), used_features, is_present, losses)

    def _booster_draw(
        self, sample: BinnedSample, features: np.ndarray | None = None
    ) -> Callable:
        """Return a booster factory, so that row sampling can be deferred to a Spark task."""
        tree_params = {
            f.name: getattr(self, f.name)
            for f in fields(TreeGrower)
            if hasattr(self, f.name)
        }
        return partial(
            Booster.drawn,
            sample,
            self.kept_percent,
            0.0 if self.patience is None else self.validation_share,
            self.balanced,
            self.seed,
            features=np.arange(len(sample.used)) if features is None else features,
            grower=TreeGrower(**tree_params | {"feature_share": 1.0}),
            learning_rate=self.learning_rate,
            feature_share=self.feature_share,
            row_share=self.row_share,
            sampling=self.sampling,
            monitor=self.monitor,
        )


def _stored(
    spark: SparkSession, work: Callable[[], tuple[Trees, list]]
) -> tuple[OwnTable, list]:
    """Run `work` in one task and store its trees. Only its metadata arrays reach the driver."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            trees, metadata = work()
            for part_id, part in enumerate(trees.split(NODES_PER_ROW)):
                row = (
                    part_id,
                    serialize_arrays(part),
                    b"" if part_id else serialize_arrays(metadata),
                )
                yield pa.record_batch(
                    [[value] for value in row], ["id", "arrays", "figures"]
                )

    with get_job_semaphore(spark):
        parts = spark.range(1, numPartitions=1).mapInArrow(
            run_task, _MODEL_PARTS_SCHEMA
        )
        table = OwnTable(parts, LARGE_ROW_WRITE_OPTIONS)
    return table, deserialize_arrays(
        b"".join(payload for (payload,) in table.files().rows("figures"))
    )


def _load_trees(table: TableFiles, rounds: int) -> Trees:
    parts = {
        part_id: Trees(*deserialize_arrays(arrays))
        for part_id, arrays in table.rows("id", "arrays")
    }
    return Trees.joined([parts[part_id] for part_id in range(len(parts))]).first(rounds)
