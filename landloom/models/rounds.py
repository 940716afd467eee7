"""What a task does to boost: one tree a round, each on the gradients that all before it left."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from landloom.models.growing import TreeGrower
from landloom.models.levels import Levels
from landloom.models.sample import BinnedSample
from landloom.models.trees import LEAF, Trees

# Newton steps are unreliable where the loss is nearly flat, so they are limited to this size.
MAX_DELTA_STEP = 4.0


def softmax(scores: np.ndarray) -> np.ndarray:
    """Class probabilities from scores along the last axis."""
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def per_row_log_loss(shares: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The negative logarithm of each row's probability for its own class."""
    return -np.log(shares[np.arange(len(labels)), ..., labels].clip(1e-15))


def _log_likelihood(
    shares: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    return -np.average(per_row_log_loss(shares, labels), weights=weights)


def _macro_f2(shares: np.ndarray, labels: np.ndarray, _: np.ndarray) -> float:
    predicted = shares.argmax(axis=1)
    hits, actual, claimed = (
        np.bincount(codes, None, shares.shape[1])
        for codes in (labels[labels == predicted], labels, predicted)
    )
    occurs = actual + claimed > 0
    return np.mean(5 * hits[occurs] / (4 * actual + claimed)[occurs])


def _uniform_sampling_rates(gradients: np.ndarray, share: float) -> np.ndarray:
    return np.full(len(gradients), share)


def _gradient_sampling_rates(gradients: np.ndarray, share: float) -> np.ndarray:
    errors = np.abs(gradients).sum(axis=1) + 1e-12
    return np.minimum(share * (1 + errors / errors.mean()) / 2, 1)


def _predict_leaf_values(tree: Trees, levels: Levels) -> np.ndarray:
    """The values of the leaf that each row reaches."""
    nodes = np.zeros(levels.codes.shape[1], int)
    moving = np.arange(len(nodes))
    while len(moving := moving[tree.feature[nodes[moving]] != LEAF]):
        at = nodes[moving]
        nodes[moving] = tree.left[at] + (
            levels.at(tree.feature[at], moving) > tree.threshold[at]
        )
    return tree.values.take(nodes, axis=0)


# Scores of the validation rows; higher is better.
EVAL_METRICS = {"log_loss": _log_likelihood, "macro_f2": _macro_f2}
# Each row's chance to take part in a round.
SAMPLING_METHODS = {
    "uniform": _uniform_sampling_rates,
    "gradient": _gradient_sampling_rates,
}


@dataclass(frozen=True)
class Booster:
    """Boosts on the `rows` of a sample, with some `features`; `validating` rows only check."""

    sample: BinnedSample
    rows: np.ndarray
    weights: np.ndarray
    validating: np.ndarray
    features: np.ndarray
    grower: TreeGrower
    learning_rate: float
    feature_share: float
    row_share: float
    sampling: str
    monitor: str
    seed: int

    @classmethod
    def drawn(
        cls,
        sample: BinnedSample,
        kept_percent: int,
        validation_share: float,
        balanced: bool,
        seed: int,
        **settings,
    ) -> "Booster":
        """A booster on an undersample of the majority, with a share of it spared to validate."""
        random = np.random.default_rng(seed)
        rows = sample.thinned(kept_percent, random)
        # Evenly spaced picks from the rows in order of class give each class its share.
        order = np.lexsort([random.random(len(rows)), sample.shipped.labels[rows]])
        spared = int(validation_share * len(rows))
        validating = np.zeros(len(rows), bool)
        validating[order[np.arange(spared) * len(rows) // max(spared, 1)]] = True
        return cls(
            sample,
            rows,
            sample.weights(rows, balanced),
            validating,
            seed=seed,
            **settings,
        )

    def run(
        self, rounds: range, patience: int | None, scores: np.ndarray | None = None
    ) -> list:
        """Run some rounds, from the rows' `scores` after the earlier ones if there were any.

        Gives the rounds' losses and validation scores, the rows' new scores, and the trees.
        """
        start = np.where(self.is_present(), 0, -np.inf)
        scores = (
            np.tile(start, (len(self.rows), 1)) if scores is None else scores.copy()
        )
        labels = self.sample.shipped.labels[self.rows]
        trees, losses, checks, best = [], [], [], 0
        for tree, shares in self._rounds(rounds, scores):
            learned, held = (
                (shares[part], labels[part], self.weights[part])
                for part in (~self.validating, self.validating)
            )
            trees.append(tree)
            losses.append(-_log_likelihood(*learned))
            checks.append(
                EVAL_METRICS[self.monitor](*held) if self.validating.any() else 0.0
            )
            best = len(checks) - 1 if checks[-1] > checks[best] else best
            if patience is not None and len(checks) - 1 - best >= patience:
                break
        return [np.array(losses), np.array(checks), scores, *Trees.joined(trees)]

    def is_present(self) -> np.ndarray:
        """For each class, whether there is a row of it."""
        labels = self.sample.shipped.labels[self.rows]
        return np.bincount(labels, None, len(self.sample.class_rows)) > 0

    def _rounds(
        self, rounds: range, scores: np.ndarray
    ) -> Iterator[tuple[Trees, np.ndarray]]:
        levels, labels = self.sample.shipped.value
        levels = levels.of_rows(self.rows)
        labels = labels[self.rows]
        is_present = self.is_present()
        truth = labels[:, None] == np.arange(len(is_present))
        weights = self.weights[:, None]
        shares = softmax(scores)
        # All classes step at once, and only their differences count (Friedman, 2001).
        stiffness = is_present.sum() / max(is_present.sum() - 1, 1)
        for number in rounds:
            gradients = weights * (truth - shares)
            curvatures = weights * shares * (1 - shares)
            random = np.random.default_rng([self.seed, 1 + number])
            tree = self._tree(levels, gradients, stiffness * curvatures, random)
            scores += _predict_leaf_values(tree, levels)
            shares = softmax(scores)
            yield tree, shares

    def _tree(
        self, levels, gradients, curvatures, random: np.random.Generator
    ) -> Trees:
        chances = SAMPLING_METHODS[self.sampling](gradients, self.row_share)
        drawn = np.flatnonzero(
            (random.random(len(chances)) < chances) & ~self.validating
        )
        drawn = drawn if len(drawn) else np.flatnonzero(~self.validating)
        fair = self.row_share / chances[drawn, None]
        count = max(int(self.feature_share * len(self.features)), 1)
        features = random.choice(self.features, count, replace=False)
        targets = fair * gradients[drawn]
        weights = fair * curvatures[drawn]
        tree = self.grower.grow(
            levels.of_features(features), [drawn], targets, weights, random
        )
        return tree._replace(
            feature=np.where(tree.feature == LEAF, LEAF, features[tree.feature]),
            values=self.learning_rate
            * tree.values.clip(-MAX_DELTA_STEP, MAX_DELTA_STEP),
        )
