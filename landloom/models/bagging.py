"""A bagging ensemble of boosted models, each with its own undersample and feature subset."""

from dataclasses import dataclass, replace

import numpy as np

from landloom.models.base import Learner, Vote
from landloom.models.boosting import BoostedModel, BoostedTrees
from landloom.models.examples import Examples
from landloom.session import map_concurrently


@dataclass(frozen=True)
class BaggedBoosting(Learner):
    """Averages `bags` boosted models. By default, trees use all rows and features in their bag."""

    bags: int = 5
    feature_share: float = 0.7
    boosting: BoostedTrees = BoostedTrees(
        rounds=3000,
        learning_rate=0.1,
        leaves=54,
        feature_share=1.0,
        row_share=1.0,
        l1_penalty=0.0,
        l2_penalty=0.385,
        min_leaf_rows=18,
        patience=50,
        monitor="macro_f2",
        rolls_back=False,
        balanced=False,
    )

    def fit(self, examples: Examples) -> Vote:
        """Train one model per bag, concurrently."""
        num_features = len(self.boosting.sample_of(examples).used)

        def fit_bag(bag_index: int) -> BoostedModel:
            seed = self.boosting.seed + 1 + bag_index
            shuffled_indices = np.random.default_rng(seed).permutation(num_features)
            feature_indices = shuffled_indices[
                : max(int(self.feature_share * num_features), 1)
            ]
            return replace(self.boosting, seed=seed).fit(examples, feature_indices)

        models = map_concurrently(examples.spark, fit_bag, range(self.bags))
        return Vote(models, [1] * self.bags, examples.classes)
