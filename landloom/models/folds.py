"""Stratified cross-validation folds, materialized once and reused across fits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.models.base import Learner
from landloom.models.examples import Examples
from landloom.models.features import RegisterFeatures
from landloom.operators.encoding import Labels
from landloom.operators.metrics import macro_scores, with_predicted_class
from landloom.operators.sampling import NUM_FOLDS, with_eval_weights, with_folds
from landloom.session import map_concurrently
from landloom.storage import materialize


@dataclass(frozen=True)
class Fold:
    """Training examples, plus held-out validation rows with `fold` and `eval_weight` columns."""

    training: Examples
    scored: DataFrame

    def scores(self, learner: Learner) -> dict[str, float]:
        """Fit the learner and return its macro-averaged validation metrics."""
        model = learner.fit(self.training)
        predictions = model.predict(self.scored.filter("eval_weight > 0"))
        scores = macro_scores(
            with_predicted_class(predictions, self.training.labels), "eval_weight"
        )
        model.release()
        return scores


def make_example_folds(
    examples: Examples, num_folds: int = NUM_FOLDS, undersample_majority: bool = False
) -> list[Fold]:
    """Split examples into folds, optionally undersampling the majority class for evaluation."""
    assignments = with_folds(examples.rows.select("id", "clase"), num_folds)
    if undersample_majority:
        assignments = with_eval_weights(assignments, num_folds).select(
            "id", "fold", "eval_weight"
        )
    else:
        assignments = assignments.selectExpr("id", "fold", "1 AS eval_weight")
    rows = Examples.store(examples.rows.join(assignments, "id"), examples.labels).rows

    def get_training_split(fold: int) -> Examples:
        counts = {
            c: n - len(range(fold, n, num_folds))
            for c, n in examples.labels.counts.items()
        }
        return Examples(rows.filter(f"fold != {fold}"), Labels(counts))

    return [
        Fold(get_training_split(fold), rows.filter(f"fold = {fold}"))
        for fold in range(num_folds)
    ]


def make_plot_folds(plots: DataFrame, num_folds: int = NUM_FOLDS) -> list[Fold]:
    """Split plots into folds, fitting register features on each fold's training split."""
    plots_with_folds = materialize(
        with_folds(plots, num_folds).selectExpr("*", "1 AS eval_weight")
    )
    zero_counts = dict.fromkeys(Labels.fit(plots).names, 0)

    def build_fold(fold: int) -> Fold:
        training = plots_with_folds.filter(f"fold != {fold}")
        validation = plots_with_folds.filter(f"fold = {fold}")
        transformer = RegisterFeatures.fit(training)
        labels = Labels(zero_counts | Labels.fit(training).counts)
        return Fold(
            Examples.store(transformer.transform(training, "clase"), labels),
            materialize(
                transformer.transform(validation, "clase", "fold", "eval_weight")
            ),
        )

    return map_concurrently(plots.sparkSession, build_fold, range(num_folds))
