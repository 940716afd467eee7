"""Diagnostics for the boosted model: learning curves and feature importances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.models.boosting import BoostedModel, BoostedTrees
from landloom.models.catalog import serialize_settings
from landloom.models.land_use import TrainingSet
from landloom.operators.metrics import class_scores
from landloom.plans.evaluate import Holdout
from landloom.sources.run_log import log_run
from landloom.storage import materialize, create_small_dataframe

# Boosting rounds per stage. After each stage, every new round is evaluated on the holdout set.
STAGE_ROUNDS = 350

_LEARNING_CURVE_SCHEMA = (
    "round_no int, train_loss double, holdout_loss double, holdout_macro_f2 double,"
    " most_leaves int, is_best boolean"
)


def _evaluate_rounds(
    model: BoostedModel, holdout_df: DataFrame, skip_rounds: int
) -> list[dict]:
    outcomes = materialize(model.outcomes_by_round(holdout_df, skip_rounds))
    losses = dict(
        outcomes.groupBy("round_no").agg(F.sum("loss") / F.sum("plots")).collect()
    )
    class_metrics = class_scores(outcomes, "plots", ["round_no"])
    # Round off floating-point noise from summation order so identical predictions score equally.
    scores = dict(
        class_metrics.groupBy("round_no").agg(F.round(F.avg("f2"), 12)).collect()
    )
    return [
        {
            "round_no": round_no,
            "train_loss": loss,
            "holdout_loss": losses.get(round_no),
            "holdout_macro_f2": scores.get(round_no, 0.0),
            "most_leaves": int(leaf_count),
        }
        for round_no, (loss, leaf_count) in enumerate(
            zip(model.losses, model.trees.leaf_counts()), 1
        )
        if round_no > skip_rounds
    ]


def _find_best_and_stopping_rounds(
    scores: list[float], patience: int | None
) -> tuple[int, int | None]:
    """Return the earliest best-scoring round and the early-stopping round (None if not reached)."""
    best_round = 1
    for round_no, score in enumerate(scores, 1):
        best_round = round_no if score > scores[best_round - 1] else best_round
        if round_no - best_round == patience:
            return best_round, round_no
    return best_round, None


def learning_curve(holdout: Holdout, learner: BoostedTrees, run_name: str) -> DataFrame:
    """Train with early stopping on holdout macro F2, save the best model and log the run."""
    training = holdout.training
    holdout_df = training.features.transform(holdout.split.filter("held_out"), "clase")
    holdout_df = materialize(
        holdout_df.withColumn("label", training.examples.labels.code())
    )
    history = []
    for model in learner.fit_in_stages(training.examples, STAGE_ROUNDS):
        history += _evaluate_rounds(model, holdout_df, len(history))
        best_round, stop_round = _find_best_and_stopping_rounds(
            [row["holdout_macro_f2"] for row in history], learner.patience
        )
        if stop_round:
            break
    rows = [
        row | {"is_best": row["round_no"] == best_round} for row in history[:stop_round]
    ]
    training.model(model.as_of(best_round)).save(holdout.run_folder(run_name) / "model")
    best_score = rows[best_round - 1]["holdout_macro_f2"]
    metrics = {"best_round": best_round, "f2": best_score, "rounds_run": len(rows)}
    setting_overrides = {"validation_share": 0.0, "monitor": "holdout_macro_f2"}
    log_run(
        holdout.output,
        run_name,
        metrics,
        serialize_settings(learner) | setting_overrides,
    )
    return create_small_dataframe(holdout.output.spark, rows, _LEARNING_CURVE_SCHEMA)


def feature_importances(matrix: DataFrame, learner: BoostedTrees) -> DataFrame:
    """Return each feature's split count and share of the total gain, ranked by gain."""
    training = TrainingSet.of(matrix, "target", learner.fit_rows)
    split_stats = learner.fit(training.examples).feature_use()
    total_gain, rows = sum(gain for _, gain in split_stats.values()) or 1.0, []
    for index, name in enumerate(
        [*training.features.numeric, *training.features.encoder.outputs]
    ):
        splits, gain = split_stats.get(index, (0, 0.0))
        rows.append(
            {"feature": name, "splits": splits, "gain_share": gain / total_gain}
        )
    rows.sort(key=lambda row: (-row["gain_share"], row["feature"]))
    rows = [row | {"place": rank} for rank, row in enumerate(rows, 1)]
    schema = "feature string, splits bigint, gain_share double, place int"
    return create_small_dataframe(matrix.sparkSession, rows, schema)
