"""Tests for the training, evaluation and tuning jobs, evaluated on held-out plots."""

import json
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from landloom.models import catalog
from landloom.models.land_use import LandUseModel
from landloom.operators.sampling import with_holdout
from landloom.plans import insights
from landloom.queries import features, modelling
from landloom.sources.run_log import read_run_log
from landloom.storage import Folder
from tests.brute_force import Expected
from tests.compare import assert_frames_equal, compute_macro_scores, collect_as_pandas

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def plain(plain_inputs) -> Expected:
    return Expected(plain_inputs)


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory) -> Folder:
    """Output folder shared by all jobs so they reuse the training matrix and holdout split."""
    return Folder(spark, str(tmp_path_factory.mktemp("modelling")))


def assert_good_holdout(result: pd.DataFrame, expected: Expected) -> None:
    assert_frames_equal(result[["id", "clase"]], expected.plots()[["id", "clase"]])
    by_class = result.groupby("clase").held_out
    assert ((by_class.sum() - 0.15 * by_class.size()).abs() < 1).all()
    assert (result.predicted.notna() == result.held_out).all()
    holdout = result.query("held_out")
    assert 0.5 < compute_macro_scores(holdout.clase, holdout.predicted)["recall"] < 0.99


@pytest.mark.parametrize(
    "query",
    [
        modelling.random_forest_classifier,
        modelling.extra_trees_classifier,
        modelling.boosted_trees_classifier,
        modelling.balanced_forest_classifier,
        modelling.distributed_forest_classifier,
        modelling.logistic_classifier,
    ],
)
def test_single_models_predict_holdout(spark, plain_inputs, plain, query):
    result = collect_as_pandas(query(spark, plain_inputs))
    assert_good_holdout(result, plain)
    assert (result.confidence.between(1 / 7, 1) == result.held_out).all()


def test_out_of_fold_probabilities(spark, plain_inputs, plain):
    result = collect_as_pandas(modelling.out_of_fold_probabilities(spark, plain_inputs))
    assert (
        result.model.nunique() == 6 and (result.groupby("id").fold.nunique() == 1).all()
    )
    for _, rows in result.groupby("model"):
        assert_frames_equal(rows[["id", "clase"]], plain.plots()[["id", "clase"]])
        probs = np.stack(rows.probabilities)
        np.testing.assert_allclose(probs.sum(axis=1), 1)
        predicted = np.unique(rows.clase)[probs.argmax(axis=1)]
        assert 0.5 < compute_macro_scores(rows.clase, predicted)["recall"] < 0.97


@pytest.mark.parametrize(
    "query",
    [
        modelling.evaluate_stack,
        modelling.evaluate_custom_stack,
        modelling.evaluate_bagged_boosting,
    ],
)
def test_evaluation_logs_metrics_and_saves_model(
    spark, plain_inputs, plain, shared, query
):
    run_name = query.__name__
    result = collect_as_pandas(query(spark, plain_inputs, shared.path, run=run_name))
    assert_good_holdout(result, plain)
    evaluated = result[result.get("evaluated", result.held_out)]
    (entry,) = read_run_log(shared).where(f"run = '{run_name}'").collect()
    f1 = compute_macro_scores(evaluated.clase, evaluated.predicted)["f1"]
    np.testing.assert_allclose([entry.metrics["f1"], *result.macro_f1], f1)

    model = LandUseModel.load(shared / "runs" / run_name / "model")
    split = with_holdout(
        shared.read_table("training_matrix"), shared.read_table("holdout_cutoffs")
    )
    rescored = model.predict(split.where("held_out"))
    assert_frames_equal(
        rescored.drop("confidence"), result.query("held_out")[["id", "predicted"]]
    )


def test_stack_variants_are_ranked(spark, plain_inputs, shared):
    result = collect_as_pandas(
        modelling.compare_stack_variants(spark, plain_inputs, shared.path)
    )
    assert (
        result.place.tolist() == [1, 2, 3, 4, 5]
        and result.macro_f1.is_monotonic_decreasing
    )
    assert (
        sorted(result.base_models) == [4, 5, 5, 6, 6]
        and (result.macro_recall > 0.5).all()
    )


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (modelling.tune_stack, 0.6),
        (modelling.tune_base_model, 0.6),
        (modelling.tune_boosted_trees, 0.45),
    ],
)
def test_hyperparameter_search_tracks_best_trial(
    spark, plain_inputs, shared, query, least
):
    trials = collect_as_pandas(query(spark, plain_inputs, shared.path, trials=3))
    assert trials.trial.tolist() == [1, 2, 3] and trials.score.max() > least
    np.testing.assert_allclose(trials.score, np.stack(trials.fold_scores).mean(axis=1))
    assert (trials.best_score == trials.score.cummax()).all()
    assert (trials.is_best == (trials.index == trials.score.idxmax())).all()
    if "holdout_macro_f1" in trials:
        assert (trials.holdout_macro_f1.notna() == trials.is_best).all()


def test_learning_curve_stops_early_when_holdout_score_plateaus(
    spark, plain_inputs, shared
):
    curve = collect_as_pandas(
        modelling.boosting_learning_curve(spark, plain_inputs, shared.path)
    )
    best_idx = curve.holdout_macro_f2.idxmax()
    assert curve.round_no.tolist() == list(range(1, min(best_idx + 301, 2732) + 1))
    assert (
        curve.is_best == (curve.index == best_idx)
    ).all() and curve.most_leaves.max() <= 59
    assert (curve.train_loss.diff()[1:50] < 0).all() and 0.5 < curve.holdout_macro_f2[
        best_idx
    ] < 0.99
    (entry,) = read_run_log(shared).where("run = 'learning_curve'").collect()
    assert entry.metrics["best_round"] == best_idx + 1
    assert json.loads(entry.settings)["min_leaf_rows"] == 21

    model = LandUseModel.load(shared / "runs" / "learning_curve" / "model")
    split = with_holdout(
        shared.read_table("training_matrix"), shared.read_table("holdout_cutoffs")
    )
    scored = collect_as_pandas(
        model.predict_probabilities(split.where("held_out"), "clase")
    )
    true_class_probs = [
        p[model.labels.names.index(c)]
        for p, c in zip(scored.probabilities, scored.clase)
    ]
    assert -np.log(true_class_probs).mean() == pytest.approx(
        curve.holdout_loss[best_idx]
    )
    f2 = compute_macro_scores(scored.clase, scored.predicted)["f2"]
    assert f2 == pytest.approx(curve.holdout_macro_f2[best_idx])

    short_curve = modelling.boosting_learning_curve(
        spark, plain_inputs, shared.path, "short", rounds=20
    )
    assert_frames_equal(
        short_curve.drop("is_best"),
        curve.drop(columns="is_best")[:20],
        ["round_no"],
        1e-6,
    )


def test_feature_importances_rank_most_predictive_feature_first(
    spark, plain_inputs, shared
):
    ranked = collect_as_pandas(
        modelling.feature_importances(spark, plain_inputs, shared.path, reuse=True)
    )
    matrix = shared.read_table("training_matrix")
    assert set(ranked.feature) == set(matrix.columns) - {"id", "clase", "label_code"}
    assert (
        ranked.gain_share.is_monotonic_decreasing
        and ranked.gain_share.sum() == pytest.approx(1)
    )
    assert (ranked.splits > 0).sum() >= 20
    assert ((ranked.splits > 0) == (ranked.gain_share > 0)).all()

    relabelled = matrix.drop("clase", "area").selectExpr(
        "*", "if(maxbuildingfloor > 0, 'HIGH', 'LOW') AS clase", "1D AS area"
    )
    ranked = collect_as_pandas(
        insights.feature_importances(relabelled, catalog.MODELS["boosted"])
    )
    assert ranked.feature[0] == "maxbuildingfloor"
    assert not ranked.set_index("feature").splits["area"]


def test_undersampling_tuning_selects_best_rate(spark, plain_inputs):
    result = collect_as_pandas(modelling.tune_undersampling_share(spark, plain_inputs))
    assert (
        result.kept_percent.tolist() == [5, 11, 25, 50, 100]
        and result.macro_f2.max() > 0.45
    )
    assert (result.is_best == (result.index == result.macro_f2.idxmax())).all()


def test_scoring_requires_complete_saved_state(spark, plain_inputs, output):
    with pytest.raises(FileNotFoundError, match="No complete saved state"):
        modelling.score_delivery(spark, plain_inputs, output.path)
